"""Extracts the main text of web pages by removing each site's template.

Content repeated across a site's pages is treated as boilerplate, regardless of markup. DOM subtrees
are hashed, counted per host, and removed if they recur. Markup heuristics then handle what
frequency cannot: reader comments, one-off ads, and boilerplate on very small sites.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from civicroster.llm.frames import (
    add_library_to_worker_path,
    empty_if_null,
    materialize,
)
from civicroster.llm.page_outline import OUTLINE_SCHEMA, outline
from civicroster.llm.url_filter import extract_host
from civicroster.operators.joins import skew_join


class RecurrenceThreshold(NamedTuple):
    """The minimum count and fraction of a host's pages a subtree must be on to be boilerplate."""

    pages: int
    share: float

    def is_reached(self) -> Column:
        return F.col("pages") >= F.greatest(
            F.lit(self.pages), self.share * F.col("host_pages")
        )


# A site may have any number of section menus or rotating ads, so no minimum fraction is required.
AROUND_ARTICLES = RecurrenceThreshold(pages=3, share=0.0)
# Articles may quote each other, so a subtree inside one must be on most pages to be boilerplate.
WITHIN_ARTICLES = RecurrenceThreshold(pages=5, share=0.6)


def extract_main_text(
    pages: DataFrame,
    non_article_threshold: RecurrenceThreshold = AROUND_ARTICLES,
    article_threshold: RecurrenceThreshold = WITHIN_ARTICLES,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_template_blocks`` removed.

    Character references are decoded, and whitespace between words is collapsed to one space. Pages
    with identical content are counted once, so duplicates are not mistaken for boilerplate.

    Null or empty ``html`` yields empty text. A page whose ``url`` is null or has no host belongs
    to no site. Ids may be null or duplicated, and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    add_library_to_worker_path(pages.sparkSession)
    schema = StructType.fromDDL(OUTLINE_SCHEMA)

    def parse_outlines(html_batch: pa.Array) -> pa.Array:
        decoded_html = (
            html.as_py().decode(errors="replace")
            for html in html_batch.cast(pa.binary())
        )
        return pa.array(
            map(outline, decoded_html), to_arrow_type(schema), size=len(html_batch)
        )

    outline_col = F.arrow_udf(parse_outlines, schema)(empty_if_null("html")).alias(
        "outline"
    )
    host = F.nullif(extract_host(empty_if_null("url")), F.lit("")).alias("host")
    page_key = F.xxhash64(host, empty_if_null("html")).alias("page")
    outlines_df = pages.select("page_id", "url", host, page_key, outline_col).select(
        "page_id", "url", "host", "page", "outline.*"
    )
    # Pages are parsed twice so that their text is written to disk only once, in the final join.
    hashes_df = materialize(
        outlines_df.select("host", "page", "content_hash", "subtrees"), "outlines"
    )
    templates_df = materialize(
        _find_templates(hashes_df, non_article_threshold, article_threshold),
        "templates",
    )
    deletions_df = materialize(
        _find_blocks_to_delete(hashes_df, templates_df), "deletions"
    )

    content_blocks = F.transform(
        "content",
        lambda block_idx: F.struct(
            block_idx.alias("block"), F.col("blocks")[block_idx].alias("text")
        ),
    )
    content_df = outlines_df.select(
        "page_id", "url", "page", content_blocks.alias("content")
    )
    deleted_indices = F.coalesce("deleted", F.array().cast("array<int>"))
    retained_blocks = F.filter(
        "content", lambda block: ~F.array_contains(deleted_indices, block["block"])
    )
    return skew_join(content_df, deletions_df, "page", "left").select(
        "page_id",
        "url",
        F.array_join(retained_blocks["text"], " ").alias("text"),
        F.size(deleted_indices).cast("long").alias("n_template_blocks"),
    )


def _find_blocks_to_delete(
    outlines_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return the ``deleted`` block indices for each ``page`` containing its host's boilerplate."""
    subtrees_df = outlines_df.select("page", "host", F.inline("subtrees"))
    is_template = F.when(F.col("in_article"), F.col("within")).otherwise(
        F.col("around")
    )
    return (
        skew_join(subtrees_df, templates_df, ["host", "hash"])
        .where(is_template)
        .select("page", F.explode(F.sequence("first", "last")).alias("block"))
        .groupBy("page")
        .agg(F.collect_set("block").alias("deleted"))
    )


def _find_templates(
    outlines_df: DataFrame,
    non_article_threshold: RecurrenceThreshold,
    article_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return each ``host`` and ``hash`` that is boilerplate ``around`` or ``within`` articles."""
    with_host_df = outlines_df.where("host IS NOT NULL")
    # Deduplicate pages by content, keeping the subtree hash array that sorts first.
    distinct_pages_df = with_host_df.groupBy("host", "content_hash").agg(
        F.min(F.array_distinct("subtrees.hash")).alias("hashes")
    )
    host_counts_df = with_host_df.groupBy("host").agg(
        F.count_distinct("content_hash").alias("host_pages")
    )
    subtree_counts_df = (
        distinct_pages_df.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("pages"))
        .where(
            F.col("pages") >= min(non_article_threshold.pages, article_threshold.pages)
        )
    )
    flagged_df = skew_join(subtree_counts_df, host_counts_df, "host").select(
        "host",
        "hash",
        non_article_threshold.is_reached().alias("around"),
        article_threshold.is_reached().alias("within"),
    )
    return flagged_df.where(F.col("around") | F.col("within"))
