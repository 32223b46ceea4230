"""Top-N searches ranked by BM25 relevance or edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text, is_blank, words
from civicroster.operators.entities import filter_with_place_id
from civicroster.operators.frames import not_null, top_rows
from civicroster.sources.feeds import Feeds

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75


def rank_titles_by_relevance(
    contacts: DataFrame, keywords: Sequence[str], limit: int
) -> DataFrame:
    """Return the distinct (contact, title) pairs with the highest BM25 scores for the keywords.

    The corpus statistics are a single row, passed to the scoring step as a scalar subquery, so
    titles are never exploded into tokens or joined.
    """
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    if not keywords:
        raise ValueError("a ranked search needs at least one keyword")
    length = F.size("words")
    tf_cols = {
        f"f{i}": length - F.size(F.array_remove("words", k))
        for i, k in enumerate(keywords)
    }
    documents = (
        not_null(contacts.select("contact_id", "title"))
        .distinct()
        .withColumn("words", words(F.col("title")))
        .withColumns({"length": length, **tf_cols})
    )
    has_words = F.col("length") > 0
    corpus_stats = documents.agg(
        F.struct(
            F.count_if(has_words).alias("documents"),
            F.avg(F.when(has_words, F.col("length"))).alias("mean_length"),
            *(F.count_if(F.col(name) > 0).alias(name) for name in tf_cols),
        )
    )

    stats, score = F.col("stats"), F.lit(0.0)
    length_norm = BM25_K1 * (
        1 - B + B * F.try_divide(F.col("length"), stats["mean_length"])
    )
    for name in tf_cols:
        idf = F.log(1 + (stats["documents"] - stats[name] + 0.5) / (stats[name] + 0.5))
        score += idf * (BM25_K1 + 1) * F.col(name) / (F.col(name) + length_norm)
    scored_df = documents.withColumn("stats", corpus_stats.scalar()).select(
        "contact_id", "title", score.alias("score")
    )
    order_by = [F.round("score", 6).desc(), "contact_id", "title"]
    return top_rows(scored_df, order_by, limit, "result_no").filter(F.col("score") > 0)


def rank_names_by_edit_distance(
    raw_places: DataFrame, query: str, limit: int
) -> DataFrame:
    """Return the entities whose full names have the smallest Levenshtein distance to the query.

    Matching is case-insensitive. Takes the raw feed, in which missing names have not yet been
    replaced with a placeholder.
    """
    name = F.col("display_name")
    distance = F.levenshtein(normalize_text(name), normalize_text(F.lit(query)))
    best_matches = (
        filter_with_place_id(raw_places)
        .filter(~is_blank(name))
        .groupBy("place_id")
        .agg(
            F.min(F.struct(distance.alias("edits"), name.alias("entity_name"))).alias(
                "best"
            )
        )
        .select("place_id", "best.entity_name", "best.edits")
    )
    return top_rows(best_matches, ["edits", "place_id"], limit, "result_no")


def ranked_contact_search(
    spark: SparkSession,
    data_dir: str,
    keywords: str = "deputy finance director",
    limit: int = 100,
) -> DataFrame:
    """Rank contacts by the relevance of their title to space-separated keywords."""
    return rank_titles_by_relevance(
        Feeds(spark, data_dir).contacts, keywords.split(), limit
    )


def fuzzy_entity_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "city of brandelfort",
    limit: int = 20,
) -> DataFrame:
    """Find the entities whose names best match a possibly misspelt query."""
    return rank_names_by_edit_distance(
        Feeds(spark, data_dir).raw("places"), text, limit
    )
