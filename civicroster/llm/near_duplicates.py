"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Pairwise document overlaps are the incidence matrix times its transpose. Rows are partitioned into
blocks of bounded size, with likely matches colocated. A row is routed to the tile pairing its block
with another only if that block has a row of compatible size sharing one of its rare columns, so
empty tiles are never created. Each tile sums its overlaps, filters out those below the threshold
implied by the two set sizes, and emits one edge per linked row instead of all pairs.

Three optimizations avoid pairwise multiplication of very large groups. Exact duplicates, and pages
that fill one template with the same amount of unique text, are multiplied once. A lower bound on
overlap proves that the core of a near-duplicate cluster is linked. An upper bound prunes pairs of
rows that share too little with other rows to link to a row of their own size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.block_product import label_components, weighted_overlaps
from civicroster.llm.crowds import core_links, with_cluster_cores
from civicroster.llm.frames import (
    add_library_to_worker_path,
    empty_if_null,
    materialize,
    with_running_total,
)
from civicroster.llm.incidence import build_incidence_matrix
from civicroster.operators.components import connected_components
from civicroster.operators.joins import skew_join, repartition_for_compute
from civicroster.operators.sieve import with_possible_match

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Maximum rows and entries per block. The entry limit excludes the block's last row.
BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 19

# An entry is weak if it can link its row only to a smaller one. Two weak entries never make a link.
_ALL_WEAK = "bool_and(reach < size)"


def similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Each document is a set of distinct ``width``-word shingles, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent. ``component_id`` is the connected component's minimum id. Shingles are compared by hash.

    A null or blank text has no shingles and no links. Each row is a document: duplicate rows link
    to each other, rows that only share an id do not, and a null id never identifies a component.
    Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _group_by_similarity(
        _with_row_key(docs.select("doc_id", "text")), width, percent, count_links=True
    )
    return grouped.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each :func:`similarity_groups` group.

    Rows without words are deduplicated by id and text.
    """
    keyed = _with_row_key(docs)
    grouped = _group_by_similarity(keyed, width, percent, count_links=False)
    canonical_counts = grouped.groupBy("row").agg(
        F.expr("count_if(row = first_row)").alias("count")
    )
    canonical_counts = materialize(canonical_counts, "firsts")
    # Shuffle only the texts that might be dropped. The rest stay in their partitions.
    flagged = with_possible_match(
        keyed, canonical_counts.filter("count != 1").select("row"), "in_doubt"
    )
    canonical_docs = skew_join(
        flagged.filter("in_doubt"),
        canonical_counts.filter("count > 0").select("row"),
        "row",
    )
    # Deduplicating identical rows shuffles the texts, so skip it when there are none.
    if not canonical_counts.filter("count > 1").isEmpty():
        canonical_docs = canonical_docs.dropDuplicates(["row"])
    return flagged.filter("NOT in_doubt").unionByName(canonical_docs).select("doc.*")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Nest the columns in a ``doc`` struct and add a ``row`` key that is unique per id and text.

    Unique ids are used as the key directly, since nearby ids take fewer shuffle bytes than hashes.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long"), empty_if_null("text")
    )
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    is_unique = F.col("doc_id").isNotNull()
    if not duplicate_ids.isEmpty():
        rows = skew_join(rows, duplicate_ids, "doc_id", "left")
        is_unique = is_unique & F.isnull("count")
    row_key = F.when(is_unique, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    return rows.select(row_key.alias("row"), "doc_id", "text", "doc")


def _group_by_similarity(
    keyed: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    add_library_to_worker_path(keyed.sparkSession)
    doc_stats, matrix = build_incidence_matrix(keyed.drop("doc"), width, percent)
    classes = materialize(_equivalence_classes(matrix, percent), "classes")
    candidates = _with_partners(matrix, classes.filter("row = class"))
    blocks = _assign_blocks(
        with_cluster_cores(candidates, matrix, percent, all_linked=count_links)
    )
    links = materialize(
        _multiply_blocks(matrix, blocks, percent).union(core_links(blocks)), "links"
    )

    components = connected_components(links.select("class", "linked_to")).select(
        F.col("node").alias("class"), "component"
    )
    linked_classes = (
        links.groupBy("class")
        .agg(F.sum("links").alias("links"))
        .join(components, "class")
    )
    members = skew_join(classes, linked_classes, "class", "left").selectExpr(
        "row",
        "coalesce(component, IF(twins_link, class, row)) AS group",
        "coalesce(links, 0) + IF(twins_link, copies, own_copies) - 1 AS n_links",
    )
    assignments = skew_join(doc_stats, members, "row", "left").fillna({"n_links": 0})
    assignments = assignments.withColumn("group", F.coalesce("group", "row"))
    min_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
    canonical_rows = assignments.groupBy("group").agg(
        min_doc["doc_id"].alias("component_id"), min_doc["row"].alias("first_row")
    )
    grouped = skew_join(assignments, canonical_rows, "group", "left")
    return grouped if count_links else grouped.drop("n_links")


def _equivalence_classes(matrix: DataFrame, percent: int) -> DataFrame:
    """Group identical matrix rows into a ``class`` identified by their minimum row key.

    Members have the same overlap with any other row, so one represents all ``copies`` in the class.
    They may differ in shingles no other row has, so ``twins_link`` says if they link to each other.
    """
    shared_count = F.aggregate(
        "weights", F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    members_linked = 100 * shared_count >= percent * (2 * F.col("size") - shared_count)
    rare_entries = F.arrays_zip(F.slice("columns", 1, F.size("reaches")), "reaches")
    rows = matrix.select(
        "row",
        "size",
        F.col("copies").alias("own_copies"),
        members_linked.alias("twins_link"),
        rare_entries.cast("array<struct<column: long, reach: long>>").alias("rare"),
        F.xxhash64("size", "columns").alias("high"),
        F.xxhash64(F.lit("low"), "size", "columns").alias("low"),
    )
    classes = rows.groupBy("high", "low").agg(
        F.min("row").alias("class"), F.sum("own_copies").alias("copies")
    )
    return skew_join(rows, classes, ["high", "low"]).drop("high", "low")


def _multiply_blocks(matrix: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Return the ``links`` count and one ``linked_to`` class per tile and linked ``class``."""
    operands = skew_join(
        _routes(blocks), matrix.select("row", "columns", "weights"), "row"
    )
    tiles = repartition_for_compute(operands, "first", "second").groupBy(
        "first", "second"
    )
    return tiles.applyInArrow(
        lambda tile: _tile_links(tile, percent),
        "class long, linked_to long, links long",
    )


def _with_partners(matrix: DataFrame, classes: DataFrame) -> DataFrame:
    """Return classes that share a rare column, with their ``load`` and lowest such ``partner``."""
    entries = classes.select("row", "size", F.inline("rare"))
    column_stats = entries.groupBy("column").agg(
        F.min("row").alias("least"),
        F.count("*").alias("n"),
        F.expr(_ALL_WEAK).alias("weak"),
    )
    partners = skew_join(
        entries, column_stats.filter("n > 1 AND NOT weak"), "column"
    ).groupBy("row")
    load = F.greatest(F.size("columns"), F.lit(BLOCK_ENTRIES // BLOCK_ROWS)).alias(
        "load"
    )
    rows = (
        partners.agg(F.min("least").alias("partner"))
        .join(classes, "row")
        .join(matrix.select("row", load), "row")
    )
    return materialize(rows, "partners")


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Assign each row to a ``block``, colocating rows with the same partner and core."""
    sort_keys = ["partner", "core", "size", "row"]
    with_offsets = with_running_total(rows, sort_keys, F.col("load"), "before")
    return materialize(
        with_offsets.withColumn("block", F.expr(f"before DIV {BLOCK_ENTRIES}")),
        "blocks",
    )


def _routes(blocks: DataFrame) -> DataFrame:
    """Replicate each row to every tile (blocks ``first`` and ``second``) in which it may link.

    A core is joined to the blocks outside it first, so its own blocks are never paired. Two blocks
    whose entries in a column are all weak are not paired either: the ``weak`` join key excludes it.
    """
    entries = blocks.select("block", "core", "row", "size", F.inline("rare"))
    postings = entries.groupBy("column", "block", "core").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.expr(_ALL_WEAK).alias("weak"),
        F.collect_list("row").alias("rows"),
    )
    other_blocks = postings.selectExpr(
        "column",
        "explode(IF(weak, array(false), array(false, true))) AS weak",
        "block AS other",
        *(f"{name} AS other_{name}" for name in ("core", "size", "reach")),
    )
    in_core = F.col("core").isNotNull()
    cores = entries.filter(in_core).select("column", "core").distinct()
    outside_core = skew_join(other_blocks, cores, "column").filter(
        "other_core IS DISTINCT FROM core"
    )
    routes = (
        skew_join(postings.filter(~in_core), other_blocks, ["column", "weak"])
        .unionByName(
            skew_join(
                postings.filter(in_core), outside_core, ["column", "weak", "core"]
            )
        )
        .filter("block != other AND other_size <= reach AND size <= other_reach")
        .select(F.explode("rows").alias("row"), "other")
        .distinct()
        .union(blocks.select("row", "block"))
    )
    row_metadata = blocks.select(
        "row", "block", "size", "copies", F.coalesce("core", "row").alias("core")
    )
    return skew_join(routes, row_metadata, "row").withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )


def _tile_links(tile: pa.Table, percent: int) -> pa.Table:
    column_names = ("row", "size", "copies", "core", "block", "first", "second")
    row, size, copies, core, block, first, second = (
        tile[name].to_numpy() for name in column_names
    )
    left = np.flatnonzero(block == first)
    right = np.flatnonzero(block == second)
    overlap = weighted_overlaps(tile.take(left), tile.take(right))
    is_linked = (100 + percent) * overlap >= percent * (size[left, None] + size[right])
    is_linked &= core[left, None] != core[right]
    i, j = np.nonzero(np.triu(is_linked, 1) if first[0] == second[0] else is_linked)
    src, dst = left[i], right[j]
    link_counts = np.bincount(src, copies[dst], len(row)) + np.bincount(
        dst, copies[src], len(row)
    )
    result = {
        "class": row,
        "linked_to": row[label_components(src, dst, len(row))],
        "links": link_counts.astype(np.int64),
    }
    return pa.table(result).filter(link_counts > 0)
