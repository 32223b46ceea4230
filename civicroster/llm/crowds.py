"""Infer links within very large near-duplicate clusters so their tiles can skip multiplication.

A cluster is the set of rows with the same minimum partner. Its centroid contains the columns
present in a majority of those rows. The overlap of two rows is at least the sum of their overlaps
with the centroid, minus the centroid's size. Both this lower bound and the overlap threshold for
a link are sums of one term per row. Multiplying the matrix by the centroids once therefore gives
each row a margin, and two rows whose margins sum to zero or more are guaranteed to link. Pairs for
which the bound is inconclusive are multiplied as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.frames import materialize
from civicroster.operators.joins import skew_join

# Up to this cluster size, multiplying all pairs of rows is cheaper than computing a centroid.
CROWD_ROWS = 1024


def with_cluster_cores(
    rows: DataFrame, matrix_df: DataFrame, percent: int, all_linked: bool
) -> DataFrame:
    """Add ``core`` to rows with a ``partner``: the core's minimum row ID, or null if not in a core.

    With ``all_linked``, every pair of rows in a core is linked. Otherwise each row links to the
    row with the highest margin, which admits rows twice as far from the centroid and still keeps
    the core connected.
    """
    clusters_df = rows.groupBy("partner").agg(F.count("*").alias("members"))
    clusters_df = clusters_df.filter(F.col("members") > CROWD_ROWS)
    if clusters_df.isEmpty():
        return rows.withColumn("core", F.lit(None).cast("long"))

    members_df = skew_join(rows.select("row", "partner"), clusters_df, "partner")
    margins_df = materialize(
        _overlap_margins(members_df.join(matrix_df, "row"), percent), "margins"
    )
    min_margin = F.lit(0) if all_linked else -F.max("margin")
    thresholds_df = margins_df.groupBy("partner").agg(min_margin.alias("needed"))
    core_rows_df = skew_join(margins_df, thresholds_df, "partner").filter(
        "margin >= needed"
    )
    cores_df = core_rows_df.groupBy("partner").agg(F.min("row").alias("core"))
    assignments_df = skew_join(core_rows_df, cores_df, "partner").select("row", "core")
    return materialize(rows.join(assignments_df, "row", "left"), "cores")


def core_links(rows: DataFrame) -> DataFrame:
    """Return an edge from each core row (``class``) to its core (``linked_to``).

    ``links`` is the total number of copies of the other rows in that core.
    """
    core_rows_df = rows.filter("core IS NOT NULL").select("row", "core", "copies")
    totals_df = core_rows_df.groupBy("core").agg(F.sum("copies").alias("total"))
    return skew_join(core_rows_df, totals_df, "core").selectExpr(
        "row AS class", "core AS linked_to", "total - copies AS links"
    )


def _overlap_margins(members_df: DataFrame, percent: int) -> DataFrame:
    """Compute each row's margin: its overlap lower bound term minus its overlap threshold term."""
    exploded = F.inline(F.arrays_zip("columns", "weights")).alias("column", "weight")
    entries_df = members_df.select("row", "size", "partner", "members", exploded)
    column_counts_df = entries_df.groupBy(
        "partner", "members", "column", "weight"
    ).count()
    centroids_df = column_counts_df.filter("2 * count > members").select(
        "partner", "column", "weight"
    )
    centroids_df = materialize(centroids_df, "centres")
    overlaps_df = (
        skew_join(entries_df.drop("weight"), centroids_df, ["partner", "column"])
        .groupBy("row", "size", "partner")
        .agg(F.sum("weight").alias("shared"))
    )
    centroid_sizes_df = centroids_df.groupBy("partner").agg(
        F.sum("weight").alias("centre")
    )
    margin = (100 + percent) * (
        2 * F.col("shared") - F.col("centre")
    ) - 2 * percent * F.col("size")
    return skew_join(overlaps_df, centroid_sizes_df, "partner").select(
        "row", "partner", margin.alias("margin")
    )
