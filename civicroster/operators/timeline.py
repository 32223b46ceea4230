"""Per-key time series operations that avoid sorting all of a key's rows in one task.

A window partitioned by key alone would send all rows of a hot key to a single task. Instead, rows
are bucketed into periods and sorted within each period. Only one summary row per period enters the
window that spans the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civicroster.functions.times import period_index
from civicroster.operators.frames import union_all

PERIOD = timedelta(hours=1)
_MIN_PERIOD_SENTINEL = -(2**63)


def versions(
    observations: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one version per run of unchanged ``tracked_cols``.

    A key must have at most one observation per timestamp. Null timestamps sort first. The result
    has the key, ``version`` (from 1), the tracked columns, ``valid_from`` and ``valid_to``.
    """
    period_keys = [key, "period"]
    period_window = Window.partitionBy(*period_keys).orderBy("valid_from")
    flagged = observations.select(
        key,
        F.coalesce(
            period_index(F.col(time_col), PERIOD), F.lit(_MIN_PERIOD_SENTINEL)
        ).alias("period"),
        F.col(time_col).alias("valid_from"),
        F.struct(*tracked_cols).alias("state"),
    ).withColumn("changes", F.col("state") != F.lag("state").over(period_window))

    # ``changes`` is null for a period's first observation, as it depends on the previous period.
    summaries = flagged.groupBy(*period_keys).agg(
        F.min(F.struct("valid_from", "state")).alias("first"),
        F.max(F.struct("valid_from", "state")).alias("last"),
        F.count_if("changes").alias("inner_changes"),
        F.min(F.when(F.col("changes"), F.col("valid_from"))).alias(
            "first_inner_change"
        ),
    )
    key_window = Window.partitionBy(key).orderBy("period")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    changed_at_start = F.col("first_changes")
    version_count = F.col("inner_changes") + changed_at_start.cast("int")
    first_change = F.when(changed_at_start, F.col("first.valid_from")).otherwise(
        F.col("first_inner_change")
    )
    period_context = summaries.withColumn(
        "first_changes",
        ~F.col("first.state").eqNullSafe(F.lag("last.state").over(key_window)),
    ).select(
        *period_keys,
        changed_at_start,
        F.coalesce(F.sum(version_count).over(preceding_window), F.lit(0)).alias(
            "earlier_versions"
        ),
        F.min(first_change).over(_later_periods_window(key)).alias("next_change"),
    )

    version_starts = flagged.join(period_context, period_keys).filter(
        F.coalesce("changes", changed_at_start)
    )
    return version_starts.select(
        key,
        (F.col("earlier_versions") + F.row_number().over(period_window))
        .cast("int")
        .alias("version"),
        "state.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(period_window), "next_change").alias(
            "valid_to"
        ),
    )


def aggregate_future_events(
    query_times: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct key and query time, aggregate that key's events at or after that time.

    Both inputs must have non-null ``key`` and ``time_col`` columns. ``aggregates`` maps other event
    columns to functions that can be reapplied to partial results, such as ``min`` or ``sum``.
    Taking the minimum event time makes this a forward as-of join.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }

    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    agg_exprs.append(F.bool_or("asked").alias("asked"))
    queries = query_times.select(key, time_col, F.lit(True).alias("asked"))
    timeline = (
        union_all([queries, events], fill_missing=True)
        .groupBy(key, time_col)
        .agg(*agg_exprs)
        .withColumn("period", period_index(F.col(time_col), PERIOD))
    )
    # Each period gets one row with a null timestamp that summarizes all later periods.
    later_periods = (
        timeline.groupBy(key, "period")
        .agg(*agg_exprs)
        .withColumns(aggregate_over(_later_periods_window(key)))
    )
    future_window = Window.partitionBy(key, "period").orderBy(
        F.desc_nulls_first(time_col)
    )
    return (
        union_all(
            [timeline, later_periods.filter("asked").drop("asked")], fill_missing=True
        )
        .withColumns(aggregate_over(future_window))
        .filter("asked")
        .select(key, time_col, *aggregates)
    )


def _later_periods_window(key: str) -> WindowSpec:
    """Return a window over the key's later periods.

    It is sorted descending because Spark can extend a frame cheaply only at its end.
    """
    latest_first = Window.partitionBy(key).orderBy(F.desc("period"))
    return latest_first.rowsBetween(Window.unboundedPreceding, -1)
