"""Per-key deduplication and aggregation, used in reports and for upserts into keyed tables.

These use aggregates rather than windows: partial aggregation before the shuffle reduces a hot key
to one row per task. Results do not depend on row order or partitioning.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicroster.operators.frames import not_null
from civicroster.operators.joins import skew_join
from civicroster.tables import CONTACT_SYNC_STATUS, CONTACTS, PLACES

# Keep the latest version of a contact; break ties on the remaining columns, in table order.
CONTACT_PRECEDENCE = (
    "updated_at",
    *(name for name in CONTACTS.columns if name not in ("contact_id", "updated_at")),
)
# Keep the latest version of a place; break ties first on the columns shown in search results.
PLACE_PRECEDENCE = tuple(
    dict.fromkeys(
        ["updated_at", "display_name", "pop_estimate_2022", *PLACES.columns[1:]]
    )
)
# Keep the latest sync report; break ties by the greatest status.
SYNC_PRECEDENCE = ("last_synced_at", "synced_status")


def greatest_row(order_by: Sequence[Column | str]) -> Column:
    """Return an aggregate for the maximum struct of these columns, with nulls sorting lowest."""
    return F.max(F.struct(*order_by))


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, returning the ``order_by`` columns of the row that sorts highest."""
    return (
        rows.groupBy(*keys)
        .agg(greatest_row(order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, dropping keys with no nonzero sum."""
    measures = [name for name in rows.columns if name not in keys]
    sums = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    return sums.filter(
        F.array_contains(F.array([F.col(name) != 0 for name in measures]), True)
    )


def highest_ranked(rows: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Return the distinct rows with the maximum ``rank_col`` for each key, including ties."""
    max_ranks = rows.groupBy(key).agg(F.max(rank_col).alias(rank_col))
    return skew_join(rows.distinct(), max_ranks, [key, rank_col], "left_semi")


def current_contacts(rows: DataFrame) -> DataFrame:
    """Return one full row per contact id: its latest update, or its highest-precedence base row.

    ``origin`` is null on a base row and ``inserted`` on an update. In the result it is ``kept``,
    ``inserted`` or, for an id that has both, ``updated``. Only updates have an ``updated_at``.
    """
    is_update = F.coalesce(F.col("origin") != "kept", F.lit(False))
    merged = (
        not_null(rows, "contact_id")
        .withColumn("updated_at", F.when(is_update, F.col("updated_at")))
        .groupBy("contact_id")
        .agg(
            greatest_row([is_update.alias("is_update"), *CONTACT_PRECEDENCE]).alias(
                "winner"
            ),
            F.bool_and(F.col("origin").eqNullSafe("inserted")).alias("is_new"),
        )
    )
    origin = F.when(F.col("is_new"), "inserted").when(
        F.col("winner.is_update"), "updated"
    )
    contacts = merged.select(
        "contact_id", "winner.*", origin.otherwise("kept").alias("origin")
    )
    return contacts.drop("is_update")


def current_places(rows: DataFrame) -> DataFrame:
    """Return each place's latest update, or all its base rows (null ``origin``) if it has none."""
    updates = not_null(rows, "place_id", "origin")
    latest = greatest_per_key(updates, PLACES.key, [*PLACE_PRECEDENCE, "origin"])
    base = rows.filter(F.col("origin").isNull())
    return skew_join(
        base, latest.select("place_id"), "place_id", "left_anti"
    ).unionByName(latest)


def current_sync_status(reports: DataFrame) -> DataFrame:
    """Return the latest sync report for each contact and customer."""
    table = CONTACT_SYNC_STATUS
    return greatest_per_key(reports, table.key, SYNC_PRECEDENCE).select(table.columns)


class MergeRule(NamedTuple):
    """The stored schema of a merge target and the function that combines its rows."""

    schema: StructType
    combine: Callable[[DataFrame], DataFrame]


MERGE_RULES = {
    PLACES: MergeRule(PLACES.schema.add("origin", "string"), current_places),
    CONTACTS: MergeRule(CONTACTS.schema.add("origin", "string"), current_contacts),
    CONTACT_SYNC_STATUS: MergeRule(CONTACT_SYNC_STATUS.schema, current_sync_status),
}
