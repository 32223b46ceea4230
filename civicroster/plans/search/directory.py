"""A materialized directory with one search-ready row per entity, partitioned by state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import concat_distinct
from civicroster.operators.entities import (
    filter_with_place_id,
    entity_summaries,
    contact_counts,
    technology_lists,
)
from civicroster.operators.merging import greatest_per_key
from civicroster.sources.feeds import Feeds
from civicroster.sources.warehouse import Warehouse


def build_directory_rows(
    places: DataFrame, contacts: DataFrame, techstacks: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return one row per entity with its contact count, technologies and customers.

    Entities are deduplicated by keeping the row with the greatest population. All inputs are
    aggregated to one row per place, so the joins share one partitioning and have no key skew.
    """
    entities = greatest_per_key(
        entity_summaries(filter_with_place_id(places)),
        ["place_id"],
        ["population", "entity_name", "state_abbr"],
    )
    customers = mappings.groupBy("place_id").agg(
        concat_distinct("customer_id").alias("customers")
    )
    for agg_df in (contact_counts(contacts), technology_lists(techstacks), customers):
        entities = entities.join(agg_df, "place_id", "left")
    return entities.fillna({"contacts": 0})


class EntityDirectory:
    """The entity directory table, partitioned by state to allow partition pruning."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(
            "entity_directory",
            "place_id string, entity_name string, state_abbr string, population double, "
            "contacts bigint, technologies string, customers string, state string",
            partition_by=["state"],
        )

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the directory. Rebalancing spreads a large state across many write tasks."""
        partitioned_df = df.withColumn(
            "state", _state_partition_value(F.col("state_abbr"))
        )
        self._table.replace(partitioned_df.hint("rebalance", "state"))

    def read(self) -> DataFrame:
        return self._table.read().drop("state")

    def read_state(self, state_abbr: str | None) -> DataFrame:
        """Return the entities with exactly this ``state_abbr``, scanning only its partition."""
        state = F.lit(state_abbr).cast("string")
        partition_df = self._table.read().filter(
            F.col("state") == _state_partition_value(state)
        )
        return partition_df.filter(F.col("state_abbr").eqNullSafe(state)).drop("state")


def _state_partition_value(state_abbr: Column) -> Column:
    """Normalize a state code to a partition value, mapping invalid codes to ``other``.

    Partition directory names cannot distinguish null from ``''``, or values differing only in case.
    """
    code = F.upper(F.trim(state_abbr))
    return F.when(code.rlike(r"^[A-Z]{2}\z"), code).otherwise("other")


def build_entity_directory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each entity's contact count, technologies and customers, partitioned by state."""
    feeds = Feeds(spark, data_dir)
    directory = EntityDirectory(Warehouse(spark, target))
    entities = build_directory_rows(
        feeds.places, feeds.contacts, feeds.techstacks, feeds.mappings
    )
    directory.rebuild(entities)
    return directory.read()
