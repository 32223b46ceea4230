"""Streaming job that maintains each entity's technology list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import LIST_SEPARATOR
from civicroster.operators.entities import technology_stacks
from civicroster.operators.merging import greatest_per_key
from civicroster.sources.feeds import Feeds
from civicroster.sources.keyed import KeyedTable
from civicroster.sources.warehouse import Warehouse
from civicroster.streaming.running import read_cleaned_stream, merge_stream


def upsert_technology_lists(techstacks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Track each place's distinct technology names in streaming state and upsert changed lists.

    Names are never removed, so the longest stored list for a place is the latest.
    """
    technology_lists = KeyedTable(
        warehouse.table(
            "entity_technologies",
            "place_id string, technologies string, technology_count int",
        ),
        ["place_id"],
        lambda df: greatest_per_key(
            df, ["place_id"], ["technology_count", "technologies"]
        ),
    )
    updates = technology_stacks(techstacks).select(
        "place_id",
        F.array_join("stack", LIST_SEPARATOR).alias("technologies"),
        F.size("stack").alias("technology_count"),
    )
    merge_stream(updates, warehouse, "entity_technologies", technology_lists)
    return technology_lists.read()


def stream_entity_technologies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the technology lists shown in search results as technology records arrive."""
    techstacks = read_cleaned_stream(Feeds(spark, data_dir), "techstacks")
    return upsert_technology_lists(techstacks, Warehouse(spark, target))
