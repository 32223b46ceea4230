"""Ancestry resolution and subtree rollups over the entity hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.entities import (
    filter_with_place_id,
    filter_by_customer,
    place_ids,
    contact_counts,
    technology_uses,
)
from civicroster.operators.frames import union_all
from civicroster.operators.hierarchy import Hierarchy
from civicroster.operators.joins import skew_join
from civicroster.plans.defaults import CUSTOMER
from civicroster.sources.feeds import Feeds


def build_parent_edges(places: DataFrame) -> DataFrame:
    """Map each ``node`` to its lowest ``parent`` id, ignoring self-references and unknown ids."""
    entities = place_ids(places)
    parent_candidates = places.filter(F.col("parent_id") != F.col("place_id")).select(
        "place_id", "parent_id"
    )
    parents = (
        skew_join(
            parent_candidates, entities.toDF("parent_id"), "parent_id", "left_semi"
        )
        .groupBy("place_id")
        .agg(F.min("parent_id"))
    )
    return entities.join(parents, "place_id", "left").toDF("node", "parent")


def resolve_ancestry(places: DataFrame) -> DataFrame:
    """Return each entity's parent, root, depth and node type (``standing``) in the hierarchy."""
    hierarchy = Hierarchy(build_parent_edges(places))
    node_type = (
        F.when(F.col("depth") == 0, "root")
        .when(F.col("depth") > 0, "nested")
        .when(F.col("ring").isNotNull(), "on_ring")
        .otherwise("below_ring")
    )
    return (
        hierarchy.parents()
        .join(hierarchy.roots(), "node")
        .join(hierarchy.ring_members(), "node", "left")
        .select("node", "parent", "root", "depth", node_type)
        .toDF("place_id", "parent_id", "root_id", "depth", "standing")
    )


def compute_subtree_totals(
    places: DataFrame, contacts: DataFrame, techstacks: DataFrame
) -> DataFrame:
    """Count entities, contacts and distinct technologies over each entity and its descendants."""
    facts = union_all(
        [
            place_ids(places).withColumn("members", F.lit(1).cast("long")),
            contact_counts(contacts),
            technology_uses(techstacks),
        ],
        fill_missing=True,
    ).withColumnRenamed("place_id", "node")
    return (
        Hierarchy(build_parent_edges(places))
        .subtree_sums(facts, by=["technology"])
        .groupBy(F.col("node").alias("place_id"))
        .agg(
            F.sum("members").alias("family_size"),
            F.coalesce(F.sum("contacts"), F.lit(0)).alias("contacts"),
            F.count("technology").alias("technology_count"),
        )
        .filter(F.col("family_size").isNotNull())
    )


def resolve_inherited_accounts(
    places: DataFrame, mappings: DataFrame, customer_id: str = CUSTOMER
) -> DataFrame:
    """Link each entity to itself if the customer maps it, or else to its nearest mapped ancestor.

    Removing the parent edges of mapped entities reduces this to finding each node's root.
    """
    accounts = (
        filter_with_place_id(filter_by_customer(mappings, customer_id))
        .groupBy(F.col("place_id").alias("node"))
        .agg(F.min("external_crm_id").alias("external_crm_id"))
    )
    parent_if_unmapped = F.when(
        F.col("external_crm_id").isNull(), F.col("parent")
    ).alias("parent")
    edges = (
        build_parent_edges(places)
        .join(accounts, "node", "left")
        .select("node", parent_if_unmapped)
    )
    return (
        skew_join(
            Hierarchy(edges).roots(), accounts.withColumnRenamed("node", "root"), "root"
        )
        .select("node", "root", "depth", "external_crm_id")
        .toDF("place_id", "account_place_id", "hops", "external_crm_id")
    )


def place_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's top-level government and depth, and flag cycles."""
    return resolve_ancestry(Feeds(spark, data_dir).places)


def place_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contacts and technologies so each entity's totals include its descendants."""
    feeds = Feeds(spark, data_dir)
    return compute_subtree_totals(feeds.places, feeds.contacts, feeds.techstacks)


def inherited_customer_accounts(
    spark: SparkSession, data_dir: str, customer_id: str = CUSTOMER
) -> DataFrame:
    """Propagate a customer's accounts to the descendants of its mapped entities."""
    feeds = Feeds(spark, data_dir)
    return resolve_inherited_accounts(feeds.places, feeds.mappings, customer_id)
