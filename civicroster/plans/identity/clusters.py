"""Cluster contact ids by person and merge each cluster into a golden record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text, is_blank
from civicroster.operators.components import connected_components
from civicroster.operators.frames import not_null
from civicroster.operators.joins import skew_join, star_edges
from civicroster.sources.feeds import Feeds
from civicroster.sources.warehouse import Warehouse

MIN_PHONE_LENGTH = 7
MERGED_COLUMNS = ("place_id", "first_name", "last_name", "emails", "phone", "title")


def cluster_linked_ids(contacts: DataFrame) -> DataFrame:
    """Return ``contact_id``, ``cluster_id`` and ``cluster_size`` for ids linked to another id.

    Two ids are linked if they match on emails and first name, or on phone and last name. Matching
    on the name keeps shared inboxes and switchboards from linking colleagues. Links are transitive.
    Each shared key generates a star graph to avoid enumerating all pairs.
    """
    emails, phone = F.col("emails"), F.col("phone")
    match_rules = [
        (emails, emails.contains("@"), normalize_text(F.col("first_name"))),
        (
            phone,
            F.length(phone) >= MIN_PHONE_LENGTH,
            normalize_text(F.col("last_name")),
        ),
    ]
    match_keys = F.array(
        *(
            F.struct(F.when(is_valid, channel).alias("channel"), name.alias("name"))
            for channel, is_valid, name in match_rules
        )
    )
    contact_keys = not_null(contacts.select("contact_id", F.inline(match_keys))).filter(
        F.col("name") != ""
    )
    edges = star_edges(contact_keys, ["channel", "name"], "contact_id").select(
        "leader", "contact_id"
    )
    return connected_components(edges).toDF("contact_id", "cluster_id", "cluster_size")


def with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster id and size for each ``contact_id``. Unlinked ids form singleton clusters."""
    return skew_join(df, clusters, "contact_id", "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", "contact_id"),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def build_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Map each contact id to its ``cluster_id`` (the cluster's lowest id) and ``cluster_size``."""
    return with_cluster(
        not_null(contacts.select("contact_id")).distinct(), cluster_linked_ids(contacts)
    )


def build_golden_records(contacts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per cluster with the latest non-blank value of each column."""
    latest_values = (
        F.max(F.when(~is_blank(F.col(name)), F.struct("created_at", name)))[name].alias(
            name
        )
        for name in MERGED_COLUMNS
    )
    return (
        with_cluster(
            not_null(contacts, "contact_id"), clusters.filter(F.col("cluster_size") > 1)
        )
        .groupBy("cluster_id", "cluster_size")
        .agg(*latest_values, F.min("created_at").alias("first_created_at"))
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contact ids that are transitively linked by shared emails and phones."""
    return build_identity_clusters(Feeds(spark, data_dir).contacts)


def golden_contacts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one golden record per person, along with the contact-to-cluster mapping."""
    contacts = Feeds(spark, data_dir).contacts
    warehouse = Warehouse(spark, target)
    clusters = warehouse.rebuild("contact_clusters", build_identity_clusters(contacts))
    return warehouse.rebuild(
        "golden_contacts", build_golden_records(contacts, clusters)
    )
