"""Coverage and mapping conflict reports for customers' CRM accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import is_non_empty
from civicroster.operators.cooccurrence import count_shared_places
from civicroster.operators.entities import (
    filter_with_place_id,
    customer_places,
    populations,
    place_contacts,
)
from civicroster.operators.frames import count_rows
from civicroster.operators.joins import skew_join
from civicroster.sources.feeds import Feeds

# 2^14 registers give a standard error of 0.8 % in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def find_conflicting_mappings(mappings: DataFrame) -> DataFrame:
    """Find mappings where an account has multiple entities or an entity has multiple accounts."""
    distinct_mappings = (
        filter_with_place_id(mappings)
        .select("customer_id", "external_crm_id", "place_id")
        .distinct()
    )
    group_keys = {
        "places_of_account": ["customer_id", "external_crm_id"],
        "accounts_of_place": ["customer_id", "place_id"],
    }
    with_counts = distinct_mappings
    for count_col, keys in group_keys.items():
        ambiguous = count_rows(distinct_mappings, keys, count_col).filter(
            F.col(count_col) > 1
        )
        with_counts = skew_join(with_counts, ambiguous, keys, "left")
    return (
        with_counts.dropna(how="all", subset=list(group_keys))
        .fillna(1)
        .select(*distinct_mappings.columns, *group_keys)
    )


def summarize_owner_books(
    mappings: DataFrame, places: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the distinct entity count, population and distinct contact count per account owner.

    Contacts are pre-aggregated per entity and the counts are summed, so a large entity's contacts
    never fan out across its owners. Only the few contacts listed at multiple entities are joined to
    each owner's book of accounts, to correct for double counting.
    """
    # Wrap the join key in a struct so that books with a null owner still match.
    accounts = mappings.select(
        "place_id", F.struct("customer_id", "account_owner").alias("book")
    )
    owned_places = skew_join(accounts.distinct(), populations(places), "place_id")

    affiliations = place_contacts(contacts)
    multi_place_contacts = count_rows(affiliations, ["contact_id"], "places").filter(
        F.col("places") > 1
    )
    duplicate_counts = (
        skew_join(
            skew_join(affiliations, multi_place_contacts, "contact_id", "left_semi"),
            owned_places,
            "place_id",
        )
        .groupBy("book")
        .agg((F.count("*") - F.count_distinct("contact_id")).alias("recounted"))
    )
    return (
        skew_join(
            owned_places,
            count_rows(affiliations, ["place_id"], "posts"),
            "place_id",
            "left",
        )
        .groupBy("book")
        .agg(
            F.count("*").alias("entities"),
            F.sum("population").alias("population"),
            F.sum("posts").alias("posts"),
        )
        .join(duplicate_counts, "book", "left")
        .fillna(0, ["posts", "recounted"])
        .withColumn("contacts", F.col("posts") - F.col("recounted"))
        .select("book.*", "entities", "population", "contacts")
    )


def compute_customer_overlap(mappings: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of entity sets for each customer pair that shares an entity."""
    shared_count = F.col("entities_both")
    return count_shared_places(customer_places(mappings), "customer_id").select(
        F.col("item_a").alias("customer_a"),
        F.col("item_b").alias("customer_b"),
        "entities_a",
        "entities_b",
        shared_count.alias("shared_entities"),
        (
            shared_count / (F.col("entities_a") + F.col("entities_b") - shared_count)
        ).alias("similarity"),
    )


def estimate_email_reach(contacts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``emails`` values across each customer's mapped entities.

    Contacts are pre-aggregated into one HyperLogLog sketch per entity before the join to the
    mappings, so a large entity's contacts do not fan out across customers.
    """
    sketches = (
        filter_with_place_id(contacts)
        .filter(is_non_empty(F.col("emails")))
        .groupBy("place_id")
        .agg(F.hll_sketch_agg("emails", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        skew_join(customer_places(mappings), sketches, "place_id")
        .groupBy("customer_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_emails"))
    )


def crm_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mappings between a customer's CRM accounts and entities that are not one-to-one."""
    return find_conflicting_mappings(Feeds(spark, data_dir).mappings)


def account_owner_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account owner's entities, population and reachable contacts."""
    feeds = Feeds(spark, data_dir)
    return summarize_owner_books(feeds.mappings, feeds.places, feeds.contacts)


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between the entities in customers' CRMs."""
    return compute_customer_overlap(Feeds(spark, data_dir).mappings)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct email entries each customer reaches through its entities."""
    feeds = Feeds(spark, data_dir)
    return estimate_email_reach(feeds.contacts, feeds.mappings)
