"""Searches that turn the title search into sales leads: facets, prospects and call lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.entities import (
    customer_places,
    place_ids,
    populations,
    contact_counts,
    technology_uses,
    filter_by_title,
)
from civicroster.operators.frames import (
    count_rows,
    not_null,
    top_rows_per_group,
    union_all,
)
from civicroster.operators.joins import skew_join
from civicroster.plans.defaults import (
    CUSTOMER,
    POPULATION_ABOVE,
    TECHNOLOGY,
    TITLE_KEYWORD,
)
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize


def compute_facet_counts(
    places: DataFrame,
    contacts: DataFrame,
    techstacks: DataFrame,
    keyword: str = TITLE_KEYWORD,
    population_threshold: float = POPULATION_ABOVE,
) -> DataFrame:
    """Count the distinct entities matching the title search by state, technology and size.

    Null is counted as its own facet value.
    """
    employer_ids = place_ids(filter_by_title(contacts, keyword))
    place_attrs = places.select("place_id", "state_abbr", "pop_estimate_2022")
    matched_df = materialize(
        skew_join(place_attrs, employer_ids, "place_id", "left_semi"), "hits"
    )
    entities = populations(matched_df)
    states = matched_df.select("place_id", "state_abbr").distinct()
    usage_df = technology_uses(techstacks)
    entities_without_tech = entities.join(place_ids(usage_df), "place_id", "left_anti")

    is_large = F.col("population") > population_threshold
    facets = [
        ("state", states, F.col("state_abbr")),
        (
            "technology",
            skew_join(usage_df, entities, "place_id", "left_semi"),
            F.col("technology"),
        ),
        ("technology", entities_without_tech, F.lit(None)),
        ("size", entities, F.when(is_large, "large").when(~is_large, "small")),
    ]
    facet_values = union_all(
        df.select(F.lit(facet).alias("facet"), value.alias("facet_value"))
        for facet, df, value in facets
    )
    return count_rows(facet_values, ["facet", "facet_value"], "entities")


def find_prospects(
    places: DataFrame,
    contacts: DataFrame,
    techstacks: DataFrame,
    mappings: DataFrame,
    customer_id: str = CUSTOMER,
    technology: str = TECHNOLOGY,
    population_above: float = POPULATION_ABOVE,
) -> DataFrame:
    """Return large entities with the technology and finance contacts not in the customer's CRM."""
    customer_stats = (
        customer_places(mappings)
        .groupBy("place_id")
        .agg(
            F.count("*").alias("other_customers"),
            F.bool_or(F.col("customer_id") == customer_id).alias("is_mapped"),
        )
    )
    return (
        populations(places)
        .filter(F.col("population") > population_above)
        .join(place_ids(techstacks.filter(F.col("name") == technology)), "place_id")
        .join(
            contact_counts(
                filter_by_title(contacts, TITLE_KEYWORD), "finance_contacts"
            ),
            "place_id",
        )
        .join(customer_stats, "place_id", "left")
        .fillna({"other_customers": 0, "is_mapped": False})
        .filter(~F.col("is_mapped"))
        .drop("is_mapped")
    )


def build_call_list(
    places: DataFrame, contacts: DataFrame, keyword: str = TITLE_KEYWORD, top_n: int = 3
) -> DataFrame:
    """Return each entity's newest contacts with a matching title, and its ``candidates`` count."""
    candidates = (
        not_null(filter_by_title(contacts, keyword), "place_id", "contact_id")
        .groupBy("place_id", "contact_id")
        .agg(F.max("created_at").alias("created_at"))
    )
    newest_first = [F.desc_nulls_last("created_at"), "contact_id"]
    totals = count_rows(candidates, ["place_id"], "candidates").join(
        place_ids(places), "place_id"
    )
    return (
        top_rows_per_group(candidates, "place_id", newest_first, top_n, "pick_no")
        .join(totals, "place_id")
        .select("place_id", "pick_no", "contact_id", "created_at", "candidates")
    )


def title_search_facets(
    spark: SparkSession, data_dir: str, keyword: str = TITLE_KEYWORD
) -> DataFrame:
    """Count the title search's entities by state, technology and size, for faceted filtering."""
    feeds = Feeds(spark, data_dir)
    return compute_facet_counts(feeds.places, feeds.contacts, feeds.techstacks, keyword)


def customer_prospects(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = CUSTOMER,
    technology: str = TECHNOLOGY,
    population_above: float = POPULATION_ABOVE,
) -> DataFrame:
    """List large entities outside a customer's CRM that use a technology and have finance staff."""
    feeds = Feeds(spark, data_dir)
    tables = feeds.places, feeds.contacts, feeds.techstacks, feeds.mappings
    return find_prospects(*tables, customer_id, technology, population_above)


def top_contacts_per_entity(
    spark: SparkSession, data_dir: str, keyword: str = TITLE_KEYWORD, picks: int = 3
) -> DataFrame:
    """Build a call list of each entity's newest reachable contacts with a matching title."""
    feeds = Feeds(spark, data_dir)
    return build_call_list(feeds.places, feeds.contacts, keyword, picks)
