"""Run all saved searches in one pass over the contacts.

Each search is indexed by one *blocking key*: its technology, else its email keyword, else its title
keyword. Each contact is exploded into the keys it matches, an equi-join on those keys finds the
candidate searches, and only those are fully evaluated. This avoids a cross join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import empty_if_null, is_non_empty
from civicroster.operators.entities import populations, technology_stacks
from civicroster.operators.frames import not_null
from civicroster.operators.joins import skew_join
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize
from civicroster.sources.warehouse import Warehouse


class SavedSearches:
    """The saved searches, indexed once so that they can be matched against many contacts.

    The searches are few and do not grow with the feeds, so their keywords are collected to the
    driver and embedded in the query plan as literals.
    """

    def __init__(self, searches: DataFrame, places: DataFrame, techstacks: DataFrame):
        blocking_key = (
            F.when(
                F.col("technology").isNotNull(),
                _search_term_key("stack", F.col("technology")),
            )
            .when(
                is_non_empty(F.col("email_keyword")),
                _search_term_key("emails", F.col("email_keyword")),
            )
            .when(
                is_non_empty(F.col("title_keyword")),
                _search_term_key("title", F.col("title_keyword")),
            )
            .otherwise(_search_term_key("any", F.lit("")))
        )
        keyword_cols = {
            name: F.lower(name) for name in ("title_keyword", "email_keyword")
        }
        self._filed = searches.withColumns(keyword_cols).select(
            "*", F.inline(F.array(blocking_key))
        )
        keyword_searches = self._filed.filter(F.col("field").isin("emails", "title"))
        self._keywords = keyword_searches.select("field", "term").distinct().collect()

        technology_names = searches.select(F.col("technology").alias("name")).distinct()
        stacks = technology_stacks(
            skew_join(techstacks, technology_names, "name", "left_semi")
        )
        self._entities = materialize(
            populations(places).join(stacks, "place_id", "left"), "places"
        )

    def matches(self, contacts: DataFrame) -> DataFrame:
        """Return one row per cleaned contact and matching ``search_id``, for known places only."""
        enriched_df = skew_join(
            not_null(contacts, "contact_id"), self._entities, "place_id"
        )
        text_cols = {
            "_emails": F.lower("emails"),
            "_title": F.lower(empty_if_null(F.col("title"))),
        }
        terms_by_field = F.create_map(
            *(F.lit("emails"), self._terms_in("emails", F.col("_emails"))),
            *(F.lit("title"), self._terms_in("title", F.col("_title"))),
            *(F.lit("stack"), F.col("stack")),
            *(F.lit("any"), F.array(F.lit(""))),
        )
        contact_terms = (
            enriched_df.withColumns(text_cols)
            .select("*", F.explode(terms_by_field).alias("field", "terms"))
            .withColumn("term", F.explode("terms"))
        )
        predicates = {
            "title_keyword": F.col("_title").contains(F.col("title_keyword")),
            "email_keyword": F.col("_emails").contains(F.col("email_keyword")),
            "technology": F.array_contains("stack", F.col("technology")),
            "population_above": F.col("population") > F.col("population_above"),
        }
        candidates = skew_join(contact_terms, self._filed, ["field", "term"])
        for name, predicate in predicates.items():
            candidates = candidates.filter(F.col(name).isNull() | predicate)
        return candidates.select("search_id", *contacts.columns)

    def _terms_in(self, field: str, text: Column) -> Column:
        terms = [keyword.term for keyword in self._keywords if keyword.field == field]
        return F.filter(
            F.lit(terms).cast("array<string>"), lambda term: text.contains(term)
        )


def _search_term_key(field: str, term: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), term.alias("term"))


def run_saved_searches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the matches of every saved search and return its contact and entity counts."""
    feeds = Feeds(spark, data_dir)
    searches = feeds.raw("saved_searches")
    matches = SavedSearches(searches, feeds.places, feeds.techstacks).matches(
        feeds.contacts
    )
    stored_matches = Warehouse(spark, target).rebuild(
        "saved_search_matches",
        matches.select("search_id", "contact_id", "place_id").distinct(),
    )
    counts = stored_matches.groupBy("search_id").agg(
        F.count_distinct("contact_id").alias("contacts"),
        F.count_distinct("place_id").alias("entities"),
    )
    return searches.select("search_id").join(counts, "search_id", "left").fillna(0)
