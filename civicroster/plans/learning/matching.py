"""Probabilistic record linkage for contacts.

Records are compared on first name, last name, title and contact details (email, phone or place).
Agreement on a rare value gets more weight, so a personal phone is stronger evidence than a
switchboard or a large employer. How often true matches differ by a typo, an initial, a new email or
a job change is estimated from the feeds. Versions of the same contact id anchor that estimate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_alphanumeric, null_if_empty
from civicroster.operators.blocking import generate_candidate_pairs
from civicroster.operators.frames import count_rows, not_null
from civicroster.operators.joins import skew_join
from civicroster.operators.sieve import (
    possible_matches,
    find_duplicate_values,
    with_possible_match,
)
from civicroster.plans.identity.clusters import MIN_PHONE_LENGTH
from civicroster.plans.learning.linkage import DIFFERENT, match_probability
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize

# Records are compared if they match on all columns of any blocking key. Each key tolerates a
# different kind of change. Records are also blocked on each email address plus first initial.
BLOCKING_KEYS = (
    ("contact_id",),
    ("phone", "first"),
    ("phone", "last"),
    ("place_id", "last", "first"),
    ("place_id", "last", "initial"),
    ("place_id", "first", "title", "last_start"),
    ("place_id", "first", "title", "last_end"),
    ("first", "last", "title"),
)
# Columns used to split oversized blocks.
SECONDARY_BLOCKING_KEYS = (
    "last_start",
    "last_end",
    "first",
    "title",
    "phone",
    "place_id",
    "last",
    "emails",
)
# Columns whose values also match when abbreviated or misspelt.
FUZZY_MATCH_KEYS = ("first", "last", "title")
_FREQUENCY_COLUMNS = ("first", "initial", "last", "title", "phone", "place_id")


def compute_match_probabilities(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return candidate pairs ``contact_id_a < contact_id_b`` with their match probability.

    Records are compared within blocks. A pair in a block is pruned only if a name disagrees
    completely and every value the two share is also shared by many other names. To group ids by
    person, take the connected components of the high-probability pairs.
    """
    versions = not_null(contacts.unionByName(updates), "contact_id")
    records = _deduplicate_records(
        materialize(_normalize_contacts(versions), "profiles")
    )
    record_count = records.count()
    pairs = materialize(_generate_candidate_pairs(records), "pairs")
    paired_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("record")
    ).distinct()
    enriched_records = materialize(
        _with_value_frequencies(records, paired_ids), "paired"
    )
    for side, join_key in (("a", "left"), ("b", "right")):
        record_structs = enriched_records.select(
            F.col("record").alias(join_key), F.struct("*").alias(side)
        )
        pairs = skew_join(pairs, record_structs, join_key)

    comparisons = _build_comparisons(F.col("a"), F.col("b"))
    u_probabilities = (
        F.least(F.col(name).bearers / max(record_count, 1), F.lit(1.0))
        for name in comparisons
    )
    comparison_vectors = pairs.withColumns(comparisons).select(
        F.least("a.contact_id", "b.contact_id").alias("contact_id_a"),
        F.greatest("a.contact_id", "b.contact_id").alias("contact_id_b"),
        (F.col("a.contact_id") == F.col("b.contact_id")).alias("same_id"),
        *(F.col(name).level.alias(name) for name in comparisons),
        (-sum(map(F.log, u_probabilities))).alias("surprise"),
    )
    comparison_vectors = materialize(comparison_vectors, "comparisons")
    probability = match_probability(comparison_vectors, list(comparisons), record_count)
    return (
        comparison_vectors.filter(~F.col("same_id"))
        .groupBy("contact_id_a", "contact_id_b")
        .agg(F.max(probability).alias("match_probability"))
    )


def _normalize_contacts(contacts: DataFrame) -> DataFrame:
    """Normalize contact fields for comparison, using null for missing values."""
    email_tokens = F.transform(
        F.split(F.coalesce("emails", F.lit("")), "[;,]"), lambda token: F.trim(token)
    )
    addresses = F.sort_array(
        F.array_distinct(F.filter(email_tokens, lambda token: token.contains("@")))
    )
    # Capture the digits after any North American country code, rejecting a single repeated digit.
    phone_pattern = rf"^\+?(?:1(?=\d{{10}}))?+(?!(\d)\1*\z)(\d{{{MIN_PHONE_LENGTH},}})"
    profiles = contacts.select(
        "contact_id",
        "place_id",
        null_if_empty(normalize_alphanumeric(F.col("first_name"))).alias("first"),
        null_if_empty(normalize_alphanumeric(F.col("last_name"))).alias("last"),
        null_if_empty(normalize_alphanumeric(F.col("title"))).alias("title"),
        addresses.alias("emails"),
        null_if_empty(F.regexp_extract("phone", phone_pattern, 2)).alias("phone"),
    )
    return profiles.withColumns(
        {
            "record": F.xxhash64(*profiles.columns, *map(F.isnull, profiles.columns)),
            "initial": F.substring("first", 1, 1),
            "last_start": F.substring("last", 1, 3),
            "last_end": F.right("last", F.lit(3)),
        }
    )


def _deduplicate_records(profiles: DataFrame) -> DataFrame:
    """Deduplicate records, shuffling only the possible duplicates."""
    flagged = with_possible_match(
        profiles, find_duplicate_values(profiles, "record"), "repeated"
    )
    deduplicated = materialize(flagged.filter("repeated").distinct(), "repeated")
    return flagged.filter("NOT repeated").unionByName(deduplicated).drop("repeated")


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    def hash_blocking_key(index: int, columns: tuple[str, ...]) -> Column:
        return F.when(
            F.concat(*columns).isNotNull(), F.xxhash64(F.lit(index), *columns)
        )

    key_blocks = F.array(
        *(
            hash_blocking_key(index, columns)
            for index, columns in enumerate(BLOCKING_KEYS)
        )
    )
    email_blocks = F.transform("emails", lambda address: F.xxhash64(address, "initial"))
    block_id = F.explode(F.concat(key_blocks, email_blocks)).alias("block")
    block_members = not_null(
        records.select("record", "first", "last", block_id), "block"
    )
    return generate_candidate_pairs(
        block_members, records, SECONDARY_BLOCKING_KEYS, FUZZY_MATCH_KEYS
    )


def _with_value_frequencies(records: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Return at least the records in ``record_ids``, with each value's frequency in ``bearers``."""

    def unpivot_values(df: DataFrame) -> DataFrame:
        value_array = F.concat(F.array(*_FREQUENCY_COLUMNS), "emails")
        values = df.select("record", F.posexplode(value_array).alias("place", "value"))
        values = values.withColumn(
            "column", F.least("place", F.lit(len(_FREQUENCY_COLUMNS)))
        )
        return not_null(values).withColumn("value", F.xxhash64("column", "value"))

    candidates = possible_matches(records, record_ids)
    duplicate_counts = count_rows(unpivot_values(records), ["value"], "count").filter(
        F.col("count") > 1
    )
    column_frequencies = (
        F.max(F.when(F.col("column") == index, F.col("count"))).alias(name)
        for index, name in enumerate(_FREQUENCY_COLUMNS)
    )
    email_frequencies = F.collect_list(
        F.when(F.col("column") == len(_FREQUENCY_COLUMNS), F.struct("value", "count"))
    )
    frequencies = F.struct(
        *column_frequencies, email_frequencies.alias("emails")
    ).alias("bearers")
    value_counts = skew_join(
        unpivot_values(candidates), duplicate_counts, "value", "left"
    ).fillna({"count": 1})
    comparison_fields = candidates.select(
        "record", "contact_id", "first", "last", "title", "phone", "place_id"
    )
    return comparison_fields.join(
        value_counts.groupBy("record").agg(frequencies), "record"
    )


def _build_comparisons(a: Column, b: Column) -> dict[str, Column]:
    """Return each field's agreement ``level`` and how many records agree as well (``bearers``)."""

    def build_outcome(level: str, frequency: Column | None = None) -> Column:
        return F.struct(
            F.lit(level).alias("level"), F.lit(frequency).cast("long").alias("bearers")
        )

    def compare_strings(name: str, prefix_frequency: Column | None = None) -> Column:
        combined_frequency = a.bearers[name] + b.bearers[name]
        is_prefix = a[name].startswith(b[name]) | b[name].startswith(a[name])
        return (
            F.when(a[name] == b[name], build_outcome("equal", a.bearers[name]))
            .when(
                is_prefix,
                build_outcome(
                    "shortened",
                    (
                        combined_frequency
                        if prefix_frequency is None
                        else prefix_frequency
                    ),
                ),
            )
            .when(
                F.levenshtein(a[name], b[name], 1) == 1,
                build_outcome("misspelt", combined_frequency),
            )
            .when(a[name] != b[name], build_outcome(DIFFERENT))
        )

    # An email or phone implies the employer, so only the rarest shared value counts as evidence.
    shared_email_frequency = F.array_min(
        F.array_intersect(a.bearers.emails, b.bearers.emails)["count"]
    )
    field_matches = {name: a[name] == b[name] for name in ("phone", "place_id")}
    min_frequency = F.least(
        shared_email_frequency,
        *(F.when(field_matches[name], a.bearers[name]) for name in field_matches),
    )
    field_matches = {"email": shared_email_frequency.isNotNull(), **field_matches}
    contact_details_comparison = F.coalesce(
        *(
            F.when(is_match, build_outcome(f"same {name}", min_frequency))
            for name, is_match in field_matches.items()
        ),
        F.when(~field_matches["place_id"], build_outcome(DIFFERENT)),
    )
    return {
        "first": compare_strings("first", prefix_frequency=a.bearers["initial"]),
        "last": compare_strings("last"),
        "title": compare_strings("title"),
        "whereabouts": contact_details_comparison,
    }


def learned_contact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contact id pairs as matches, tolerating typos, initials, new emails and job changes."""
    feeds = Feeds(spark, data_dir)
    return compute_match_probabilities(feeds.contacts, feeds.contact_updates)
