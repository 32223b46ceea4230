"""Contact data quality reports: date recovery, multi-value email fields and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.contact import is_well_formed_address
from civicroster.functions.text import normalize_text, is_blank, row_digest
from civicroster.functions.times import javascript_instant, to_instant
from civicroster.operators.cleaning import passes_filter
from civicroster.operators.frames import not_null
from civicroster.operators.joins import skew_join
from civicroster.sources.feeds import Feeds
from civicroster.tables import CONTACTS

COMPARED_COLUMNS = [
    field.name for field in CONTACTS.text_fields if field.name != "contact_id"
]


def parse_creation_dates(raw_contacts: DataFrame) -> DataFrame:
    """Parses ``created_at`` in ISO or JavaScript format for raw contacts with an email or phone."""
    raw_date = F.col("created_at")
    parsed = raw_contacts.filter(passes_filter(raw_contacts, CONTACTS)).withColumns(
        {"iso": to_instant(raw_date), "javascript": javascript_instant(raw_date)}
    )
    date_format = (
        F.when(is_blank(raw_date), "blank")
        .when(F.col("iso").isNotNull(), "iso")
        .when(F.col("javascript").isNotNull(), "javascript")
        .otherwise("unreadable")
    )
    timestamp = F.coalesce("iso", "javascript")
    return parsed.select(
        "contact_id", timestamp.alias("created_at"), date_format.alias("date_form")
    )


def explode_email_addresses(contacts: DataFrame) -> DataFrame:
    """Returns one row per contact id and distinct email address, with its domain if well-formed."""
    address = F.col("address")
    return (
        not_null(contacts, "contact_id")
        .select("contact_id", F.explode(F.split("emails", "[,;]")).alias("piece"))
        .select("contact_id", normalize_text(F.col("piece")).alias("address"))
        .filter(address != "")
        .distinct()
        .withColumn("well_formed", is_well_formed_address(address))
        .withColumn(
            "domain", F.when(F.col("well_formed"), F.substring_index(address, "@", -1))
        )
    )


def classify_updates(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Classifies each cleaned update as new, unchanged or changed, and lists the changed columns.

    A column has changed if no existing row for the contact id has the update's value. Columns are
    unpivoted and anti-joined, which avoids a many-to-many join for ids with many rows and updates.
    """
    # Compare the id like any other column: if it has no match, the contact is new.
    lookup_cols = ["contact_id", *COMPARED_COLUMNS]
    join_keys = ["contact_id", "position", "value"]
    # Wrap each value in a struct to make the join null-safe.
    unpivoted = F.posexplode(
        F.array([F.struct(F.col(name).alias("text")) for name in lookup_cols])
    )

    hashed_updates = not_null(updates, "contact_id").withColumn(
        "version", row_digest(*lookup_cols)
    )
    incoming = hashed_updates.select(
        "version", "contact_id", unpivoted.alias("position", "value")
    )
    updated_ids = hashed_updates.select("contact_id").distinct()
    matched_contacts = skew_join(contacts, updated_ids, "contact_id", "left_semi")
    existing = matched_contacts.select(
        "contact_id", unpivoted.alias("position", "value")
    ).distinct()
    differences = (
        skew_join(incoming, existing, join_keys, "left_anti")
        .groupBy("version")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )

    positions = F.col("positions")
    change_kind = (
        F.when(positions[0] == 0, "new")
        .when(positions[0] > 0, "changed")
        .otherwise("unchanged")
    )
    changed_cols = F.transform(positions, lambda position: F.lit(lookup_cols)[position])
    return skew_join(hashed_updates, differences, "version", "left").select(
        "contact_id",
        "updated_at",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.array_join(changed_cols, ",")).alias(
            "changed_columns"
        ),
    )


def recover_javascript_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the JavaScript-style creation dates that cleaning converts to null."""
    return parse_creation_dates(Feeds(spark, data_dir).raw("contacts"))


def split_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explodes ``emails`` into one row per address, with its domain and a ``well_formed`` flag."""
    return explode_email_addresses(Feeds(spark, data_dir).raw("contacts"))


def contact_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whether each contact update is new, unchanged or changed, and in which columns."""
    feeds = Feeds(spark, data_dir)
    return classify_updates(feeds.contacts, feeds.contact_updates)
