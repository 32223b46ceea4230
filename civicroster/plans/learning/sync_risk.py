"""Predict sync failures from the customer's sync history and the contact's data quality."""

from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.contact import (
    is_failure,
    is_well_formed_address,
    normalized_phone,
)
from civicroster.functions.text import is_blank
from civicroster.operators.cleaning import clean
from civicroster.operators.constraints import has_overlong_text
from civicroster.operators.frames import count_rows, not_null
from civicroster.operators.joins import skew_join
from civicroster.plans.identity.clusters import MIN_PHONE_LENGTH
from civicroster.plans.learning.models import with_probability
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize
from civicroster.tables import CONTACT_SYNC_STATUS, CONTACTS

TRAIN_BEFORE = datetime(2024, 5, 1, tzinfo=UTC)
FEATURE_BUCKETS = 2**13
REGULARIZATION_STRENGTH = 3


def _data_quality_features() -> dict[str, Column]:
    """Return data quality flags that may predict whether a CRM rejects a raw contact."""
    emails = F.trim("emails")
    return {
        "null_email": emails.isNull(),
        "empty_email": emails == "",
        "several_emails": emails.rlike("[,;]"),
        "broken_email": (emails != "")
        & ~emails.rlike("[,;]")
        & ~is_well_formed_address(emails),
        "has_phone": F.length(normalized_phone(F.col("phone"))) >= MIN_PHONE_LENGTH,
        "too_long": has_overlong_text(CONTACTS),
        **{
            f"no_{name}": is_blank(F.col(name))
            for name in ("place_id", "first_name", "last_name", "title", "department")
        },
    }


def score_failure_risk(
    raw_sync_status: DataFrame,
    raw_contacts: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on attempts before ``train_before`` and score the failure ``risk`` of the rest.

    Takes the raw feeds because cleaning masks the data quality issues that cause sync failures.
    All features are categorical, so identical training examples are grouped and weighted by count.
    """
    attempt_keys = ["contact_id", "customer_id", "last_synced_at"]
    sync_status = clean(not_null(raw_sync_status, "synced_status"), CONTACT_SYNC_STATUS)
    attempts = (
        not_null(sync_status, "last_synced_at")
        .groupBy(*attempt_keys)
        .agg(F.bool_or(is_failure(F.col("synced_status"))).alias("failed"))
    )
    flags = {"known": F.lit(True), **_data_quality_features()}
    contact_features = raw_contacts.groupBy("contact_id").agg(
        *(F.bool_or(flag).alias(name) for name, flag in flags.items())
    )
    flagged = skew_join(attempts, contact_features, "contact_id", "left").fillna(False)
    attempt_features = materialize(flagged, "attempts")

    feature_cols = ["customer_id", *flags]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    is_training = F.col("last_synced_at") < train_before
    train_attempts = attempt_features.filter(is_training).withColumnRenamed(
        "failed", "label"
    )
    train_df = hasher.transform(
        count_rows(train_attempts, [*feature_cols, "label"], "weight")
    )
    scored = with_probability(
        hasher.transform(attempt_features.filter(~is_training)),
        train_df,
        "risk",
        REGULARIZATION_STRENGTH,
    )
    return scored.select(*attempt_keys, "failed", "risk")


def predict_sync_failure(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict sync failures from historical outcomes and contact data quality."""
    feeds = Feeds(spark, data_dir)
    return score_failure_risk(
        feeds.raw("contact_sync_status"), feeds.raw("contacts"), train_before
    )
