"""Predict departments from job titles."""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text, is_blank, null_if_empty, words
from civicroster.operators.frames import count_rows
from civicroster.operators.joins import salted_join, skew_join
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize

# Pseudo-count that smooths each word's department distribution toward the overall distribution.
# The prior dominates until a word appears in more than this many rows.
PRIOR_ROWS = 2


def predict_departments_by_title(titles: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return a ``predicted_department`` for each distinct ``title_key`` in ``titles``.

    ``train_df`` has ``title_key`` and ``department`` columns. Titles seen in training get their
    most frequent department. Unseen or misspelt ones are classified by naive Bayes on their words.
    The model is a count table applied with a join, so it supports any number of departments.
    """
    titles = titles.select("title_key").distinct()
    title_counts = materialize(
        count_rows(train_df, ["title_key", "department"], "votes"), "votes"
    )
    class_counts = title_counts.groupBy("department").agg(F.sum("votes").alias("size"))
    total, majority_class = class_counts.agg(
        F.sum("size"), F.min(F.struct(-F.col("size"), "department"))
    ).first()
    if not total:
        return titles.withColumn("predicted_department", F.lit(None).cast("string"))

    lookup_results = titles.join(
        _select_best_per_title(title_counts, "votes", "seen"), "title_key", "left"
    )
    word = F.explode(F.array_distinct(words(F.col("title_key"))))
    prior = F.col("size") / total
    word_counts = (
        title_counts.withColumn("word", word)
        .groupBy("word", "department")
        .agg(F.sum("votes").alias("n"))
    )
    word_weights = skew_join(word_counts, class_counts, "department").select(
        "word",
        "department",
        "size",
        F.log1p(F.col("n") / (PRIOR_ROWS * prior)).alias("lift"),
    )
    # Among departments that share no word with a title, only the majority class can score highest.
    scores = (
        salted_join(
            lookup_results.filter("seen IS NULL").withColumn("word", word),
            word_weights,
            "word",
        )
        .groupBy("title_key", "department", "size")
        .agg((F.log("size") + F.sum("lift")).alias("score"))
        .filter(F.col("score") > log(-majority_class[0]))
    )
    prediction = F.coalesce("seen", "guessed", F.lit(majority_class.department))
    return lookup_results.join(
        _select_best_per_title(scores, "score", "guessed"), "title_key", "left"
    ).select("title_key", prediction.alias("predicted_department"))


def _select_best_per_title(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    best_department = F.min(F.struct(-F.col(score_col), "department"))["department"]
    return df.groupBy("title_key").agg(best_department.alias(output_col))


def predict_contact_departments(raw_contacts: DataFrame) -> DataFrame:
    """Predict departments for unlabelled or held-out contacts that have a title.

    Contacts whose id ends in 0 are held out to measure accuracy.
    """
    contacts = raw_contacts.filter(
        F.col("contact_id").isNotNull() & ~is_blank(F.col("title"))
    ).select(
        "contact_id",
        "title",
        normalize_text(F.col("title")).alias("title_key"),
        null_if_empty(normalize_text(F.col("department"))).alias("department"),
    )
    is_training = F.col("department").isNotNull() & ~F.col("contact_id").endswith("0")
    inference_df = contacts.filter(~is_training)
    predictions = skew_join(
        inference_df,
        predict_departments_by_title(inference_df, contacts.filter(is_training)),
        "title_key",
    )
    actual = F.col("department").alias("actual_department")
    return predictions.select("contact_id", "title", actual, "predicted_department")


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on job titles and predict departments for contacts that lack one."""
    return predict_contact_departments(Feeds(spark, data_dir).raw("contacts"))
