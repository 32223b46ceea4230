"""Lookalike model trained on the entities in a customer's CRM."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.functions.text import normalize_text, normalize_alphanumeric
from civicroster.operators.entities import (
    filter_with_place_id,
    filter_by_customer,
    place_ids,
    technology_stacks,
)
from civicroster.plans.defaults import CUSTOMER
from civicroster.plans.learning.models import with_probability
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize

FEATURE_BUCKETS = 2**12
MAX_POPULATION = 1e10
# Chosen by cross-validation on the training entities of several customers.
REGULARIZATION_STRENGTH = 25


def compute_fit_scores(
    places: DataFrame,
    techstacks: DataFrame,
    mappings: DataFrame,
    customer_id: str = CUSTOMER,
) -> DataFrame:
    """Predict each entity's probability of being mapped from population, state, level and stack.

    Entities whose id ends in 0 to 3 are held out of training, so their scores show how well the
    model ranks unseen entities.
    """
    normalized_techstacks = techstacks.withColumn(
        "name", normalize_alphanumeric(F.col("name"))
    )
    mapped_places = place_ids(filter_by_customer(mappings, customer_id)).withColumn(
        "mapped", F.lit(True)
    )
    stack = F.coalesce("stack", F.array())
    log_population = F.when(
        F.col("population").between(1, MAX_POPULATION), F.log("population")
    )
    categorical_features = F.array(
        _categorical_feature("state", F.col("state")),
        _categorical_feature("level", F.col("level")),
        _categorical_feature("sized", log_population.isNotNull()),
    )
    entities = materialize(
        filter_with_place_id(places)
        .groupBy("place_id")
        .agg(
            F.max("pop_estimate_2022").alias("population"),
            F.max(normalize_text(F.col("state_abbr"))).alias("state"),
            F.max("sum_lev").alias("level"),
        )
        .join(technology_stacks(normalized_techstacks), "place_id", "left")
        .join(mapped_places, "place_id", "left")
        .select(
            "place_id",
            F.col("mapped").isNotNull().alias("mapped"),
            F.col("place_id").rlike(r"[0-3]\z").alias("held_out"),
            log_population.alias("size"),
            F.log1p(F.size(stack)).alias("stack_size"),
            F.concat(categorical_features, stack).alias("traits"),
        ),
        "entities",
    )

    entities = entities.fillna({"size": entities.agg(F.avg("size")).first()[0] or 0.0})
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=FEATURE_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=["size", "stack_size", "hashed"], outputCol="features"
    )
    encoded = assembler.transform(hashing_tf.transform(entities))
    train_df = encoded.filter(~F.col("held_out")).withColumns(
        {"label": F.col("mapped"), "weight": F.lit(1)}
    )
    scored = with_probability(encoded, train_df, "score", REGULARIZATION_STRENGTH)
    return scored.select("place_id", "mapped", "held_out", "score")


def _categorical_feature(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def score_customer_fit(
    spark: SparkSession, data_dir: str, customer_id: str = CUSTOMER
) -> DataFrame:
    """Score each entity's similarity to those in a customer's CRM, to rank prospects."""
    feeds = Feeds(spark, data_dir)
    return compute_fit_scores(
        feeds.places, feeds.techstacks, feeds.mappings, customer_id
    )
