"""Technology recommendations and market segmentation based on entities' technology stacks."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.operators.cooccurrence import count_shared_places
from civicroster.operators.entities import technology_stacks
from civicroster.operators.frames import (
    count_rows,
    not_null,
    top_rows,
    top_rows_per_group,
    union_all,
)
from civicroster.operators.joins import skew_join, repartition_for_compute
from civicroster.sources.feeds import Feeds
from civicroster.sources.scratch import materialize, materialize_with_count

# Minimum fraction of A's users that must also use B for the rule A -> B to be kept.
MIN_CONFIDENCE = 0.04
# Pseudo-count of users of A without B, which lowers the confidence of rules for rare technologies.
PRIOR_USERS = 10

_EMPTY_ANTECEDENT = {"technology": "", "rank": 0}


def mine_association_rules(usage: DataFrame) -> DataFrame:
    """Return association rules ``technology`` -> ``suggestion`` with their ``confidence``."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = F.col("entities_both") / (
            F.col(f"entities_{antecedent}") + PRIOR_USERS
        )
        return F.struct(
            F.col(f"item_{antecedent}").alias("technology"),
            F.col(f"item_{consequent}").alias("suggestion"),
            confidence.alias("confidence"),
        )

    pairs = count_shared_places(usage, "technology", at_least=2)
    rules = pairs.select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
    return rules.filter(F.col("confidence") >= MIN_CONFIDENCE)


def build_recommendations(usage: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top technologies each place does not use, ranked by summed rule confidence.

    ``usage`` holds distinct pairs of ``place_id`` and ``technology``. If the rules yield too few
    candidates, popularity is the fallback: a place using k technologies is joined to the
    k + ``top_n`` most popular, which leaves enough after excluding those it already uses.
    """
    usage = materialize(usage, "uses")
    stack_sizes = count_rows(usage, ["place_id"], "size")
    max_stack_size = stack_sizes.agg(F.max("size")).first()[0] or 0
    max_rank = (F.col("size") + top_n).cast("int")
    ranks = stack_sizes.select(
        "place_id", F.explode(F.sequence(F.lit(1), max_rank)).alias("rank")
    )
    antecedents = union_all([usage, ranks], fill_missing=True).fillna(_EMPTY_ANTECEDENT)

    # Candidates are never shuffled as long as the suggestions are small enough to broadcast.
    suggestions = materialize(
        _build_candidate_suggestions(usage, max_stack_size + top_n), "offers"
    )
    candidates = (
        skew_join(
            repartition_for_compute(antecedents, "place_id"),
            suggestions,
            list(_EMPTY_ANTECEDENT),
        )
        .groupBy("place_id", F.col("suggestion").alias("technology"))
        .agg(
            F.sum("score").alias("score"),
            F.max("rank").alias("rank"),
            F.max("own").alias("own"),
        )
        .filter(F.col("own").isNull())
    )
    sort_order = [F.desc_nulls_last("score"), "rank", "technology"]
    recommendations = top_rows_per_group(
        candidates, "place_id", sort_order, top_n, "pick_no"
    )
    return recommendations.select("place_id", "pick_no", "technology")


def _build_candidate_suggestions(usage: DataFrame, max_rank: int) -> DataFrame:
    """Return each ``suggestion`` keyed by an antecedent ``technology`` or a popularity ``rank``.

    Each technology also maps to itself with the ``own`` flag, so those in use can be excluded.
    """
    user_counts = count_rows(usage, ["technology"], "users").withColumn(
        "suggestion", F.col("technology")
    )
    # Fixed-point scores sum identically in any order, which keeps tie-breaking deterministic.
    score = (F.col("confidence") * 1e6).cast("long").alias("score")
    candidate_sources = [
        mine_association_rules(usage).select("technology", "suggestion", score),
        user_counts.select("technology", "suggestion", F.lit(True).alias("own")),
        top_rows(user_counts, [F.desc("users"), "suggestion"], max_rank, "rank").drop(
            "technology", "users"
        ),
    ]
    return union_all(candidate_sources, fill_missing=True).fillna(_EMPTY_ANTECEDENT)


def segments(
    techstacks: DataFrame,
    num_segments: int = 6,
    min_stack_size: int = 3,
    seeds: tuple[int, ...] = (1, 2),
) -> DataFrame:
    """Cluster entities with k-means on their technology stacks, encoded as unit vectors.

    Identical stacks are deduplicated and weighted by entity count. One model is fitted per seed,
    and the one with the lowest training cost is used.
    """
    entities = technology_stacks(techstacks).filter(F.size("stack") >= min_stack_size)
    stacks, stack_count = materialize_with_count(
        count_rows(entities, ["stack"], "entities"), "stacks"
    )
    entities_with_counts = entities.withColumn("technology_count", F.size("stack"))
    if stack_count < 2:
        return entities_with_counts.select(
            "place_id", "technology_count", F.lit(0).alias("segment")
        )

    vocab_size = stacks.select(F.explode("stack")).distinct().count()
    encoder = Pipeline(
        stages=[
            CountVectorizer(inputCol="stack", outputCol="uses", vocabSize=vocab_size),
            Normalizer(inputCol="uses", outputCol="features"),
        ]
    ).fit(stacks)
    # The block solver fails if it is initialised with fewer than k distinct centroids.
    estimator = KMeans(
        k=num_segments,
        weightCol="entities",
        predictionCol="segment",
        maxIter=12,
        tol=0.005,
        solver="row",
    )
    models = (estimator.setSeed(seed).fit(encoder.transform(stacks)) for seed in seeds)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(encoder.transform(entities_with_counts))
    return predictions.select("place_id", "technology_count", "segment")


def recommend_technologies(
    spark: SparkSession, data_dir: str, picks: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend the technologies that each entity is most likely to use or adopt.

    With ``hold_out``, usage pairs with a ``tech_id`` divisible by ten are excluded from training,
    so the recommendations can be evaluated by their recall on those pairs.
    """
    is_held_out = F.lit(hold_out) & (F.col("tech_id") % 10).eqNullSafe(0)
    usage = (
        not_null(Feeds(spark, data_dir).techstacks, "place_id", "name")
        .groupBy("place_id", F.col("name").alias("technology"))
        .agg(F.bool_or(is_held_out).alias("hidden"))
    )
    return build_recommendations(usage.filter(~F.col("hidden")).drop("hidden"), picks)


def segment_entities(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster entities into market segments by the technologies they use."""
    return segments(Feeds(spark, data_dir).techstacks, count)
