"""Gradient-boosted trees that score candidate spans, trained with Spark ML and run as plain SQL."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.llm.frames import empty_if_null, materialize
from civicroster.llm.pii.candidates import LOOSE_GENERATORS, features, find_candidates
from civicroster.llm.pii.examples import generate_synthetic_examples

MAX_CANDIDATES = 50_000

# Cost of one missed span of each kind, relative to one false positive (an unnecessary redaction).
FALSE_NEGATIVE_COSTS = {
    "email": 1,
    "ip": 1,
    "card": 2,
    "phone": 1,
    "account": 2,
    "national_id": 2,
    "secret": 2,
}

# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 20
# Pseudo-count of perfectly calibrated candidates, so a few outliers cannot shift a threshold.
_PRIOR_CANDIDATES = 50


@dataclass(frozen=True)
class SpanModel:
    """The calibrated log-odds that a candidate is PII, as SQL over its feature array ``f``.

    ``thresholds`` maps each kind to the minimum probability at which a span is selected.
    """

    log_odds: str
    thresholds: Mapping[str, float]

    def probabilities(self, features_col: str) -> Column:
        """Return a probability for each feature array in the named column."""
        return F.expr(
            f"transform({features_col}, f -> 1 / (1 + exp(-({self.log_odds}))))"
        )


def fit_span_model(
    labelled: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    num_trees: int = 16,
    max_depth: int = 5,
    false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
) -> SpanModel:
    """Train on rows of ``text`` labelled with all PII ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates are sampled by hash. A candidate is positive if it lies
    within a span of the same kind. The trees are trained on three quarters of the texts, and the
    holdout set is used for probability calibration (Platt, 1999) and threshold tuning. Both splits
    need positive and negative candidates.
    """
    candidates = labelled.select(empty_if_null("text"), "spans").select(
        (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"),
        "spans",
        F.explode_outer(find_candidates(F.col("text"), LOOSE_GENERATORS)).alias(
            "candidate"
        ),
    )
    candidate = F.col("candidate")

    def contains_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start <= candidate.start)
            & (span.end >= candidate.end)
        )

    sample = (
        candidates.filter(candidate.isNotNull())
        .orderBy(F.xxhash64(candidate))
        .limit(max_candidates)
    )
    label = (
        F.coalesce(F.exists("spans", contains_candidate), F.lit(False))
        .cast("double")
        .alias("label")
    )
    featurized = sample.select(
        "held_out", "candidate.kind", label, features(candidate).alias("f")
    )
    sample = materialize(featurized, "candidates")
    if sample.select("held_out", "label").distinct().count() < 4:
        raise ValueError("there are too few right and wrong candidates to learn from")

    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=1,
    )
    gbt_model = classifier.fit(
        sample.filter("NOT held_out").withColumn("features", array_to_vector("f"))
    )
    score_sql = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights, strict=True)
    )
    scored = sample.filter("held_out").select(
        "kind", "label", F.expr(score_sql).alias("score")
    )
    scored = materialize(scored, "scores").withColumn(
        "features", array_to_vector(F.array("score"))
    )
    calibrator = LogisticRegression(regParam=1e-3, tol=1e-4).fit(scored)
    slope = float(calibrator.coefficients[0])
    intercept = calibrator.intercept
    predictions = scored.withColumn(
        "probability", 1 / (1 + F.exp(-slope * F.col("score") - intercept))
    )
    log_odds = f"{slope}D * ({score_sql}) + {intercept}D"
    return SpanModel(log_odds, calibrate_thresholds(predictions, false_negative_costs))


def calibrate_thresholds(
    predictions: DataFrame,
    false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
) -> dict[str, float]:
    """Return the threshold per kind that minimizes the cost of false negatives and false positives.

    Candidates have a ``kind``, a ``label`` of 0 or 1 and a ``probability``; those with a null are
    ignored. A kind without candidates gets the optimal threshold assuming perfect calibration.
    """
    step = F.floor(F.col("probability") * _THRESHOLD_STEPS).alias("step")
    histogram = predictions.groupBy("kind", "label", step).count().dropna().collect()

    def find_best_threshold(kind: str, false_negative_cost: float) -> float:
        kind_counts = [row for row in histogram if row.kind == kind]

        def compute_cost(cutoff: int) -> float:
            false_negatives = sum(
                row["count"] for row in kind_counts if row.label and row.step < cutoff
            )
            false_positives = sum(
                row["count"]
                for row in kind_counts
                if not row.label and row.step >= cutoff
            )
            threshold = cutoff / _THRESHOLD_STEPS
            prior_cost = (false_negative_cost * threshold**2 + (1 - threshold) ** 2) / 2
            return (
                false_negative_cost * false_negatives
                + false_positives
                + _PRIOR_CANDIDATES * prior_cost
            )

        return min(range(1, _THRESHOLD_STEPS), key=compute_cost) / _THRESHOLD_STEPS

    return {
        kind: find_best_threshold(kind, cost)
        for kind, cost in false_negative_costs.items()
    }


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on the synthetic examples, fitted once per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's debug string, the only place PySpark exposes its splits, to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(f[{feature_index}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
