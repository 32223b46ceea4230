"""The Fellegi-Sunter model of record linkage, fitted without labels by expectation maximisation.

A pair's match odds are the prior odds, times the probability of its agreement levels among true
matches (m), divided by the probability that non-matches would agree as closely (u). The
u-probability comes from value frequencies in the data. This module estimates the prior and m.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIFFERENT = "different"
ITERATIONS = 50
# EM is initialised on the assumption that true matches rarely disagree completely on any field.
INITIAL_DIFFERENCE_RATE = 0.02

Weights = dict[str, dict[str | bool, float]]


def match_probability(
    pairs: DataFrame, comparison_cols: Sequence[str], record_count: int
) -> Column:
    """Fit the model to ``pairs`` and return a column expression for the match probability.

    Each of the ``comparison_cols`` holds an agreement level, or null if a value is missing.
    ``surprise`` is the negative log probability of these agreements occurring by chance. Pairs
    flagged ``same_id`` are mostly true matches and get separate prior odds.

    Fitting uses a histogram of the pairs, whose size depends on the levels, not the data volume.
    """
    binned_surprise = (F.round(F.col("surprise") * 2) / 2).alias("surprise")
    histogram = (
        pairs.groupBy(*comparison_cols, "same_id", binned_surprise)
        .count()
        .toArrow()
        .to_pandas()
    )
    log_odds = F.col("surprise")
    for name, level_weights in _fit_match_weights(
        histogram, comparison_cols, max(record_count, 2)
    ).items():
        for level, weight in level_weights.items():
            log_odds += F.when(F.col(name) == level, float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def _fit_match_weights(
    histogram: pd.DataFrame, comparison_cols: Sequence[str], record_count: int
) -> Weights:
    """Estimate the log-odds weight of each value of the comparison columns and ``same_id``."""
    pair_counts = histogram["count"]
    same_id = histogram["same_id"]
    weights = {
        name: {DIFFERENT: np.log(INITIAL_DIFFERENCE_RATE)} for name in comparison_cols
    }
    weights["same_id"] = {True: 0.0, False: -np.log(record_count)}
    for _ in range(ITERATIONS):
        log_odds_terms = (
            histogram[name].map(weights[name]).astype(float).fillna(0)
            for name in weights
        )
        expected_matches = pair_counts / (
            1 + np.exp(-histogram["surprise"] - sum(log_odds_terms))
        )
        for name in comparison_cols:
            level_counts = expected_matches.groupby(histogram[name]).sum() + 1
            weights[name] = np.log(level_counts / level_counts.sum()).to_dict()
        weights["same_id"] = {
            True: np.log(
                (expected_matches[same_id].sum() + 1)
                / ((pair_counts - expected_matches)[same_id].sum() + 1)
            ),
            False: np.log(
                (expected_matches[~same_id].sum() + 1) / (record_count**2 / 2)
            ),
        }
    return weights
