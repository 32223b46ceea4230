"""Quality scoring by weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Heuristic rules vote a document good or bad, or abstain. Expectation-maximisation (EM) estimates
each rule's accuracy from their agreement across the corpus, without labels. Documents are
classified by posterior probability, so a single unreliable rule cannot reject one on its own.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.llm.frames import (
    add_library_to_worker_path,
    empty_if_null,
    materialize,
    flatten_struct,
)
from civicroster.llm.words import WHITE_SPACE

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 5

# Hard filter: documents matching this predicate are rejected regardless of the votes.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# At most 3 ** MAX_RULES vote patterns are collected to the driver, regardless of corpus size.
MAX_RULES = 12

# Priors, with a pseudo-count of PRIOR_WEIGHT documents: the fraction of good documents, and rule
# accuracy on good and on bad ones. The last is low because each rule detects only some defects.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.35
PRIOR_WEIGHT = 20

# Maps each character-count signal to the UTF-8 leading bytes of the characters it counts.
_FIRST_BYTES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(WHITE_SPACE),
    "n_symbols": b"#*$%&|<>",
    "n_letters": {
        *string.ascii_letters.encode(),
        *range(0xC3, 0xE2),
        *range(0xE3, 0xF0),
    },
    "n_capitals": string.ascii_uppercase.encode(),
    "n_stops": b".?!",
    "n_exclamations": b"!",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in lead_bytes for byte in range(256)]
        for lead_bytes in _FIRST_BYTES.values()
    ],
    int,
)
_PUNCTUATION = string.punctuation.encode()

SIGNALS = (
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_ragged_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_FIRST_BYTES,
)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes on the ratio of two SQL expressions over :data:`SIGNALS`.

    It votes ``GOOD`` within the ``usual`` range and ``BAD`` outside the ``tolerable`` range. It
    abstains in between, or when the denominator is zero.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(F.expr(self.numerator), F.expr(self.denominator))
        vote = F.when(ratio.between(*self.usual), GOOD).when(
            ~ratio.between(*self.tolerable), BAD
        )
        return vote.otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.03), (0, 0.15)),
    QualityRule("letters", "n_letters", "word_chars", (0.92, 1), (0.8, 1)),
    QualityRule("capitals", "n_capitals", "n_letters", (0, 0.15), (0, 0.4)),
    QualityRule("exclamations", "n_exclamations", "n_words", (0, 0.04), (0, 0.2)),
    QualityRule("sentences", "n_stops", "n_words", (0.02, 0.25), (0.004, 0.45)),
    QualityRule("ragged_words", "n_ragged_words", "n_words", (0, 0.08), (0, 0.2)),
    QualityRule("word_length", "word_chars", "n_words", (3.5, 7), (3, 10)),
    QualityRule("short_words", "n_short_words", "n_words", (0.15, 0.6), (0.06, 0.85)),
    QualityRule("top_word", "top_word_count - 1", "n_words", (0, 0.12), (0, 0.22)),
    QualityRule(
        "vocabulary", "n_distinct_words", "sqrt(n_words)", (2.8, np.inf), (2, np.inf)
    ),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.1), (0, 0.3)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines - 1", (0, 0.1), (0, 0.5)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior, and each rule's accuracy on good and bad documents, ignoring abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and each rule's good and bad vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds, good_weights, bad_weights = self.weights()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
        ):
            log_odds += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def with_quality(
    docs: DataFrame,
    name: str = "quality",
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Add or replace the struct column ``name`` with each document's quality metrics.

    The struct holds the :data:`SIGNALS` of the full ``text``, the rules' ``votes``, the posterior
    ``probability``, ``base_failed``, and ``kept``, which is true if the document passes the hard
    filter and its probability is at least ``threshold``.

    Null or empty text has no words and fails the hard filter. Columns in ``carry`` pass through
    unchanged, including nulls. Duplicate rows each count in the fit and get the same result. Empty
    input returns an empty DataFrame.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    add_library_to_worker_path(docs.sparkSession)
    signals_udf = F.arrow_udf(
        _compute_signal_array, ", ".join(f"{signal} long" for signal in SIGNALS)
    )
    signals = signals_udf(empty_if_null("text")).alias("signals")
    signals_df = materialize(
        docs.select(F.struct(*carry).alias("row"), signals), "signals"
    )
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = signals_df.select("row", "signals.*").withColumn("votes", votes)

    probability = fit_label_model(votes_df, len(rules)).probability(F.col("votes"))
    base_failed = F.expr(BASE_FAILED)
    quality_struct = F.struct(
        *SIGNALS,
        "votes",
        probability.alias("probability"),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= threshold)).alias("kept"),
    )
    return flatten_struct(votes_df, "row", {name: quality_struct})


def fit_label_model(
    votes_df: DataFrame, rule_count: int, max_iter: int = 500
) -> LabelModel:
    """Estimate rule accuracies by EM from the ``votes`` of all rows, counted by pattern in Spark.

    Abstentions are treated as uninformative, and rules are constrained to be no worse than chance.
    """
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(-1, rule_count)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    is_good_vote = votes == GOOD
    is_bad_vote = votes == BAD
    has_vote = votes != ABSTAIN

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)

    n_good = n_bad = np.zeros(len(counts))
    for _ in range(max_iter):
        accuracy_on_good = estimate_rate(
            n_good @ is_good_vote, n_good @ has_vote, PRIOR_ON_GOOD
        )
        accuracy_on_bad = estimate_rate(
            n_bad @ is_bad_vote, n_bad @ has_vote, PRIOR_ON_BAD
        )
        good_share = estimate_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD_SHARE
        )
        model = LabelModel(
            good_share,
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )

        prior_log_odds, good_weights, bad_weights = model.weights()
        expected_good = counts / (
            1
            + np.exp(
                -prior_log_odds
                - is_good_vote @ good_weights
                - is_bad_vote @ bad_weights
            )
        )
        if np.allclose(expected_good, n_good, rtol=1e-9, atol=1e-9):
            break
        n_good = expected_good
        n_bad = counts - expected_good
    return model


def _compute_signal_array(texts: pa.Array) -> pa.Array:
    signals = [_compute_signals(text.as_py()) for text in texts.cast(pa.large_binary())]
    columns = np.array(signals, np.int64).reshape(-1, len(SIGNALS)).T
    return pa.StructArray.from_arrays(list(columns), SIGNALS)


def _compute_signals(text: bytes) -> list[int]:
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        len(words),
        sum(
            n
            for word, n in word_counts.items()
            if len(word) <= 3 and word.strip(_PUNCTUATION)
        ),
        len(word_counts),
        sum(n for word, n in word_counts.items() if not word[-2:].strip(_PUNCTUATION)),
        max(word_counts.values(), default=0),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *_BYTE_CLASS_MATRIX @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
