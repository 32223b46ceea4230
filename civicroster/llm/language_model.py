"""Score documents by their marginal probability under a unigram model of subword pieces.

The pieces and their initial weights come from an existing vocabulary. Corpus word counts are used
to adapt the weights and also provide a word-level baseline model.

Word counts grow with the corpus, so they stay in a DataFrame. Only the few frequent words, which
would be hot keys in a join, are broadcast. The remaining words are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.arrays import to_list_array
from civicroster.llm.frames import (
    add_library_to_worker_path,
    select_id_and_text,
    empty_if_null,
    materialize,
)
from civicroster.llm.lattice import PieceModel
from civicroster.llm.words import Words, text_slices
from civicroster.operators.joins import skew_join

# A word is frequent if it accounts for at least 1/N of all tokens, so at most N words qualify.
MAX_FREQUENT_WORDS = 1 << 21

# Weight of the vocabulary's prior scores, as a pseudo-count of training pieces.
PRIOR_WEIGHT = 100_000

# End-of-text sentinel. It is counted as a word but never occurs in a text.
END_TOKEN = ""

_SLICE_BYTES = 6 << 20
_PARTIAL_SCORE_SCHEMA = """
    doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A subword model and the ``count`` of each training ``word``, including end tokens."""

    pieces: PieceModel
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_language_model(
    docs: DataFrame, vocabulary_file: str, adaptation_steps: int = 1
) -> LanguageModel:
    """Fit a model on each row's full ``text``, ASCII-lowercased. Null text is treated as empty.

    Each adaptation step reweights the pieces by their expected counts in the corpus. Pieces are
    never added or removed. With zero steps or empty input, the vocabulary's scores are unchanged.
    """
    add_library_to_worker_path(docs.sparkSession)
    partial_counts = docs.select(empty_if_null("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    end_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("count")))
    totals = word_counts.agg(F.sum("count"), F.count("*"), end_count).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)

    pieces = PieceModel.from_sentencepiece(vocabulary_file)
    for _ in range(adaptation_steps):
        e_step = partial(
            _expected_piece_counts, docs.sparkSession.sparkContext.broadcast(pieces)
        )
        expected_counts = word_counts.filter(F.col("word") != END_TOKEN).mapInArrow(
            e_step, "piece long, uses double"
        )
        piece_totals = (
            expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros(len(pieces.log_probs))
        piece_counts[piece_totals["piece"].to_numpy()], piece_counts[0] = (
            piece_totals["uses"].to_numpy(),
            n_texts,
        )
        pieces = pieces.adapted(piece_counts, PRIOR_WEIGHT)
    return LanguageModel(pieces, word_counts, n_tokens, n_distinct, n_texts)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Tokens are the words plus one end token; known tokens are those seen in training. ``score`` is
    the text's log10 probability marginalized over all segmentations. ``base_score`` is its log10
    probability under the word-level model with add-one smoothing.

    Null or empty text has only the end token. Rows are scored independently, even with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    add_library_to_worker_path(docs.sparkSession)
    pieces = sc.broadcast(model.pieces)
    log_likelihood_udf = F.arrow_udf(
        lambda words: pa.array(pieces.value.log_likelihoods(words)), "double"
    )
    frequent = model.word_counts.filter(
        F.col("count") >= model.n_tokens / max_frequent_words
    )
    frequent = sc.broadcast(
        frequent.withColumn("likelihood", log_likelihood_udf("word")).toArrow()
    )

    scored = select_id_and_text(docs).mapInArrow(
        partial(_score_texts, pieces, frequent, model.n_texts), _PARTIAL_SCORE_SCHEMA
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_stats = (
        skew_join(
            scored.select("row", F.explode("rare").alias("word")),
            model.word_counts,
            "word",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_normalizer = F.col("n_tokens") * float(
        np.log10(model.n_tokens + model.n_distinct + 1)
    )
    return (
        scored.join(rare_stats, "row", "left")
        .fillna({"n_rare": 0, "log_rare": 0})
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare")).alias("n_known"),
            (F.col("log_counts") + F.col("log_rare") - log_normalizer).alias(
                "base_score"
            ),
            "score",
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=_SLICE_BYTES):
        word_counts = Words(pc.ascii_lower(batch["text"])).array().value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})


def _expected_piece_counts(
    pieces: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(pieces.value.log_probs))
    for batch in batches:
        counts += pieces.value.expected_uses(batch["word"], batch["count"].to_numpy())
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _score_texts(
    pieces: Broadcast,
    frequent: Broadcast,
    n_ends: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's full score, partial sums over frequent and end tokens, and rare words."""
    model, lookup = pieces.value, frequent.value
    # Rare words map to index -1, so append a zero to each lookup column.
    log_counts = np.append(np.log10(lookup["count"].to_numpy() + 1), 0)
    frequent_log_probs = np.append(lookup["likelihood"].to_numpy(), 0)
    for batch in text_slices(batches, size=_SLICE_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        encoded = words.array().dictionary_encode()
        text_idx = words.text_numbers
        distinct_words = encoded.dictionary
        word_idx = encoded.indices.to_numpy()
        lookup_idx = (
            pc.index_in(distinct_words, lookup["word"]).fill_null(-1).to_numpy()
        )
        log_probs = frequent_log_probs[lookup_idx]
        log_probs[lookup_idx < 0] = model.log_likelihoods(
            distinct_words.filter(lookup_idx < 0)
        )

        rare_idx = np.flatnonzero(lookup_idx[word_idx] < 0)
        n_rare = np.bincount(text_idx[rare_idx], minlength=len(batch))
        log_count_sum = np.bincount(
            text_idx, log_counts[lookup_idx][word_idx], len(batch)
        ) + np.log10(n_ends + 1)
        score = (
            np.bincount(text_idx, log_probs[word_idx], len(batch)) + model.end_log_prob
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - n_rare + (n_ends > 0),
                "log_counts": log_count_sum,
                "score": score / np.log(10),
                "rare": to_list_array(distinct_words.take(word_idx[rare_idx]), n_rare),
            }
        )
