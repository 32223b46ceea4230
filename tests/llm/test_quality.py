import numpy as np
import pytest

from civicroster.llm.quality import fit_label_model, with_quality
from civicroster.operators.frames import create_report_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    split_into_words,
)


def generate_low_quality_texts(seed: int) -> list[str]:
    """Return deliberately corrupted variants of synthetic prose."""
    words = split_into_words(generate_prose(seed, 120))
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:3] * 40),
    ]


def test_rejects_low_quality_text_but_tolerates_one_negative_vote(spark):
    good_texts = [generate_prose(seed, 15 + 3 * seed) for seed in range(100)] + [
        generate_prose(0, 30_000)
    ]
    good_texts.append(generate_prose(1, 300).replace(".", ""))
    bad_texts = [text for seed in range(5) for text in generate_low_quality_texts(seed)]
    docs_df = documents(
        spark, [*enumerate(good_texts + bad_texts), *make_edge_case_rows(1000)]
    )
    result_df = with_quality(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)

    result_rows = result_df.collect()
    verdicts = {row.text: row.quality for row in result_rows}
    assert len(result_rows) == docs_df.count()
    assert (
        all(verdicts[text].kept for text in good_texts)
        and -1 in verdicts[good_texts[-1]].votes
    )
    assert all(
        verdicts[text].probability < 0.5 and not verdicts[text].kept
        for text in bad_texts
    )
    assert all(
        verdicts[text].base_failed and not verdicts[text].kept
        for text in (None, "", "one")
    )


def test_quality_signals_match_hand_computed_values(spark):
    text = "a b c d é\n\n \na b c d é\n \n#1 <x>\na b c d é "
    quality = with_quality(documents(spark, [(1, text)])).first().quality
    assert (quality.n_words, quality.word_chars, quality.n_symbols) == (17, 20, 3)
    assert (quality.n_dup_lines, quality.n_repeat_words, quality.base_failed) == (
        1,
        15,
        True,
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.6, 0.9])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(
        create_report_df(spark, zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
