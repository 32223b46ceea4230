"""PII detection and redaction tests. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from civicroster.llm.pii.examples import generate_synthetic_examples
from civicroster.llm.pii.model import calibrate_thresholds, fit_span_model
from civicroster.llm.pii.redaction import redact, with_pii_spans
from civicroster.llm.queries import read_table
from civicroster.operators.frames import create_report_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.session import get_physical_plan, get_sample_feeds_dir


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(n << i % 2, 10))
        for i, n in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_FORMATS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_strict_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_x@y.z",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2",
        "4111 1111 1111 1111",
        "@",
        "+",
    ]
    parts += [
        "+1 (202) 555-0100",
        "0000",
        "7",
        "\U0001f600",
        "é",
        "٣",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "w",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)]
    texts.append(" , ".join(rng.choices(parts, k=4000)))
    for row in with_pii_spans(documents(spark, enumerate(texts))).collect():
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.strict
        ] == find_reference_spans(row.text)


def test_redaction_uses_context_and_preserves_clean_text(spark):
    key = "3f9a0c1d5e7b2468ace013579bdf02468ace1357"
    redactions = {
        "\ufeff\U0001f600 mail zoë.k@example.org, or not": "\ufeff\U0001f600 mail [EMAIL], or not",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "Mobile: 2025550143\nor (202) 555-0199.": "Mobile: [PHONE]\nor [PHONE].",
        f'and token = "{key}" here': 'and token = "[SECRET]" here',
        "card 1234567812345678 from 192.0.2.7": "card [CARD] from [IP]",
        "x 4111111111111111 y 078-05-1120": "x [CARD] y [NATIONAL_ID]",
        "at +1 (202) 555-0100 192.0.2.255": "at [PHONE] [IP]",
        "a 4242424242424242 1234567812345678": "a [CARD] 1234567812345678",
        "IBAN DE00 1234 5678 9012 3456 78 is due": "IBAN [ACCOUNT] is due",
    }
    clean_texts = [
        "Order 2025550143 left on 2024-03-05 at 12:30:05.",
        f"see commit {key}",
    ]
    clean_texts += [
        "lot 1234567812345678 under Version 2.0.",
        "9" * 100_000,
        "a" * 100_000 + " b@",
    ]
    clean_rows = [
        *enumerate(clean_texts, 50),
        (60, generate_prose(0, 30_000)),
        *make_edge_case_rows(100),
    ]
    redacted_df = redact(
        documents(spark, [*enumerate(redactions), *clean_rows]).coalesce(2)
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, [*enumerate(redactions.values()), *clean_rows])
    )
    assert not re.search("Python|Exchange", get_physical_plan(redacted_df))


def test_model_accuracy_on_held_out_sentences(spark):
    held_out_df = generate_synthetic_examples(spark, copies=8).join(
        generate_synthetic_examples(spark), "text", "anti"
    )
    predictions_df = with_pii_spans(held_out_df, "found")
    accuracy = F.avg((F.col("found.start") == F.col("spans.start")).cast("int"))
    assert predictions_df.agg(accuracy).first()[0] > 0.95


@pytest.mark.exhaustive
def test_redacts_all_pii_and_preserves_clean_documents_in_sample_corpus(spark):
    def has_pii(text: str) -> bool:
        cards = filter(is_card, re.findall(r"\b\d{16}\b", text))
        return any(cards) or bool(
            re.search(r'@|\d\.\d+\.\d+\.\d|\) 555-|token = "\w', text)
        )

    docs_df = read_table(spark, get_sample_feeds_dir("sf0.1"), "documents").filter(
        "text NOT RLIKE '[!|$*#%&]'"
    )
    for row in redact(docs_df.withColumn("before", F.col("text"))).collect():
        assert not has_pii(row.text)
        assert (row.text != row.before) == has_pii(row.before)


def test_calibrates_thresholds_from_held_out_errors_and_costs(spark):
    low_scores = [("email", 1, 0.22), ("email", 0, 0.17)] * 100
    high_scores = [("ip", 1, 0.93), ("ip", 0, 0.88)] * 100
    sparse_scores = [
        ("phone", 1, 0.06),
        ("card", None, 0.9),
        ("card", 1, None),
        (None, 0, 0.9),
    ]
    scored_df = create_report_df(
        spark,
        low_scores + high_scores + sparse_scores,
        "kind string, label int, probability double",
    )
    thresholds = calibrate_thresholds(
        scored_df, {"email": 1, "ip": 1, "phone": 1, "card": 3}
    )
    assert thresholds == {"email": 0.2, "ip": 0.9, "phone": 0.5, "card": 0.25}


def test_threshold_override_applies_only_to_its_pii_kind(spark):
    docs_df = documents(spark, [(1, "Phone: 202-555-0143 and SSN: 078-05-1120")])
    redacted_text = redact(docs_df, thresholds={"phone": 1.0}).first().text
    assert redacted_text == "Phone: 202-555-0143 and SSN: [NATIONAL_ID]"


def test_fit_span_model_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, copies=0))
