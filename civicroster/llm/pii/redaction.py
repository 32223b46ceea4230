"""Detects and redacts personally identifiable information (PII) in documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicroster.llm.frames import empty_if_null, unique_column_name, flatten_struct
from civicroster.llm.pii.candidates import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    kind_index,
    find_candidates,
)
from civicroster.llm.pii.model import SpanModel, starter_model
from civicroster.llm.pii.spans import let, replace_spans, prefix_scan


def with_pii_spans(
    docs: DataFrame,
    name: str = "spans",
    model: SpanModel | None = None,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add or replace the array column ``name`` with the PII spans detected in ``text``.

    Each span has ``start``, ``end``, ``kind``, ``strict`` and ``probability``. Spans are sorted by
    start and kind. Strict spans are always kept; model-scored spans are dropped if another span
    covers them. If ``model`` is omitted, one is fitted on synthetic examples. ``thresholds``
    overrides the model's calibrated thresholds for the given kinds.

    Null or empty text has no spans. Rows are processed independently, including duplicates, and
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    model = model or starter_model(docs.sparkSession)
    text = F.col("text")
    thresholds = {**model.thresholds, **(thresholds or {})}
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )
    strict_spans = F.transform(
        find_candidates(text, STRICT_GENERATORS),
        lambda match: _build_span(match, True, F.lit(1.0)),
    )
    scored_spans = F.zip_with(
        "loose",
        model.probabilities("described"),
        lambda match, p: _build_span(match, False, p),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"]
        >= F.try_element_at(threshold_map, span["kind"]),
    )
    features_df = (
        docs.select(F.struct("*").alias("doc"), empty_if_null("text"))
        .withColumn("loose", find_candidates(text, LOOSE_GENERATORS))
        .withColumn("described", F.transform("loose", features))
    )
    return flatten_struct(
        features_df,
        "doc",
        {name: _drop_covered_spans(F.concat(strict_spans, accepted_spans))},
    )


def redact(docs: DataFrame, **kwargs) -> DataFrame:
    """Replace the spans :func:`with_pii_spans` finds in ``text`` with labels such as ``[EMAIL]``.

    All rows and other columns are preserved, and null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")

    def format_label(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    redacted_text = let(
        F.col(spans_col),
        lambda spans: replace_spans(F.col("text"), spans, format_label),
    )
    return (
        with_pii_spans(docs, spans_col, **kwargs)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _build_span(match: Column, strict: bool, probability: Column) -> Column:
    match_fields = (match[field].alias(field) for field in ("start", "end", "kind"))
    return F.struct(
        *match_fields, F.lit(strict).alias("strict"), probability.alias("probability")
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-strict spans contained in another span, and sort the rest by start and kind."""

    def coverage_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.strict, -span.probability, span.alias("span")
        )

    def output_sort_key(span: Column) -> Column:
        return F.struct(span.start, kind_index(span.kind), span.alias("span"))

    def keep_strict_or_uncovered(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.strict | (span.end > max_ends[i])
            ),
        )

    retained_spans = let(
        F.sort_array(F.transform(spans, coverage_sort_key))["span"],
        keep_strict_or_uncovered,
    )
    return F.sort_array(F.transform(retained_spans, output_sort_key))["span"]
