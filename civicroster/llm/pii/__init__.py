"""Detect and redact PII using only SQL expressions, in a single pass with no shuffle.

Loose patterns generate overlapping candidate spans. Gradient-boosted trees score each by its format
and context, and spans whose calibrated probability meets the threshold for their kind are selected.
Spans that pass strict format validation are always selected.
"""
