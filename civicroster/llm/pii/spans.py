"""Column expressions for text spans. Offsets are in code points and end offsets are exclusive."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32
_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array, including the initial zero.

    Appending copies the array, so results are appended in blocks to limit the cost on long arrays.
    """

    def scan_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    def scan_in_blocks(array: Column) -> Column:
        def scan_block(acc: Column, block_start: Column) -> Column:
            block = F.slice(array, block_start, _SCAN_BLOCK)
            carry = F.slice(acc, -1, 1)
            return F.concat(
                acc, F.slice(F.aggregate(block, carry, scan_value), 2, _SCAN_BLOCK)
            )

        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.aggregate(block_starts, F.array(F.lit(0)), scan_block)

    return let(values, scan_in_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as an array of structs.

    Each has ``start``, ``end``, ``value``, and the ``before`` and ``after`` context, which is
    truncated at the adjacent match.
    """

    def locate_matches(values: Column) -> Column:
        def build_matches(gaps: Column) -> Column:
            def build_match(end: Column, i: Column) -> Column:
                return F.struct(
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                )

            end_deltas = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(
                F.slice(prefix_scan(end_deltas, add), 2, F.size(values)), build_match
            )

        return let(F.when(F.size(values) > 0, F.split(text, pattern)), build_matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, label_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with its label. Spans must be sorted by start.

    Overlapping spans produce one label. The text is sliced as UTF-32 for constant-time indexing.
    """

    def replace_in_utf32(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve the text's.
            bytes_with_bom = F.concat(
                F.unhex(F.lit("0000FEFF")),
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.decode(bytes_with_bom, "UTF-32")

        def concat_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                segment = F.concat(
                    decode_slice(max_ends[i], span["start"]), label_fn(span)
                )
                return F.when(span["start"] >= max_ends[i], segment)

            suffix = decode_slice(F.element_at(max_ends, -1), F.length(text))
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        return let(prefix_scan(spans["end"], F.greatest), concat_segments)

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), replace_in_utf32)
    ).otherwise(text)
