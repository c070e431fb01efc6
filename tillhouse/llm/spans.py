"""Column expressions for text spans. Offsets are in code points, and end offsets are exclusive."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The decoder strips a leading byte order mark, so prepend one to each substring to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end``, ``value``, ``before``, ``after``.

    ``before`` and ``after`` hold up to ``context_chars`` characters of context and stop at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans merge and use the first replacement.

    ``text`` and ``spans`` are referenced several times, so bind them with ``let`` to avoid re-evaluation.
    """

    def substring(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be located without scanning from the start.
        return F.decode(
            F.concat(F.lit(_UTF32_BOM), utf32.substr(4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        segments = F.transform(
            spans,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.concat(
                    substring(utf32, max_ends[i], span["start"]), replacement_fn(span)
                ),
            ),
        )
        return F.concat_ws(
            "", segments, substring(utf32, F.element_at(max_ends, -1), F.length(text))
        )

    prev_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(prev_max_ends, lambda ends: rebuild_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
