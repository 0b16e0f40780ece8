"""Finding, listing and replacing stretches of a text with built-in functions alone.

A span is ``(start, end, kind)`` in code points, the end excluded. All helpers take time about linear in the text,
however many spans it has.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from mapslice.llm.columns import let

_FIXED_WIDTH = "UTF-32"
_WIDTH = 4
_BYTE_ORDER_MARK = b"\0\0\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """A Java regular expression that never matches the empty text, and an optional test of each matched text."""

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """An array's running sum, maximum or the like. Each step doubles the stretch that an entry covers."""

    def double(covered: Column, step: Column) -> Column:
        back = call_function("shiftleft", lit(1), step)
        return transform(
            covered,
            lambda x, i: when(i >= back, combine(get(covered, i - back), x)).otherwise(
                x
            ),
        )

    return let(
        values,
        lambda v: aggregate(sequence(lit(0), length(F.bin(size(v))) - 1), v, double),
    )


def find_spans(text: Column, rule: Rule) -> Column:
    """The leftmost non-overlapping matches that the rule accepts, as spans that also hold the matched ``value``."""
    pattern = lit(rule.pattern)

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            start.alias("start"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
            value.alias("value"),
        )

    def located(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(values, cumulative_scan(steps, lambda a, b: a + b), span)

    found = let(regexp_extract_all(text, pattern, 0), located)
    return (
        F.filter(found, lambda match: rule.accept(match["value"]))
        if rule.accept
        else found
    )


def drop_span_values(spans: Column) -> Column:
    """Spans without the texts that they hold."""
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Spans as one string, such as ``email:0:12,ip:20:27``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(cut)``, where ``cut(start, end)`` takes a part of the text without walking it from its beginning."""

    def cutting(units: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            part = substring(units, start * _WIDTH + 1, (end - start) * _WIDTH)
            return decode(concat(lit(_BYTE_ORDER_MARK), part), _FIXED_WIDTH)

        return body(cut)

    return let(encode(text, _FIXED_WIDTH), cutting)


def redact(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each span replaced. Overlapping spans go as one, under the replacement of the first."""

    def rebuilt(ordered: Column, covered: Column, cut: Callable) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = get(covered, i)
            return when(
                span["start"] >= done,
                concat(cut(done, span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(ordered, piece), ""),
            cut(element_at(covered, -1), length(text)),
        )

    def replaced(ordered: Column) -> Column:
        ends = array_prepend(
            cumulative_scan(ordered["end"], lambda a, b: greatest(a, b)), 0
        )
        return let(
            ends,
            lambda covered: with_text_slicer(
                text, lambda cut: rebuilt(ordered, covered, cut)
            ),
        )

    return when(size(spans) > 0, let(sort_array(spans), replaced)).otherwise(text)


def placeholder(span: Column) -> Column:
    """A span's kind in brackets, such as ``[EMAIL]``."""
    return concat(lit("["), upper(span["kind"]), lit("]"))
