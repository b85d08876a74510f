"""Column expressions for spans of a text, from built-in functions only.

A span is a struct that begins with ``start`` and the exclusive ``end``, in code points from 0.
Every expression here takes time close to linear in the length of the text and the number of spans.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


@dataclass(frozen=True)
class Rule:
    """A kind of span: the leftmost non-overlapping matches of ``pattern`` that ``accepts`` takes.

    Every match contains a match of ``hint``, a cheaper pattern that rules most texts out.
    """

    kind: str
    pattern: str
    hint: str = ""
    accepts: Callable[[Column], Column] = F.isnotnull

    def find(self, text: Column) -> Column:
        """The spans of a text in order, with their ``kind``. A null text has none."""

        def locate(values: Column, gaps: Column) -> Column:
            steps = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            ends = prefix_scan(steps, operator.add)
            return F.array_compact(F.zip_with(values, ends, self._span_if_accepted))

        def locate_any(values: Column) -> Column:
            located = let(
                F.split(text, self.pattern), lambda gaps: locate(values, gaps)
            )
            return F.when(F.size(values) > 0, located).otherwise(F.array())

        values = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return let(
            F.when(text.rlike(self.hint), values) if self.hint else values, locate_any
        )

    def _span_if_accepted(self, value: Column, end: Column) -> Column:
        return F.when(
            self.accepts(value), span(end - F.length(value), end, F.lit(self.kind))
        )


def span(start: Column, end: Column, kind: Column) -> Column:
    """One span."""
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def find_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """The spans of several rules in order. Spans of different kinds may overlap."""
    return F.sort_array(F.concat(*(rule.find(text) for rule in rules)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of non-negative integers, by doubling the reach in every step."""

    def widen(totals: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - reach), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, widen)

    return let(values, scan)


def merge_overlapping(spans: Column) -> Column:
    """The spans in order, with those that overlap joined into the first of them."""

    def join(spans: Column, reach: Column) -> Column:
        def opens(each: Column, i: Column) -> Column:
            return F.when((i == 0) | (each["start"] >= F.get(reach, i - 1)), i)

        def stretch(openers: Column) -> Column:
            def last(n: Column) -> Column:
                return F.coalesce(F.get(openers, n + 1), F.size(spans)) - 1

            return F.transform(
                openers, lambda i, n: spans[i].withField("end", reach[last(n)])
            )

        return let(F.array_compact(F.transform(spans, opens)), stretch)

    return _with_running_max_end(spans, join)


def drop_overlapping(spans: Column) -> Column:
    """The spans that overlap no other, in order."""

    def pick(spans: Column, reach: Column) -> Column:
        def is_alone(each: Column, i: Column) -> Column:
            after_earlier = each["start"] >= F.coalesce(F.get(reach, i - 1), F.lit(0))
            before_next = each["end"] <= F.coalesce(
                F.get(spans, i + 1)["start"], each["end"]
            )
            return after_earlier & before_next

        return F.filter(spans, is_alone)

    return _with_running_max_end(spans, pick)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans that have one of these kinds."""
    return F.filter(spans, lambda each: each["kind"].isin(*kinds))


def with_excerpts(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` cuts from the text without scanning it."""

    def cutting(wide: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            code_units = F.substring(wide, start * 4 + 1, (end - start) * 4)
            # The decoder drops a leading byte order mark, which must not be one of the text's.
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), code_units), "UTF-32"
            )

        return body(excerpt)

    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), cutting)


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``. Overlaps are joined."""

    def rewrite(spans: Column, excerpt: Callable[..., Column]) -> Column:
        def up_to_end(each: Column, i: Column) -> Column:
            before = excerpt(
                F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)), each["start"]
            )
            return F.concat(before, F.lit("["), F.upper(each["kind"]), F.lit("]"))

        rest = excerpt(F.element_at(spans, -1)["end"], F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to_end), ""), rest)

    rewritten = with_excerpts(
        text, lambda cut: let(merge_overlapping(spans), lambda each: rewrite(each, cut))
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """``body`` of the spans in order and the furthest end up to each of them."""

    def ordered(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest), lambda reach: body(spans, reach)
        )

    return let(F.sort_array(spans), ordered)
