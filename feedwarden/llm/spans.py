"""Finding regular-expression matches with their positions, and masking them, with built-ins alone.

Positions count code points from 0, and ends are exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    ceil,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    format_string,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
)

from feedwarden.llm.frames import let, total
from feedwarden.functions.text import upper_code

_BLOCK_CHARS = 1024


def _prefix_sums(numbers: Column, start: Column) -> Column:
    """`start`, and then the sum so far after each number. Copies its result at every step."""
    return aggregate(
        numbers,
        array(start).cast("array<long>"),
        lambda sums, number: concat(sums, array(element_at(sums, -1) + number)),
    )


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each number, taken in blocks so that long arrays stay cheap."""
    width = ceil(sqrt(size(numbers) + 1)).cast("int")
    firsts = sequence(lit(1), size(numbers) + 1, width)

    def within(blocks: Column, bases: Column) -> Column:
        return transform(
            blocks, lambda it, at: F.slice(_prefix_sums(it, bases[at]), 2, width)
        )

    return let(
        transform(firsts, lambda first: F.slice(numbers, first, width)),
        lambda blocks: let(
            _prefix_sums(transform(blocks, lambda it: total(it)), lit(0)),
            lambda bases: flatten(within(blocks, bases)),
        ),
    )


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each is a struct of `value`, `start`, `end`, and up to `context` characters `before` and
    `after` it that belong to no other match. Positions are sums of the lengths of the matches and
    the gaps between them, so the text is scanned twice however many matches it has.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            let(steps, running_totals),
            lambda end, at: struct(
                values[at].alias("value"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                right(gaps[at], lit(context)).alias("before"),
                left(gaps[at + 1], lit(context)).alias("after"),
            ),
        )

    def gaps_between(values: Column) -> Column:
        return when(size(values) > 0, split(text, pattern))

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(gaps_between(values), lambda gaps: located(values, gaps)),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans whose `kind` is one of `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    entries = transform(
        spans, lambda it: concat_ws(":", it["kind"], it["start"], it["end"])
    )
    return array_join(entries, ",")


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Part of a text that is cut into `blocks`. `substring` would count from its very beginning."""
    first, last = ((it / _BLOCK_CHARS).cast("int") for it in (start, end))
    around = array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return substring(
        around, (start % _BLOCK_CHARS + 1).cast("int"), (end - start).cast("int")
    )


def redact(found: DataFrame, *span_columns: str) -> DataFrame:
    """Replace the spans that the named columns list by markers in `text`, such as `[EMAIL]`.

    Spans that overlap become one marker: that of the first, and of those with the same start the
    longest, then the alphabetically first. Null texts, and texts with no or a null list of spans,
    stay as they are. The time is linear in the length of a text, however many spans it has. The
    named columns are dropped, because they hold the very values that were masked.
    """
    text = col("text").cast("string")

    def ranked(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(start, (-span["end"]).alias("rank"), kind, end)

    def masked(spans: Column, ends: Column, blocks: Column) -> Column:
        # With starts and ends sorted apart, text is uncovered only from one end to the next start.
        def up_to(span: Column, at: Column) -> Column:
            marker = format_string("[%s]", upper_code(span["kind"]))
            gap = _substring_from_blocks(blocks, ends[at], span["start"])
            return when(span["start"] >= ends[at], concat(gap, marker))

        rest = substr(text, (element_at(ends, -1) + 1).cast("int"))
        return concat(array_join(transform(spans, up_to), ""), rest)

    def if_any(spans: Column) -> Column:
        ends = array_prepend(sort_array(spans["end"]), 0)
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        changed = let(
            ends, lambda ends: let(blocks, lambda blocks: masked(spans, ends, blocks))
        )
        return when(size(spans) > 0, changed).otherwise(text)

    lists = array_compact(array(*(transform(name, ranked) for name in span_columns)))
    return found.withColumn("text", let(sort_array(flatten(lists)), if_any)).drop(
        *span_columns
    )
