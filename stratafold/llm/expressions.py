"""Column expressions for text and arrays whose cost stays near linear on very long rows."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    concat,
    element_at,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    substr,
    transform,
    when,
)

# A run of letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Tokenize text into lowercase words. Null text gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def indices(start: Column | int, stop: Column, step: Column | int = 1) -> Column:
    """Return the integers from `start` to `stop` (exclusive), or an empty array if `stop <= start`."""
    ascending = sequence(lit(start), stop - 1, lit(step))
    return when(stop > start, ascending).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running results of `combine` over the integer array `values`.

    Appending to an array copies it, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def scan(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1

        def append(acc: Column, index: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), items[index]))

        def append_block(acc: Column, block_start: Column) -> Column:
            block_indices = indices(
                block_start, least(block_start + block_size, size(items))
            )
            block_totals = aggregate(block_indices, array(element_at(acc, -1)), append)
            return concat(acc, F.slice(block_totals, 2, block_size))

        return aggregate(
            indices(0, size(items), block_size), array(lit(0)), append_block
        )

    return let(values, scan)


def extract_substrings(text: Column, ranges: Column) -> Column:
    """Extract the substring from `start` to `end` for each of the sorted, disjoint `ranges`.

    Locating a code point requires scanning from the start of the string, so the text is first split
    into chunks that each cover about sqrt(n) of the n ranges.
    """

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return substr(source, start + 1, end - start)

    def extract_all(spans: Column) -> Column:
        block_size = sqrt(size(spans)).cast("int") + 1

        def extract_block(block_start: Column) -> Column:
            block_end = least(block_start + block_size, size(spans))
            offset = spans[block_start]["start"]
            return let(
                slice_text(text, offset, spans[block_end - 1]["end"]),
                lambda chunk: transform(
                    indices(block_start, block_end),
                    lambda i: slice_text(
                        chunk, spans[i]["start"] - offset, spans[i]["end"] - offset
                    ),
                ),
            )

        return flatten(transform(indices(0, size(spans), block_size), extract_block))

    return let(ranges, extract_all)


def to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio in (0, 1] to the fraction its literal denotes, such as 0.85 to 17/20."""
    if not 0 < ratio <= 1:
        raise ValueError(f"expected a share above 0 and up to 1, got {ratio}")
    return Fraction(ratio).limit_denominator(1_000_000)


def ceil_fraction_of(fraction: Fraction, count: Column) -> Column:
    """Compute `ceil(fraction * count)` with integer arithmetic to avoid rounding errors."""
    scaled = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
