"""Integer arithmetic and boolean reductions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, nullifzero, shiftright

from lotflow.schemas import WIDE_DECIMAL

_LOW_BITS = 24


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def truncated_mean(value: Column | str) -> Column:
    """Aggregate to the mean truncated toward zero (30 and 1 give 15), or null if there are no non-null values."""
    return integer_divide(F.sum(value), nullifzero(count(value)))


def exact_weighted_sum(value: Column, weight: Column) -> Column:
    """Aggregate to the exact decimal sum of `value * weight`, for totals that would overflow 64 bits.

    The high and low bits are summed separately to avoid per-row decimal arithmetic.
    """
    high_bits = shiftright(value, _LOW_BITS)
    low_bits = value.bitwiseAND(2**_LOW_BITS - 1)
    return F.sum(high_bits * weight).cast(WIDE_DECIMAL) * 2**_LOW_BITS + F.sum(
        low_bits * weight
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
