"""Numeric casts, and sums that are independent of row order."""

from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column

PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# Doubles much larger than this lose precision at two decimal places.
MAX_EXACT_AMOUNT = 1e13


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def to_int(number: ColumnOrName) -> Column:
    """Round half away from zero to an int, or return null on overflow. A plain cast would truncate."""
    number = as_column(number)
    # Spark converts to decimal when rounding, so skip that step for whole numbers.
    return (
        F.when(F.rint(number) == number, number)
        .otherwise(F.round(number))
        .try_cast("int")
    )


def to_double_or_null(text: ColumnOrName) -> Column:
    """Parse trimmed text as a double. Return null unless it is digits with an optional sign and decimal point."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A{PLAIN_NUMBER}\z"), finite(trimmed.try_cast("double"))
    )


def null_outside(
    number: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Replace values outside the inclusive bounds with null."""
    number = result = as_column(number)
    if low is not None:
        result = F.when(number >= low, result)
    if high is not None:
        result = F.when(number <= high, result)
    return result


def row_total(*numbers: ColumnOrName) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, map(as_column, numbers))


def rounded_total(*numbers: ColumnOrName) -> Column:
    """Return the row-wise decimal sum of the columns, rounded half away from zero to two places."""
    columns = [as_column(number) for number in numbers]
    scaled = row_total(*columns) * 100
    rounded = F.rint(scaled)
    decimal_sum = row_total(*(column.try_cast("decimal(35,18)") for column in columns))
    # Decimals are several times slower than doubles, so use them only near a tie, where rounding can differ.
    return F.when(F.abs(scaled - rounded) < 0.25, rounded / 100).otherwise(
        F.round(decimal_sum, 2).cast("double")
    )


def to_hundredths(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer hundredths for exact addition."""
    return F.rint(as_column(amount) * 100).try_cast("bigint")


def sum_hundredths(amount: ColumnOrName) -> Column:
    """Aggregate amounts with two decimal places into an exact sum, treating nulls as 0."""
    return F.coalesce(F.sum(to_hundredths(amount)), F.lit(0)) / 100


def sum_amounts(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum amounts across rows, treating nulls as 0. Only the remainder beyond two decimal places is inexact."""
    amount = as_column(amount)
    hundredths = F.when(
        F.abs(amount) < MAX_EXACT_AMOUNT, to_hundredths(amount)
    ).otherwise(0)
    sums = [F.sum(hundredths), F.sum(amount - hundredths / 100)]
    hundredths_sum, remainder_sum = (
        sums if over is None else (total.over(over) for total in sums)
    )
    return F.coalesce(hundredths_sum / 100 + remainder_sum, F.lit(0.0))


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to `decimal(28,12)` for exact subtraction. Return null on overflow."""
    return as_column(amount).try_cast("decimal(28,12)")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)
