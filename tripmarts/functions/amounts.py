"""Deterministic sums and rounding that do not depend on Spark's aggregation order.

Amounts are decimal values stored as doubles. Floating-point sums vary in their last digits between
runs, which is enough to break a tie in a ranking or to round a half cent the wrong way.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, try_divide, when

from tripmarts.functions.columns import ColumnOrName, as_column

# One digit below the maximum decimal precision, so adding two values does not reduce the scale.
_AMOUNT_TYPE = "decimal(37,12)"
# Machine epsilon: the maximum relative spacing between adjacent doubles.
_DOUBLE_EPSILON = 2.0**-52


def to_millionths(value: ColumnOrName) -> Column:
    """Scale a value to a whole number of millionths so that sums and comparisons are exact."""
    return rint(as_column(value) * 1e6)


def decimal_sum(value: ColumnOrName) -> Column:
    """Return the decimal sum of doubles, each rounded to twelve places, or null on overflow at 1e25.

    Whole units, millionths and the remainder are summed separately as primitives, which is much faster
    than summing decimals. A remainder below the double's precision is floating-point error and is dropped.
    """
    value = as_column(value)
    units = rint(value)
    millionths = to_millionths(value - units)
    remainder = value - units - millionths / 1e6
    trillionths = when(
        F.abs(remainder) > F.abs(value) * _DOUBLE_EPSILON, rint(remainder * 1e12)
    ).otherwise(0.0)
    fractional_sum = sum(
        F.sum(part.try_cast("bigint")) * lit(Decimal(factor))
        for part, factor in ((millionths, "1e-6"), (trillionths, "1e-12"))
    )
    return (F.sum(units).try_cast(_AMOUNT_TYPE) + fractional_sum).try_cast(_AMOUNT_TYPE)


def exact_sum(value: ColumnOrName) -> Column:
    """Return ``decimal_sum`` as a double, or the sum of rounded values on overflow. Null if there are no values."""
    return coalesce(decimal_sum(value).cast("double"), F.sum(rint(value)))


def exact_mean(value: ColumnOrName) -> Column:
    """Return ``exact_sum`` divided by the count of non-null values."""
    return try_divide(exact_sum(value), count(value))


def amount_sum(value: ColumnOrName) -> Column:
    """Return ``exact_sum``, or 0 if there are no non-null values."""
    return coalesce(exact_sum(value), lit(0.0))


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract two doubles as decimals, falling back to floating-point subtraction on overflow."""
    left, right = as_column(left), as_column(right)
    return coalesce(
        (left.try_cast(_AMOUNT_TYPE) - right.try_cast(_AMOUNT_TYPE)).cast("double"),
        left - right,
    )


def round_two_places(value: ColumnOrName) -> Column:
    """Round half away from zero to two decimal places and return a double.

    Rounding to nine places first removes floating-point error, so 1.0049999999999997 is treated as 1.005.
    """
    return F.round(F.round(value, 9), 2).cast("double")


def tip_percentage(tip: ColumnOrName, fare: ColumnOrName) -> Column:
    """Return the tip as an uncapped percentage of the fare, or 0 if the fare is null or not positive."""
    fare = as_column(fare)
    return when(fare > 0, as_column(tip) / fare * 100).otherwise(0.0)
