"""Means and percentages rounded once, half away from zero, from the exact quotient.

Spark's `avg` keeps only four more decimal places than its input and `/` on integers returns a
double, so rounding either result to cents can be off by one. Dividing decimal sums keeps at
least 18 decimal places, which is enough for any row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

from reelmart.functions.columns import ColumnOrName, column

PRICE = "decimal(10,2)"
RATING = "decimal(3,1)"
MEAN_RATING = "decimal(4,2)"
PERCENTAGE = "decimal(5,2)"


def total(value: ColumnOrName) -> Column:
    """Sum prices or ratings. Uses precision 8 so that Spark can add the decimals as longs."""
    return F.sum(column(value).cast("decimal(8,2)"))


def safe_divide_unrounded(dividend: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total with at most two decimal places by a count. Return null if the count is 0."""
    return try_divide(column(dividend).cast("decimal(22,2)"), count)


def safe_divide(
    dividend: ColumnOrName, count: ColumnOrName, result_type: str
) -> Column:
    """Divide a total by a count and round to `result_type`. Return null if the count is 0."""
    return safe_divide_unrounded(dividend, count).cast(result_type)


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a price or rating by 100 so it can be weighted and summed with integer arithmetic."""
    return (column(value) * 100).cast("long")


def mean_price(weight: str | None = None) -> Column:
    """Average non-null `price` values to two decimal places, optionally weighted by the `weight` column."""
    return _weighted_mean("price", weight, PRICE)


def mean_rating(weight: str | None = None) -> Column:
    """Average non-null `user_rating` values to two decimal places, optionally weighted by the `weight` column."""
    return _weighted_mean("user_rating", weight, MEAN_RATING)


def _weighted_mean(value: str, weight: str | None, result_type: str) -> Column:
    if weight is None:
        return safe_divide(total(value), F.count(value), result_type)
    total_weight = F.sum(when(isnotnull(value), col(weight)))
    return safe_divide(
        F.sum(to_hundredths(value) * col(weight)), total_weight * 100, result_type
    )


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: str = PERCENTAGE
) -> Column:
    """Return one count as a percentage of another, or null if the denominator is 0."""
    return safe_divide(column(numerator) * 100, denominator, result_type)
