from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, timestamp_micros, unix_seconds
from pyspark.sql.types import DateType, DecimalType, LongType

from reelmart.functions.conversions import entered_value, exact_value
from reelmart.functions.numbers import MEAN_RATING, mean_rating, percentage, safe_divide
from reelmart.functions.ratings import rating_tier
from reelmart.functions.text import upper
from reelmart.functions.times import seconds_between, utc_day, utc_hour, year_span


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_mean_rating_avoids_double_rounding(spark):
    ratings_df = spark.range(1001).selectExpr("if(id < 50, 4.1, 4.0) AS user_rating")
    assert ratings_df.agg(mean_rating()).first()[0] == Decimal("4.00")


def test_safe_divide_rounds_correctly_near_midpoint_at_trillion_rows(spark):
    count = 10**12 + 1
    below_midpoint, above_midpoint = (
        lit(Decimal(total)) for total in ("4005000000004.00", "4005000000004.01")
    )
    assert evaluate(
        spark,
        *[
            safe_divide(total, lit(count), MEAN_RATING)
            for total in (below_midpoint, above_midpoint)
        ],
    ) == [
        Decimal("4.00"),
        Decimal("4.01"),
    ]


def test_percentages_round_half_away_from_zero(spark):
    percentages = [
        percentage(lit(part), lit(total))
        for part, total in [(23, 160), (-23, 160), (0, 0)]
    ]
    assert evaluate(spark, *percentages) == [Decimal("14.38"), Decimal("-14.38"), None]


def test_rating_tier_lower_bounds_are_inclusive(spark):
    ratings = [
        lit(rating).cast("decimal(2,1)")
        for rating in ("4.5", "4.4", "4.0", "3.9", "3.0", "2.9", None)
    ]
    assert evaluate(spark, *map(rating_tier, ratings)) == [
        "Excellent",
        "Good",
        "Good",
        "Average",
        "Average",
        "Poor",
        "Poor",
    ]


def test_upper_preserves_spaces_and_accents(spark):
    assert evaluate(spark, upper(lit(" épic straße "))) == [" ÉPIC STRASSE "]


def test_time_functions_truncate_in_utc_and_round_down(spark):
    before_epoch = timestamp_micros(lit(-1))
    epoch = timestamp_micros(lit(0))
    truncated_columns = [
        utc_day(before_epoch),
        unix_seconds(utc_hour(before_epoch)),
        seconds_between(epoch, before_epoch),
    ]
    assert evaluate(spark, *truncated_columns) == [date(1969, 12, 31), -3600, -1]


def test_year_span_counts_calendar_years(spark):
    new_year = lit(date(2000, 1, 1))
    null_date = lit(None).cast("date")
    assert evaluate(
        spark,
        year_span(lit(date(1999, 12, 31)), new_year),
        year_span(null_date, null_date),
    ) == [1, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text", "data_type", "entered", "exact"),
    [
        ("4.45", DecimalType(2, 1), Decimal("4.5"), None),
        ("4.50", DecimalType(2, 1), Decimal("4.5"), Decimal("4.5")),
        (" -2.005 ", DecimalType(5, 2), Decimal("-2.01"), None),
        ("999.995", DecimalType(5, 2), None, None),
        ("1e1", DecimalType(5, 2), None, None),
        ("7\n", LongType(), None, None),
        (str(2**63 - 1), LongType(), 2**63 - 1, 2**63 - 1),
        (str(2**63), LongType(), None, None),
        (" 2004-02-29", DateType(), date(2004, 2, 29), None),
        ("2021-02-29", DateType(), None, None),
        ("1987", DateType(), None, None),
    ],
)
def test_string_casts_are_strict(
    spark, configure, ansi, text, data_type, entered, exact
):
    configure({"spark.sql.ansi.enabled": ansi})
    conversions = [
        convert(lit(text), data_type) for convert in (entered_value, exact_value)
    ]
    assert evaluate(spark, *conversions) == [entered, exact]
