"""Strict string parsing. Each conversion returns null for invalid input.

Spark's built-in casts are too permissive for ingestion: they accept exponents, year-only dates and
trailing characters after a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_number(text: Column) -> Column:
    """Return whether the string consists of digits with an optional sign and an optional fractional part."""
    return text.rlike(NUMBER_PATTERN)


def to_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date in year 1 or later."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def entered_value(text: Column, data_type: DataType) -> Column:
    """Parse user-entered text, trimming spaces around dates and numbers and rounding decimals."""
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    if isinstance(data_type, DateType):
        return to_date(trimmed)
    return when(is_number(trimmed), trimmed.try_cast(data_type))


def exact_value(text: Column, data_type: DataType) -> Column:
    """Parse machine-generated text, which must fit `data_type` without trimming or rounding."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return to_date(text)
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    fits_scale = text.rlike(rf"\A[+-]?[0-9]+(\.(?=[0-9])[0-9]{{0,{scale}}}0*)?\z")
    return when(
        fits_scale,
        (text if scale else substring_index(text, ".", 1)).try_cast(data_type),
    )
