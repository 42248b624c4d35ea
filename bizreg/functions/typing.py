"""Lenient casts from source text to typed bronze values.

A value that does not fit becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number whose fraction, if any, is all zeros: '27', '27.0', '+3.'.
_INTEGRAL_DECIMAL = r"^[+-]?[0-9]+(\.0*)?\z"
# Any decimal number; the cast alone would also take type suffixes such as "1d".
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Day and month of one or two digits, then a four-digit year.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def trimmed_text(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(col)


def integer_code(col: Column) -> Column:
    """State or district code as BIGINT: '27' and '27.0' give 27, else NULL."""
    text = F.trim(col)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_INTEGRAL_DECIMAL), whole.try_cast("bigint"))


def six_digit_pincode(col: Column) -> Column:
    """Pincode read as a number, rounded, zero-padded and cut to six characters.

    '744105.0' -> '744105', '1234' -> '001234', '1234567' -> '123456', 'NA' -> NULL.
    """
    text = F.trim(col)
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    whole = F.round(number, 0).try_cast("bigint")
    return F.lpad(whole.cast("string"), 6, "0")


def day_month_year_date(col: Column) -> Column:
    """Registration date from d/M/yyyy text; impossible dates give NULL."""
    text = F.trim(col)
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))


def parsed_json(col: Column) -> Column:
    """JSON text as VARIANT; NULL unless the whole text is one JSON value.

    The parser stops after the first value. Text behind it shows when the
    value is wrapped as an array's only element and as an object's field.
    """
    element = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))).try_cast("array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when((F.size(element) == 1) & field.isNotNull(), F.try_parse_json(col))
