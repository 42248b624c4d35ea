"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from bizreg.functions.typing import (
    integer_code, trimmed_text, six_digit_pincode, day_month_year_date, parsed_json,
)
from bizreg.functions.keys import md5_key, batch_id_of
from bizreg.functions.text import usable_name, name_rejection, contains_pattern
from bizreg.functions.dates import month_period, refresh_display, next_refresh_date, months_before

__all__ = [
    "integer_code", "trimmed_text", "six_digit_pincode", "day_month_year_date", "parsed_json",
    "md5_key", "batch_id_of", "usable_name", "name_rejection", "contains_pattern",
    "month_period", "refresh_display", "next_refresh_date", "months_before",
    
]
