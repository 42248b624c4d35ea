"""Text rules: usable enterprise names and search patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_name(name: Column) -> Column:
    """True when a name is present, not empty, one line and has an ASCII letter."""
    return (name.isNotNull() & (name != "") & ~F.contains(name, F.lit("\n"))
            & name.rlike("[A-Za-z]"))


def name_rejection(name: Column) -> Column:
    """Why a name is not usable (first rule that applies), NULL when usable."""
    return (F.when(name.isNull(), "NULL_NAME")
            .when(name == "", "BLANK_NAME")
            .when(F.contains(name, F.lit("\n")), "MULTILINE_NAME")
            .when(~name.rlike("[A-Za-z]"), "NO_LATIN_LETTER"))


def contains_pattern(text: Column, term: str) -> Column:
    """Case-insensitive 'contains' where % and _ in ``term`` are wildcards.

    A backslash in the term matches itself, so it is doubled before the
    term becomes a LIKE pattern (the default escape character is '\\').
    Both sides are lower-cased by Spark with Unicode rules.
    """
    escaped = F.replace(F.lit(term), F.lit("\\"), F.lit("\\\\"))
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    return F.ilike(text, pattern)
