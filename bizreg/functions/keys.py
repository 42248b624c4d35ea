"""Hashed business keys and batch identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', each NULL part as ''.

    ``concat_ws`` alone would skip NULL parts and shift the others, so every
    part is coalesced first. Dates render as yyyy-MM-dd, numbers in decimal.
    """
    text = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *text))


def batch_id_of(run_id: Column, state: Column, offset: Column) -> Column:
    """Batch id ``{run_id}_{state}_{offset}``."""
    return F.concat_ws("_", run_id, state, offset.cast("string"))
