"""Incremental processing: high-water marks, keyed upserts, schema sync.

Parquet tables cannot ``MERGE``; an upsert is the target without the
changed keys (an anti join on the keys) plus the changes, written as a new
table version. Nothing is ever deleted by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, column: str):
    """Largest ``column`` of ``target``; None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def newer_than(source: DataFrame, target: DataFrame | None, source_column: str,
               target_column: str | None = None) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark.

    The mark is read once and applied as a literal, so Parquet statistics
    can skip files wholly at or below it. An empty target takes every row.
    """
    mark = high_water_mark(target, target_column or source_column)
    if mark is None:
        return source
    return source.where(F.col(source_column) > F.lit(mark))


def sync_columns(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Align ``target`` with the columns and types of ``changes``.

    New columns are added as NULL, removed ones dropped, changed types cast.
    """
    current = {f.name: f for f in target.schema.fields}
    cols = []
    for field in changes.schema.fields:
        if field.name in current:
            col = F.col(field.name)
            if current[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def upsert(target: DataFrame | None, changes: DataFrame, keys: list[str], replacing: DataFrame | None = None) -> DataFrame:
    """Replace target rows whose keys appear in ``changes``; insert the rest.

    Both sides are shuffled once on the keys for the anti join; the result
    holds every change row plus every untouched target row. ``replacing`` may
    hold the keys of those changes that can meet the target, if they are fewer.
    """
    if target is None:
        return changes
    aligned = sync_columns(target, changes)
    kept = aligned.join((changes if replacing is None else replacing).select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes)


def stale_rows(incremental: DataFrame, full: DataFrame, key: str) -> DataFrame:
    """Rows of ``incremental`` whose key a full rebuild no longer has."""
    return incremental.join(full.select(key), key, "left_anti")
