"""An index of enterprise names for searches inside them.

A search for a part of a name cannot use file statistics, so it reads every name.
The index lists each name under all its runs of three letters. Its files hold up to
``NAMES_PER_FILE`` names each and are sorted by the runs. A search then reads, from
every file, the pages with one run of its term, the rarest, and compares only these
names. A build moves each name once, not once for each of its runs. Names are padded, so that one or two letters are the beginning of some
run. A name never changes under its enterprise's key, so a refresh only adds the
names of new keys.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions import contains_pattern
from bizreg.warehouse import Warehouse

INDEX = "name_index"
COUNTS = "name_index_counts"
_PAD = "\0\0"
NAMES_PER_FILE = 200_000


def _grams(name: Column) -> Column:
    """The distinct runs of three letters of a padded, lower-cased name, one from each place."""
    padded = F.concat(F.lower(name), F.lit(_PAD))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(F.lower(name))), lambda i: F.substring(padded, i, F.lit(3))))


def postings(names: DataFrame) -> DataFrame:
    """``names (enterprise_key, enterprise_name)`` under each of their runs."""
    return (names.where(F.length("enterprise_name") > 0)
            .select(F.explode(_grams(F.col("enterprise_name"))).alias("gram"), "enterprise_key", "enterprise_name"))


def update_index(wh: Warehouse, dim: DataFrame) -> None:
    """Build the index over ``dim``, or add the enterprises it lacks."""
    names, new_names = dim.select("enterprise_key", "enterprise_name"), dim.count()
    indexed = wh.read_or_none(f"{INDEX}_keys")
    if indexed is not None:
        names, new_names = names.join(indexed, "enterprise_key", "left_anti"), new_names - indexed.count()
    # The stored keys are written last: after a stop, names are indexed again, and searches drop repeats.
    files = max(1, -(-new_names // NAMES_PER_FILE))
    new = postings(names.repartition(files, "enterprise_key")).sortWithinPartitions("gram", "enterprise_name")
    wh.append(INDEX, new)
    wh.write(COUNTS, wh.read(INDEX).groupBy("gram").agg(F.count("*").alias("names")).repartitionByRange("gram").sortWithinPartitions("gram"))
    wh.write(f"{INDEX}_keys", dim.select("enterprise_key"))


def _pieces(term: str) -> list[str]:
    """What every match holds of a lower-cased term: its runs of three letters between wildcards, or shorter pieces."""
    plain = [p for p in re.split("[%_]+", term) if p]
    runs = {p[i: i + 3] for p in plain for i in range(len(p) - 2)}
    return sorted(runs) or sorted(plain, key=len)[-1:]


def _begins(piece: str) -> Column:
    return F.col("gram") == piece if len(piece) == 3 else F.startswith("gram", F.lit(piece))


def rarest_pieces(wh: Warehouse, terms: list[str]) -> dict[str, str | None]:
    """For each term the piece with the fewest names under it; None for a term of wildcards only."""
    spark = wh.spark
    lowered = spark.createDataFrame([(t,) for t in terms], "term string").select("term", F.lower("term").alias("low")).collect()
    pieces = {r["term"]: _pieces(r["low"]) for r in lowered}
    every = sorted({p for ps in pieces.values() for p in ps if len(p) == 3})
    known = {r["gram"]: r["names"] for r in wh.read(COUNTS).where(F.col("gram").isin(every)).collect()}
    return {t: min(ps, key=lambda p: known.get(p, 0)) if ps else None for t, ps in pieces.items()}


def search_names(wh: Warehouse, terms: list[str]) -> DataFrame:
    """Enterprises whose name holds a term, by the rules of the name filter: ``term, enterprise_key, enterprise_name``."""
    index = wh.read(INDEX)
    found = None
    for term, piece in rarest_pieces(wh, terms).items():
        rows = (index if piece is None else index.where(_begins(piece))).where(contains_pattern(F.col("enterprise_name"), term))
        rows = rows.select(F.lit(term).alias("term"), "enterprise_key", "enterprise_name")
        found = rows if found is None else found.unionByName(rows)
    return found.dropDuplicates(["term", "enterprise_key"])
