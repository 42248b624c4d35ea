"""Which registrations belong to one real enterprise.

The registry lists registrations, and an enterprise that registers again, moves or
spells its name another way appears several times. Rows of one name that share a
pincode or an address are linked, and linked rows are one entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.operators.components import connected_components


def letters_and_digits(text: Column) -> Column:
    """A text in lower case without spaces, punctuation and symbols."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]", "")


def registration_links(dim: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each row to the smallest key with its name and pincode, or its name and address.

    A group of n rows gives n - 1 links, not all pairs. Grouping by name and
    place splits common names; a place with very many rows of one name is
    reduced before the shuffle, and its rows are only joined to one key.
    """
    name, address = letters_and_digits(F.col("enterprise_name")), letters_and_digits(F.col("communication_address"))
    places = F.array(F.concat(F.lit("pincode "), "pincode"), F.concat(F.lit("address "), F.nullif(address, F.lit(""))))
    rows = (dim.select("enterprise_key", name.alias("name"), F.explode(places).alias("place"))
            .where("name is not null and place is not null")
            .select("enterprise_key", F.md5(F.concat_ws("\n", "name", "place")).alias("shared")))  # neither holds a line break
    first = rows.groupBy("shared").agg(F.min("enterprise_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (rows.join(first, "shared").where("enterprise_key <> first")
            .select(F.col("enterprise_key").alias("a"), F.col("first").alias("b")).distinct())


def unique_enterprises(dim: DataFrame) -> DataFrame:
    """Each registration's entity: the smallest key linked to it over any chain, and the entity's number of rows."""
    labels = connected_components(registration_links(dim))
    entity = F.coalesce("component", "enterprise_key")
    rows = (dim.select("enterprise_key").join(labels.withColumnRenamed("node", "enterprise_key"), "enterprise_key", "left")
            .select("enterprise_key", entity.alias("entity_id")))
    return rows.join(rows.groupBy("entity_id").agg(F.count("*").alias("entity_size")), "entity_id").select(
        "enterprise_key", "entity_id", "entity_size")
