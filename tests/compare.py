"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.schemas import REGISTRY_TABLES


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _json_norm(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    variant_cols = set()
    for field in df.schema.fields:
        if isinstance(field.dataType, T.VariantType):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
            variant_cols.add(field.name)
        else:
            cols.append(F.col(field.name))
    rows = df.select(*cols).collect()
    names = df.columns
    out = []
    for r in rows:
        vals = []
        for n in names:
            v = r[n]
            if n in variant_cols:
                v = _json_norm(v)
            elif hasattr(v, "asDict"):
                v = tuple(_norm(x) for x in v)
            elif isinstance(v, list):
                v = tuple(tuple(_norm(x) for x in e) if hasattr(e, "asDict") else _norm(e) for e in v)
            else:
                v = _norm(v)
            vals.append(v)
        out.append(tuple(vals))
    return names, out


def duck_rows(sql: str, data_dir: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in REGISTRY_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        vals = []
        for n, v in zip(names, r):
            if n in json_cols:
                v = _json_norm(v)
            elif isinstance(v, dict):
                v = tuple(_norm(x) for x in v.values())
            elif isinstance(v, list):
                v = tuple(tuple(_norm(x) for x in e.values()) if isinstance(e, dict) else _norm(e) for e in v)
            else:
                v = _norm(v)
            vals.append(v)
        out.append(tuple(vals))
    return names, out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df: DataFrame, sql: str, data_dir: str, json_cols=(), ordered=False):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, data_dir, json_cols=json_cols)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    if s_rows != d_rows:
        s_set, d_set = set(map(_key, s_rows)), set(map(_key, d_rows))
        only_s = [r for r in s_rows if _key(r) not in d_set][:5]
        only_d = [r for r in d_rows if _key(r) not in s_set][:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows;\n"
                             f"only spark: {only_s}\nonly duckdb: {only_d}")
