"""Where the jobs keep their tables.

Each table is a folder of Parquet versions. A write goes to a new version
folder; readers see only the newest version whose ``_COMMITTED`` marker
exists (written after Spark's own commit), so a table is replaced only once
the new one is complete and a running reader is never disturbed. Appends add a part
folder to the current version. Nothing is ever deleted.

Paths go through the Hadoop file system API, so the same code works on a
local folder and on any store Spark can write to.
"""

from __future__ import annotations

import time
import uuid

import json
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys are hashes in hexadecimal digits; zstd stores these in half the bytes that snappy takes.
TABLE_COMPRESSION = "zstd"

_VERSION_PREFIX = "v="
_PART_PREFIX = "part="
_PART_MARKERS = "_parts"
_last_stamp = [0]


def _next_stamp() -> str:
    """Strictly increasing, sortable folder stamp (nanoseconds, then noise)."""
    now = max(time.time_ns(), _last_stamp[0] + 1)
    _last_stamp[0] = now
    return f"{now:020d}-{uuid.uuid4().hex[:8]}"


class HadoopPaths:
    """Minimal listing and small-file helpers over the Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _path(self, uri: str):
        return self._jvm.org.apache.hadoop.fs.Path(uri)

    def exists(self, uri: str) -> bool:
        p = self._path(uri)
        return self._fs(p).exists(p)

    def list_dirs(self, uri: str) -> list[str]:
        p = self._path(uri)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def list_files(self, uri: str, recursive: bool = True) -> list[str]:
        p = self._path(uri)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        out = []
        it = fs.listFiles(p, recursive)
        while it.hasNext():
            out.append(it.next().getPath().toString())
        return sorted(out)

    def write_text(self, uri: str, text: str) -> None:
        """Write a small file by writing a temporary name and renaming it."""
        p = self._path(uri)
        fs = self._fs(p)
        tmp = self._path(f"{uri}.{uuid.uuid4().hex}.tmp")
        stream = fs.create(tmp, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        if not fs.rename(tmp, p):
            raise IOError(f"could not publish {uri}")

    def read_text(self, uri: str) -> str | None:
        p = self._path(uri)
        fs = self._fs(p)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def mkdirs(self, uri: str) -> None:
        p = self._path(uri)
        self._fs(p).mkdirs(p)


# Tables stored partitioned on disk: by run, so that a run's rows are
# appended as new folders and per-run reads prune the others.
DEFAULT_PARTITIONING = {
    "raw_registrations": ["_run_id"],
    "bronze_registrations": ["run_id"],
}


@contextmanager
def _no_partition_type_inference(spark: SparkSession):
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Warehouse:
    """Versioned Parquet tables under one root folder.

    Layout: ``{root}/{table}/v={version}/part={part}/[partition folders]/...``.
    A version is visible once its ``_COMMITTED`` marker exists, and a part once
    ``_parts/part={part}`` does: one small file, written after Spark has
    committed the part, so that object stores never show half an append.
    Each version keeps its schema in ``_SCHEMA``, so a read restores column
    order and types even for partition columns.
    """

    def __init__(self, spark: SparkSession, root: str, partitioning: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = HadoopPaths(spark)
        self.partitioning = DEFAULT_PARTITIONING if partitioning is None else partitioning

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _stamp() -> str:
        return _next_stamp()

    def current_path(self, name: str) -> str | None:
        versions = [d for d in self.paths.list_dirs(self.location(name)) if d.startswith(_VERSION_PREFIX)]
        complete = [v for v in versions if self.paths.exists(f"{self.location(name)}/{v}/_COMMITTED")]
        return f"{self.location(name)}/{complete[-1]}" if complete else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _write_part(self, df: DataFrame, folder: str, partition_by, sort_within) -> None:
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists").option("compression", TABLE_COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; return its folder."""
        partition_by = partition_by or self.partitioning.get(name)
        version = f"{self.location(name)}/{_VERSION_PREFIX}{self._stamp()}"
        self._add_part(df, version, partition_by, sort_within)
        self.paths.write_text(f"{version}/_SCHEMA", df.schema.json())
        self.paths.write_text(f"{version}/_COMMITTED", "")
        return version

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Add ``df`` to the current version of ``name`` as a new part folder."""
        partition_by = partition_by or self.partitioning.get(name)
        current = self.current_path(name)
        if current is None:
            return self.write(name, df, partition_by=partition_by)
        return self._add_part(df, current, partition_by, None)

    def _add_part(self, df: DataFrame, version: str, partition_by, sort_within) -> str:
        """Write a part folder, then the marker that makes it visible."""
        part = f"{_PART_PREFIX}{self._stamp()}"
        self._write_part(df, f"{version}/{part}", partition_by, sort_within)
        self.paths.write_text(f"{version}/{_PART_MARKERS}/{part}", "")
        return f"{version}/{part}"

    def replace_partitions(self, name: str, df: DataFrame, values: list[str]) -> str:
        """Publish a version in which the partitions ``values`` hold the rows of ``df``; return its folder.

        For tables partitioned by one column. The other partitions are not
        copied: the new version's markers point at their folders. Readers see
        the old rows until the version is complete, and then only the new ones.
        """
        (column,) = self.partitioning[name]
        current = self.current_path(name)
        version = f"{self.location(name)}/{_VERSION_PREFIX}{self._stamp()}"
        self._add_part(df.where(F.col(column).isin(values)), version, [column], None)
        for marker in self._markers(current):
            link = self._link(current, marker)
            link["without"] = sorted({*link["without"], *values})
            self.paths.write_text(f"{version}/{_PART_MARKERS}/{marker}", json.dumps(link))
        self.paths.write_text(f"{version}/_SCHEMA", self.paths.read_text(f"{current}/_SCHEMA"))
        self.paths.write_text(f"{version}/_COMMITTED", "")
        return version

    def _markers(self, version: str) -> list[str]:
        names = [f.rsplit("/", 1)[1] for f in self.paths.list_files(f"{version}/{_PART_MARKERS}")]
        return [n for n in names if n.startswith(_PART_PREFIX) and not n.endswith(".tmp")]

    def _link(self, version: str, marker: str) -> dict:
        """Where a visible part of a version lies, and which of its partitions are no longer valid."""
        text = self.paths.read_text(f"{version}/{_PART_MARKERS}/{marker}")
        return json.loads(text) if text else {"folder": f"{version}/{marker}", "without": []}

    def _parts(self, name: str, version: str) -> list[str]:
        """Folders of the visible parts of a version."""
        folders = []
        for marker in self._markers(version):
            link = self._link(version, marker)
            if link["without"]:
                gone = {f"{self.partitioning[name][0]}={value}" for value in link["without"]}
                folders += [f"{link['folder']}/{d}" for d in self.paths.list_dirs(link["folder"]) if unquote(d) not in gone]
            else:
                folders.append(link["folder"])
        return folders

    def read(self, name: str) -> DataFrame:
        """The current version of a table. A part that has gone missing is an error, never fewer rows."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        schema = T.StructType.fromJson(json.loads(self.paths.read_text(f"{path}/_SCHEMA")))
        with _no_partition_type_inference(self.spark):
            df = self.spark.read.schema(schema).option("basePath", self.location(name)).parquet(*self._parts(name, path))
        return df.select(*schema.names)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None
