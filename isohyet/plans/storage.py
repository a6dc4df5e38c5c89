"""Versioned Parquet tables with staged writes and per-table atomic swaps.

A table lives in a folder. Each complete copy is a version sub-folder ``v-<seq>``; a
writer first writes a fresh ``_staging-<token>`` folder, checks it, and only then
renames it to the next version name. Directory rename is atomic on HDFS and local file
systems, so a reader (which always takes the greatest version) sees either the old copy
or the new one, never a partial one. A failed write removes its own staging folder.
Whole tables are always staged under one name, so the next copy overwrites what a stopped one
left; a table has one writer at a time. Older versions are left in place for readers still
using them.

Appendable tables (raw payloads) use the same idea with ``load-<seq>`` folders that are
read together.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v-"
LOAD_PREFIX = "load-"
SCHEMA_SUFFIX = ".schema.json"


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    The folder is the one that ``spark.checkpoint.dir`` (or the context's checkpoint
    directory) names. Without it, a cluster has no folder that all executors see, so this
    raises ``ValueError``. Only a session whose driver and executors are one process may
    go without the setting; it gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = single_machine_folder(spark.sparkContext.master)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/isohyet/{purpose}-{uuid.uuid4().hex[:12]}"


def single_machine_folder(master: str) -> str:
    """A temporary folder for a session of one process; an error for any other ``master``."""
    if master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return tempfile.mkdtemp(prefix="isohyet-")


class FileSystem:
    """The Hadoop file system behind a path, as Spark itself resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_tree(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


def _sequence(names: list[str], prefix: str) -> list[int]:
    """Sequence numbers of the complete folders ``<prefix><seq>`` among ``names``."""
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the table's newest complete version, or None."""
    seqs = _sequence(FileSystem(spark, table).children(table), VERSION_PREFIX)
    return f"{table}/{VERSION_PREFIX}{seqs[-1]:08d}" if seqs else None


def declared_schema(schema: T.StructType, not_null: list[str]) -> T.StructType:
    """``schema`` with exactly the ``not_null`` columns marked non-nullable."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, f.name not in not_null, f.metadata) for f in schema.fields]
    )


def _placeholder(dtype: T.DataType):
    """A typed constant used only to mark a column non-nullable in the written files."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(0))
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(0).cast("timestamp").cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.lit(0).cast("timestamp").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.NumericType,)):
        return F.lit(0).cast(dtype)
    raise TypeError(f"non-null column of type {dtype.simpleString()} is not supported")


def replace_table(
    spark: SparkSession, df: DataFrame, table: str, not_null: list[str] | None = None
) -> tuple[str, int]:
    """Write ``df`` as the next version of ``table``; return (version path, rows).

    The copy is staged first. While it is written, an ``Observation`` counts its rows and
    the NULLs of each declared non-null column; those columns are written as
    non-nullable, so the files carry the constraint. A NULL fails the copy. Only a
    complete, checked copy is renamed into place; on any failure the staging folder is
    removed and the previous version stays current.
    """
    fs = FileSystem(spark, table)
    not_null = list(not_null or [])
    staging = f"{table}/_staging"
    checks = Observation(f"copy-{uuid.uuid4().hex[:8]}")
    observed = df.observe(
        checks,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(not_null)],
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    written = observed.select(
        *[
            F.coalesce(F.col(c), _placeholder(types[c])).alias(c) if c in not_null else F.col(c)
            for c in df.columns
        ]
    )
    try:
        written.write.mode("overwrite").parquet(staging)
        stats = checks.get
        bad = [c for i, c in enumerate(not_null) if stats[f"null_{i}"]]
        if bad:
            raise ValueError(f"{table}: NULL values in non-null columns {bad}")
        seqs = _sequence(fs.children(table), VERSION_PREFIX)
        final = f"{table}/{VERSION_PREFIX}{(seqs[-1] + 1 if seqs else 1):08d}"
        fs.write_text(final + SCHEMA_SUFFIX, declared_schema(df.schema, not_null).json())
        fs.rename(staging, final)
        return final, int(stats["rows"])
    except BaseException:
        if fs.exists(staging):
            fs.delete_tree(staging)
        raise


def replace_partitions(
    spark: SparkSession, df: DataFrame, table: str, partition: str, not_null: list[str] | None = None
) -> int:
    """Write ``df`` as new versions of the ``partition`` values it holds; return rows written.

    ``df`` must hold every row of each partition value it contains (it replaces them).
    One job writes all touched partitions to a staging folder; each partition folder is
    then renamed to the next version of ``<table>/<partition>=<value>``. Each partition
    swap is atomic; untouched partitions are not rewritten. Partition values are
    written as folder names only, so the stored rows do not carry the partition column.
    """
    fs = FileSystem(spark, table)
    not_null = list(not_null or [])
    staging = f"{table}/_staging-{uuid.uuid4().hex}"
    checks = Observation(f"partitions-{uuid.uuid4().hex[:8]}")
    observed = df.observe(
        checks,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(not_null)],
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    written = observed.select(
        *[
            F.coalesce(F.col(c), _placeholder(types[c])).alias(c) if c in not_null else F.col(c)
            for c in df.columns
        ]
    )
    stored_schema = declared_schema(
        T.StructType([f for f in df.schema.fields if f.name != partition]), not_null
    )
    try:
        written.write.mode("errorifexists").partitionBy(partition).parquet(staging)
        stats = checks.get
        bad = [c for i, c in enumerate(not_null) if stats[f"null_{i}"]]
        if bad:
            raise ValueError(f"{table}: NULL values in non-null columns {bad}")
        for name in fs.children(staging):
            if not name.startswith(f"{partition}="):
                continue
            target = f"{table}/{name}"
            seqs = _sequence(fs.children(target), VERSION_PREFIX)
            final = f"{target}/{VERSION_PREFIX}{(seqs[-1] + 1 if seqs else 1):08d}"
            fs.write_text(final + SCHEMA_SUFFIX, stored_schema.json())
            fs.rename(f"{staging}/{name}", final)
        return int(stats["rows"])
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)


def partition_values(spark: SparkSession, table: str, partition: str) -> list[str]:
    """Partition values of a partitioned versioned table that have a complete version."""
    prefix = f"{partition}="
    names = FileSystem(spark, table).children(table)
    return [n[len(prefix):] for n in names if n.startswith(prefix) and current_version(spark, f"{table}/{n}")]


def read_partitions(
    spark: SparkSession, table: str, partition: str, values: list[str] | None = None
) -> DataFrame | None:
    """Current versions of the given (default: all) partitions, as one frame; None if none exist."""
    chosen = partition_values(spark, table, partition)
    if values is not None:
        wanted = set(values)
        chosen = [v for v in chosen if v in wanted]
    versions = [current_version(spark, f"{table}/{partition}={v}") for v in chosen]
    if not versions:
        return None
    return spark.read.schema(_schema_at(spark, versions[0])).parquet(*versions)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The table's newest complete version, read with its recorded schema.

    Spark reports every column of a file source as nullable; the declared non-null
    columns are available from :func:`recorded_schema`.
    """
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return spark.read.schema(_schema_at(spark, version)).parquet(version)


def _schema_at(spark: SparkSession, version: str) -> T.StructType:
    text = FileSystem(spark, version).read_text(version + SCHEMA_SUFFIX)
    return T.StructType.fromJson(json.loads(text))


def recorded_schema(spark: SparkSession, table: str) -> T.StructType:
    """Declared schema (with non-null columns) of the table's current version."""
    return _schema_at(spark, current_version(spark, table))


def append_load(
    spark: SparkSession, df: DataFrame, table: str, expected_rows: int | None = None, number: int | None = None
) -> tuple[str, int]:
    """Append ``df`` to an appendable table as one new ``load-<seq>`` folder, all or nothing.

    With ``expected_rows``, a staged copy of any other length is dropped with an error. ``number`` is
    the load's sequence number, by default the next free one.
    """
    fs = FileSystem(spark, table)
    staging = f"{table}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        rows = spark.read.parquet(staging).count()
        if expected_rows is not None and rows != expected_rows:
            raise ValueError(f"{rows} rows staged for {table}, {expected_rows} expected; nothing appended")
        if number is None:
            number = max(load_numbers(spark, table), default=0) + 1
        final = f"{table}/{LOAD_PREFIX}{number:08d}"
        fs.rename(staging, final)
        return final, rows
    except BaseException:
        if fs.exists(staging):
            fs.delete_tree(staging)
        raise


def load_numbers(spark: SparkSession, table: str) -> list[int]:
    """Sequence numbers of the complete loads of an appendable table."""
    return _sequence(FileSystem(spark, table).children(table), LOAD_PREFIX)


def load_paths(spark: SparkSession, table: str) -> list[str]:
    return [f"{table}/{LOAD_PREFIX}{s:08d}" for s in load_numbers(spark, table)]


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All loads of an appendable table (an empty frame when there are none)."""
    paths = load_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def leftover_stagings(spark: SparkSession, table: str) -> list[str]:
    """Staging folders left by interrupted earlier runs (never read; safe to remove by hand)."""
    return [f"{table}/{n}" for n in FileSystem(spark, table).children(table) if n.startswith("_staging")]

