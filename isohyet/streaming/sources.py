"""Streaming reads of stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or a single file).

    New files dropped into a folder are picked up by later triggers. ``files_per_batch``
    bounds how much one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        # A single file: stream it through a one-file glob, since a literal file path
        # would be taken as the base folder of partition discovery.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
