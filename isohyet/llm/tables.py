"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isohyet.plans.storage import FileSystem, work_root
from isohyet.sources.tables import table_path


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This computes ``df`` once for all its later uses and cuts its lineage. A lost executor
    costs nothing, since the files lie in the shared folder.
    """
    path = work_root(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is only needed inside the ``with`` block.

    Its folder is new and is removed at the end, so results must be stored inside the block.
    """
    path = work_root(df.sparkSession, purpose)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        FileSystem(df.sparkSession, path).delete_tree(path)


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table with the schema that its files declare."""
    return spark.read.parquet(table_path(tables_dir, name))
