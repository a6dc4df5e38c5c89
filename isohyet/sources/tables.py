"""Table scans with explicit schemas.

Every stored relation is read with the schema declared in :mod:`isohyet.schemas`, so a
file that drifts from the declared types fails loudly instead of being silently
re-inferred, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from isohyet.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payloads of every fetch run."""
    return read_table(spark, tables_dir, "bronze_forecasts")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_labels")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_requests")
