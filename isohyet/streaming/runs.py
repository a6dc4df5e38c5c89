"""Streaming jobs over the stored tables: each consumes its input stream to the end
(``availableNow``), keeps its checkpoint and output under a fresh folder in the cluster's
shared checkpoint folder, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.layers import gold_daily_history
from isohyet.plans.ingest import BronzeStore
from isohyet.plans.storage import read_current, read_loads, work_root
from isohyet.schemas import API_RESPONSES, BRONZE, GOLD_COLUMNS, SILVER, SILVER_COLUMNS
from isohyet.sources.tables import read_bronze, read_table, table_path
from isohyet.streaming import ingest, layers, merges
from isohyet.streaming.sources import stream_table


def silver_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "silver-stream")
    bronze = stream_table(spark, table_path(tables_dir, "bronze_forecasts"), BRONZE)
    layers.start_silver_history_stream(bronze, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return layers.read_silver_history(spark, f"{root}/table")


def gold_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "gold-stream")
    bronze = stream_table(spark, table_path(tables_dir, "bronze_forecasts"), BRONZE)
    layers.start_gold_history_stream(bronze, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    stored = layers.read_gold_history(spark, f"{root}/table")
    if stored is None:
        return gold_daily_history(read_bronze(spark, tables_dir).limit(0))
    return stored.select(*GOLD_COLUMNS)


def latest_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "daily-merge")
    bronze = stream_table(spark, table_path(tables_dir, "bronze_forecasts"), BRONZE)
    merges.start_latest_daily_merge(bronze, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    stored = merges.read_latest_daily(spark, f"{root}/table")
    if stored is None:
        return spark.createDataFrame([], daily_merge_schema(spark, tables_dir))
    return stored


def daily_merge_schema(spark: SparkSession, tables_dir: str):
    """Schema of the stored newest-daily table (derived, so it never drifts from gold)."""
    gold = gold_daily_history(read_bronze(spark, tables_dir).limit(0))
    return gold.select(*merges.DAILY_MERGE_COLUMNS).schema


def current_hourly_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "hourly-merge")
    bronze = stream_table(spark, table_path(tables_dir, "bronze_forecasts"), BRONZE)
    merges.start_current_hourly_merge(bronze, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    try:
        return read_current(spark, f"{root}/table").select(*SILVER_COLUMNS)
    except FileNotFoundError:
        return spark.createDataFrame([], SILVER)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "ingest-stream")
    responses_path = table_path(tables_dir, "api_responses")
    store = BronzeStore(read_bronze(spark, tables_dir), f"{root}/bronze_loads")
    expected = read_table(spark, tables_dir, "api_responses")
    stream = stream_table(spark, responses_path, API_RESPONSES)
    ingest.start_ingest_stream(
        stream, expected, store, f"{root}/landing", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return read_loads(spark, store.loads, BRONZE)
