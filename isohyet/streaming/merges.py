"""Upserting arriving payloads into keyed tables: newest daily summaries and the current hourly layer.

Both tables are versioned folders (:mod:`isohyet.plans.storage`) written copy-on-write.
The daily table is split into one versioned folder per month, and a batch rewrites only
the months it touches, so its cost follows the batch, not the history. The current
hourly table holds one run per city, so it is bounded by the number of cities; rows of
cities the batch does not touch are copied without a shuffle. Both merges
are idempotent and order-independent (a row only ever loses to a strictly newer
version), so a batch replayed after a restart, or payloads arriving late and out of
order, leave the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isohyet.operators import layers
from isohyet.plans.storage import (
    current_version,
    read_current,
    read_partitions,
    replace_partitions,
    replace_table,
)
from isohyet.schemas import LATEST_DAILY_METRICS, SILVER_COLUMNS

DAILY_MERGE_COLUMNS = ["city", "day", "bronze_record_id", "ingestion_time"] + LATEST_DAILY_METRICS


def merge_latest_daily(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert a batch of payloads into the (city, day) table of newest daily summaries.

    The table is stored as one versioned folder per calendar month of ``day``. Only the
    months the batch touches are read, re-ranked and replaced; the list of touched
    months is bounded by the calendar span of one batch.
    """
    incoming = (
        layers.gold_daily_history(batch)
        .where(F.col("day").isNotNull())
        .select(*DAILY_MERGE_COLUMNS)
    ).persist()
    try:
        months = [
            r["month"].isoformat()
            for r in incoming.select(F.trunc("day", "month").alias("month")).distinct().collect()
        ]
        if not months:
            return
        stored = read_partitions(spark, table, "month", months)
        candidates = incoming if stored is None else stored.select(*DAILY_MERGE_COLUMNS).unionByName(incoming)
        merged = layers.latest_per_key(candidates, ["city", "day"], layers.newest_first()).withColumn(
            "month", F.trunc("day", "month")
        )
        replace_partitions(spark, merged, table, "month", ["city", "day", "bronze_record_id", "ingestion_time"])
    finally:
        incoming.unpersist()


def read_latest_daily(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored newest daily summaries (all months)."""
    stored = read_partitions(spark, table, "month")
    return None if stored is None else stored.select(*DAILY_MERGE_COLUMNS)


def start_latest_daily_merge(bronze_stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest_daily(batch.sparkSession, table, batch)

    return (
        bronze_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def merge_current_hourly(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Swap in a city's batch run when it is newer, by (ingestion_time, id), than its stored run.

    A city's rows are replaced as one unit; older runs and runs without hourly rows
    change nothing.
    """
    batch_runs = layers.latest_run_per_city(layers.ingestion_runs(batch))
    if current_version(spark, table) is None:
        winners = batch_runs
        kept = None
    else:
        stored = read_current(spark, table)
        stored_runs = stored.select("city", "bronze_record_id", "ingestion_time").distinct()
        newer = (F.col("b.ingestion_time") > F.col("s.ingestion_time")) | (
            (F.col("b.ingestion_time") == F.col("s.ingestion_time"))
            & (F.col("b.bronze_record_id") > F.col("s.bronze_record_id"))
        )
        winners = (
            batch_runs.alias("b")
            .join(stored_runs.alias("s"), F.col("b.city") == F.col("s.city"), "left")
            .where(F.col("s.city").isNull() | newer)
            .select("b.city", "b.bronze_record_id", "b.ingestion_time")
        )
        kept = stored.join(winners.select("city"), "city", "left_anti")
    winners = winners.persist()
    if winners.isEmpty():
        winners.unpersist()
        return
    ids = winners.select("city", F.col("bronze_record_id").alias("id"))
    fresh = layers.silver_hourly_history(batch.join(ids, ["city", "id"], "left_semi"))
    merged = fresh if kept is None else kept.unionByName(fresh)
    replace_table(spark, merged.select(*SILVER_COLUMNS), table, ["bronze_record_id", "city", "ingestion_time"])
    winners.unpersist()


def start_current_hourly_merge(bronze_stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_current_hourly(batch.sparkSession, table, batch)

    return (
        bronze_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
