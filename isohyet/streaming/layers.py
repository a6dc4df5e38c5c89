"""Keeping the stored history layers current as raw payload rows arrive.

Each hourly or daily row depends on a single payload, so no streaming state is needed:

* Hourly history is a stateless map (parse + unnest) written by the Parquet file sink,
  whose commit log makes every micro-batch land exactly once, across restarts.
* Daily history groups hours of one payload; each micro-batch is summarised with an
  ordinary batch aggregation in ``foreachBatch`` and stored as that batch's own
  versioned folder. A replayed batch writes a newer version of the same folder, so a
  restart never duplicates or loses a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isohyet.operators import layers
from isohyet.plans.storage import FileSystem, current_version, replace_table
from isohyet.schemas import GOLD_COLUMNS, SILVER_COLUMNS

BATCH_PREFIX = "batch-"


def start_silver_history_stream(bronze_stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each arriving payload's hourly rows to the Parquet table at ``sink``."""
    return (
        layers.silver_hourly_history(bronze_stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_silver_history(spark: SparkSession, sink: str) -> DataFrame:
    """The stored hourly history (only files committed by the stream are read)."""
    return spark.read.parquet(sink).select(*SILVER_COLUMNS)


def batch_writer(sink: str, transform):
    """``foreachBatch`` function storing ``transform(batch)`` as the batch's own versioned folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table = f"{sink}/{BATCH_PREFIX}{batch_id:010d}"
        replace_table(batch.sparkSession, transform(batch), table)

    return write


def start_gold_history_stream(bronze_stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each arriving payload's daily groups to the table at ``sink``."""
    return (
        bronze_stream.writeStream.foreachBatch(batch_writer(sink, layers.gold_daily_history))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame | None:
    """Union of the newest version of every batch folder under ``sink``."""
    names = FileSystem(spark, sink).children(sink)
    versions = [current_version(spark, f"{sink}/{n}") for n in names if n.startswith(BATCH_PREFIX)]
    versions = [v for v in versions if v]
    if not versions:
        return None
    return spark.read.parquet(*versions).select(*columns)


def read_gold_history(spark: SparkSession, sink: str) -> DataFrame | None:
    return read_batches(spark, sink, GOLD_COLUMNS)
