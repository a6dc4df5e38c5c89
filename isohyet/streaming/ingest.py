"""Admitting landed fetch responses into bronze continuously, one complete run at a time.

Responses arrive in any order and batches, repeats included. Every micro-batch is first
landed (appended to a landing table). A run is complete once every (run_id, city)
expected for it has landed; complete runs are classified, rejected ones go to the
quarantine, and accepted ones are appended to bronze as one load. Runs already in bronze
are skipped, so a replayed batch or a restart never appends a run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isohyet.operators import ingest
from isohyet.plans.ingest import BronzeStore
from isohyet.plans.storage import append_load, read_loads
from isohyet.schemas import API_RESPONSES


def admit_complete_runs(
    spark: SparkSession, landed: DataFrame, expected: DataFrame, store: BronzeStore, quarantine: str
) -> None:
    """Append every complete, accepted run not yet in bronze; quarantine complete rejected runs."""
    arrived = ingest.distinct_responses(landed)
    expected_counts = expected.select("run_id", "city").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_expected")
    )
    arrived_counts = arrived.groupBy("run_id").agg(F.count(F.lit(1)).alias("_arrived"))
    complete = (
        arrived_counts.join(expected_counts, "run_id")
        .where(F.col("_arrived") >= F.col("_expected"))
        .select("run_id")
    )
    classified = ingest.classify_responses(arrived.join(complete, "run_id", "left_semi")).persist()
    try:
        rejected = ingest.rejected_runs(classified)
        seen = read_loads(spark, quarantine, rejected.schema).select("run_id").distinct()
        new_rejected = rejected.join(seen, "run_id", "left_anti")
        if not new_rejected.isEmpty():
            append_load(spark, new_rejected, quarantine)
        bronze = store.frame(spark)
        accepted = ingest.fresh_responses(classified, bronze).count()
        if accepted:
            append_load(spark, ingest.new_bronze_rows(classified, bronze), store.loads, expected_rows=accepted)
    finally:
        classified.unpersist()


def start_ingest_stream(
    responses_stream: DataFrame,
    expected: DataFrame,
    store: BronzeStore,
    landing: str,
    quarantine: str,
    checkpoint: str,
) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_load(spark, batch, landing)
        # Only runs that received a response in this batch can have become complete; a
        # replayed batch touches the same runs again.
        touched = batch.select("run_id").distinct()
        landed = read_loads(spark, landing, API_RESPONSES).join(touched, "run_id", "left_semi")
        admit_complete_runs(spark, landed, expected.join(touched, "run_id", "left_semi"), store, quarantine)

    return (
        responses_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
