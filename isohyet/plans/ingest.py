"""The daily ingest and the legacy timestamp repair, as jobs that write.

Raw payloads form an appendable table: the original bronze plus ``load-<seq>`` folders,
each appended all at once. The ingest derives the rows to append from the landed
responses and the current bronze, writes rejected runs with their reasons to a
quarantine table, and appends accepted rows as one new load. Because a run already
present in bronze is skipped, rerunning after a stop appends nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators import ingest
from isohyet.operators.quality import bronze_violations
from isohyet.operators.versions import daily_latest_rows
from isohyet.plans.build import update_layers
from isohyet.plans.storage import append_load, load_numbers, load_paths, read_current, read_loads, replace_table
from isohyet.schemas import BRONZE


@dataclass
class BronzeStore:
    """Raw payloads: an initial table (possibly read-only) plus appended loads under ``loads``."""

    initial: DataFrame
    loads: str

    def frame(self, spark: SparkSession) -> DataFrame:
        return self.initial.unionByName(read_loads(spark, self.loads, BRONZE))

    def parts(self, spark: SparkSession) -> dict[int, DataFrame]:
        """The initial table as number 0, and every load by its own number."""
        paths = zip(load_numbers(spark, self.loads), load_paths(spark, self.loads), strict=True)
        return {0: self.initial} | {n: spark.read.schema(BRONZE).parquet(path) for n, path in paths}


def run_daily_ingest(
    spark: SparkSession, responses: DataFrame, store: BronzeStore, quarantine: str
) -> DataFrame:
    """Append accepted runs to bronze; write rejected runs to ``quarantine``; return the appended rows."""
    bronze = store.frame(spark)
    classified = ingest.classify_responses(responses).persist()
    try:
        replace_table(spark, ingest.rejected_runs(classified), quarantine)
        rows = ingest.new_bronze_rows(classified, bronze)
        staged_problems = bronze_violations(rows).limit(1).count()
        if staged_problems:
            raise ValueError("ingest batch violates bronze constraints; nothing appended")
        accepted = ingest.fresh_responses(classified, bronze).count()
        path, _ = append_load(spark, rows, store.loads, expected_rows=accepted)
    finally:
        classified.unpersist()
    return spark.read.schema(BRONZE).parquet(path)


def run_timestamp_backfill(spark: SparkSession, legacy: DataFrame, table: str) -> DataFrame:
    """Rewrite legacy rows with UTC instants and replace ``table`` in one step.

    A NULL converted time fails the job before anything is swapped in.
    """
    replace_table(
        spark,
        ingest.backfilled_timestamps(legacy),
        table,
        ["id", "city", "raw_json", "ingestion_time", "created_at"],
    )
    return read_current(spark, table)


def run_legacy_takeover(spark: SparkSession, legacy: DataFrame, store: BronzeStore, layers_root: str) -> DataFrame:
    """Move the legacy payloads into the raw table, update the layers, and return the newest daily figures.

    All legacy rows enter as one load, under their own ids and with UTC instants; a NULL time fails
    the job before that. Ids that the raw table already holds were moved earlier, so a rerun adds
    nothing. ``from_legacy`` tells whether a figure comes from a legacy payload.
    """
    rows = ingest.backfilled_timestamps(legacy).join(store.frame(spark).select("id"), "id", "left_anti")
    if not rows.select("id").isEmpty():
        append_load(spark, rows.select(*BRONZE.names), store.loads)
    gold = update_layers(spark, store.parts(spark), layers_root)["gold_daily_history"]
    moved = legacy.select(F.col("id").alias("bronze_record_id"), F.lit(True).alias("_moved")).distinct()
    return daily_latest_rows(gold).join(moved, "bronze_record_id", "left").select(
        "city",
        "day",
        "bronze_record_id",
        F.coalesce("_moved", F.lit(False)).alias("from_legacy"),
        "ingestion_time",
        "avg_temp",
        "max_temp",
        "total_precipitation",
        "total_et0_fao_evapotranspiration",
    )
