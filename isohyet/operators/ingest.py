"""Admitting landed fetch responses into the raw table, and repairing legacy timestamps.

A fetch run is all-or-nothing: it enters bronze only if every city's response is a
successful JSON object. Run-level verdicts come from a ``groupBy(run_id)`` with partial
aggregation (a run covering every city is still one small row per map task), joined
back on ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.frames import with_positions, with_scalars
from isohyet.functions.json_text import is_json_object
from isohyet.functions.time import instant_from_utc_wall_clock
from isohyet.operators.layers import gold_daily_history
from isohyet.operators.versions import daily_latest_rows

BRONZE_COLUMNS = ["id", "city", "raw_json", "ingestion_time", "created_at"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (run_id, city): repeated deliveries are identical copies."""
    return responses.dropDuplicates(["run_id", "city"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every distinct response with its reason, validity and its run's verdict."""
    rows = distinct_responses(responses)
    reason = (
        F.when(F.col("status_code") != 200, "http_status")
        .when(~is_json_object("body"), "invalid_json")
        .otherwise("ok")
    )
    classified = rows.withColumn("reason", reason).withColumn("valid", F.col("reason") == "ok")
    verdicts = classified.groupBy("run_id").agg(F.bool_and("valid").alias("run_accepted"))
    return classified.join(verdicts, "run_id")


def ingest_quarantine(responses: DataFrame) -> DataFrame:
    return classify_responses(responses).select(
        "run_id", "city", "status_code", "reason", "valid", "run_accepted"
    )


def rejected_runs(classified: DataFrame) -> DataFrame:
    """Responses of rejected runs with their reasons, for the quarantine table."""
    return classified.where(~F.col("run_accepted")).select(
        "run_id", "city", "requested_at", "status_code", "reason", "body", "received_at"
    )


def fresh_responses(classified: DataFrame, bronze: DataFrame) -> DataFrame:
    """Responses of accepted runs that are not in bronze yet.

    A run is skipped when any of its (city, requested_at) pairs already appears in bronze
    as (city, ingestion_time), which makes a rerun after a stop append nothing twice.
    """
    accepted = classified.where(F.col("run_accepted"))
    present = bronze.select("city", F.col("ingestion_time").alias("requested_at")).distinct()
    loaded_runs = accepted.join(present, ["city", "requested_at"], "left_semi").select("run_id").distinct()
    return accepted.join(loaded_runs, "run_id", "left_anti")


def new_bronze_rows(classified: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze rows for accepted runs not yet in bronze, with fresh ids above bronze's maximum.

    Ids increase with (requested_at, run_id), numbered without a single-task window.
    """
    fresh = fresh_responses(classified, bronze)
    # Only the keys are numbered; the bodies join afterwards.
    positions = with_positions(
        fresh.select("requested_at", "run_id", "city"),
        ["requested_at", "run_id"],
        [F.col("requested_at"), F.col("run_id")],
        [F.col("city")],
    )
    numbered = fresh.select("run_id", "city", "requested_at", "body").join(positions.drop("requested_at"), ["run_id", "city"])
    base = bronze.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    return with_scalars(numbered, base).select(
        (F.col("_base") + F.col("position")).alias("id"),
        "city",
        F.col("body").alias("raw_json"),
        F.col("requested_at").alias("ingestion_time"),
        F.col("requested_at").alias("created_at"),
    )


def daily_ingest_rows(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    return new_bronze_rows(classify_responses(responses), bronze)


def ingest_impact(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """Newest daily figures that the new raw ``rows`` add to those of ``bronze`` or replace.

    Only the city-days that the new payloads touch are compared, and only payloads of their cities are
    parsed. City-days whose newest payload stays the same are left out.
    """

    def figures(latest: DataFrame, prefix: str) -> DataFrame:
        named = {"avg_temp": "avg_temp", "precipitation": "total_precipitation", "et0": "total_et0_fao_evapotranspiration"}
        version = F.struct("ingestion_time", "bronze_record_id").alias(f"{prefix}version")
        return latest.select("city", "day", version, *[F.col(c).alias(prefix + name) for name, c in named.items()])

    after = figures(daily_latest_rows(gold_daily_history(rows)), "new_")
    touched = gold_daily_history(bronze.join(rows.select("city").distinct(), "city", "left_semi"))
    before = figures(daily_latest_rows(touched.join(after.select("city", "day"), ["city", "day"], "left_semi")), "old_")
    won = after.join(before, ["city", "day"], "left").where(
        F.col("old_version").isNull() | (F.col("new_version") > F.col("old_version"))
    )
    return won.select(
        "city",
        "day",
        F.when(F.col("old_version").isNull(), "added").otherwise("replaced").alias("change"),
        F.col("new_version.ingestion_time").alias("ingestion_time"),
        *[f"{age}_{name}" for name in ("avg_temp", "precipitation", "et0") for age in ("old", "new")],
    )


def backfilled_timestamps(legacy: DataFrame) -> DataFrame:
    """Legacy rows with zoneless UTC wall-clock times rewritten as instants.

    Fails (raises) when a converted time is NULL, so nothing partial is ever written.
    """
    def converted(name: str):
        value = instant_from_utc_wall_clock(F.col(name))
        return F.when(value.isNull(), F.raise_error(F.lit(f"legacy row without {name}"))).otherwise(value)

    return legacy.select(
        "id",
        "city",
        "raw_json",
        converted("ingestion_time").alias("ingestion_time"),
        converted("created_at").alias("created_at"),
    )


# Equivalent SQL (DuckDB dialect), used by the test suite.
INGEST_QUARANTINE_SQL = """
WITH r AS (
    SELECT DISTINCT ON (run_id, city) run_id, city, status_code,
        CASE WHEN status_code <> 200 THEN 'http_status'
             WHEN body IS NULL OR json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
             ELSE 'ok' END AS reason
    FROM api_responses
)
SELECT run_id, city, status_code, reason, reason = 'ok' AS valid,
    bool_and(reason = 'ok') OVER (PARTITION BY run_id) AS run_accepted
FROM r
"""

TIMESTAMP_BACKFILL_SQL = """
SELECT id, city, raw_json, timezone('UTC', ingestion_time) AS ingestion_time,
    timezone('UTC', created_at) AS created_at
FROM bronze_legacy
"""
