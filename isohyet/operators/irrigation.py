"""Irrigation planning: dry spells and the log of high-demand alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.time import wall_clock
from isohyet.operators.layers import GOLD_DAILY_HISTORY_SQL
from isohyet.operators.versions import DAILY_LATEST_VERSION_SQL
from isohyet.schemas import DISPLAY_ZONE, SUM_TYPE

HIGH_DEMAND_MM = 5


def day_stretches(days: DataFrame, keys: list[str], day: str, *figures: Column) -> DataFrame:
    """Group each key's distinct days into the longest stretches without a missing day.

    Returns ``keys``, ``first``, ``last``, ``days`` (their number) and the aggregates ``figures``. In a
    stretch, a day and its rank grow together, so their difference names the stretch. Only the
    days of one key share a task, and they are as many as the calendar has.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    grouped = days.withColumn("_stretch", F.date_sub(day, rank)).groupBy(*keys, "_stretch")
    counted = F.count(F.lit(1)).cast("int").alias("days")
    return grouped.agg(F.min(day).alias("first"), F.max(day).alias("last"), counted, *figures).drop("_stretch")


def water_deficit_spells(daily_latest: DataFrame) -> DataFrame:
    """Per city, each stretch of days whose evapotranspiration exceeds rain, and the water missing over it.

    A day that is missing or lacks one of the two values ends a stretch.
    """
    missing = F.col("total_et0_fao_evapotranspiration") - F.col("total_precipitation")
    dry = daily_latest.select("city", "day", missing.alias("missing")).where("missing > 0")
    return day_stretches(dry, ["city"], "day", F.sum("missing").cast(SUM_TYPE).alias("deficit")).select(
        "city", F.col("first").alias("first_day"), F.col("last").alias("last_day"), "days", "deficit"
    )


def irrigation_alerts(gold_history: DataFrame) -> DataFrame:
    """Forecast versions that first lift a city's day above the high-demand mark, or take that back.

    Versions of a day follow each other by fetch time, then id. Versions without a total are passed
    over. A window holds the versions of one city-day only.
    """
    versions = Window.partitionBy("city", "day").orderBy("ingestion_time", "bronze_record_id")
    high = F.col("total_et0_fao_evapotranspiration") > HIGH_DEMAND_MM
    known = gold_history.where(F.col("day").isNotNull() & F.col("total_et0_fao_evapotranspiration").isNotNull())
    fetched = F.to_date(wall_clock(F.col("ingestion_time"), DISPLAY_ZONE))
    return (
        known.withColumn("_high", high)
        .withColumn("_before", F.lag("_high", 1, False).over(versions))
        .where(F.col("_high") != F.col("_before"))
        .select(
            "city",
            "day",
            "bronze_record_id",
            "ingestion_time",
            F.when(F.col("_high"), "raised").otherwise("withdrawn").alias("change"),
            F.col("total_et0_fao_evapotranspiration").alias("total_et0"),
            F.date_diff("day", fetched).alias("lead_days"),
        )
    )


# Equivalent SQL (DuckDB dialect), used by the test suite.
WATER_DEFICIT_SPELLS_SQL = f"""
WITH d AS (
    SELECT city, day, total_et0_fao_evapotranspiration - total_precipitation AS missing FROM ({DAILY_LATEST_VERSION_SQL})
),
dry AS (SELECT *, lag(day) OVER (PARTITION BY city ORDER BY day) = day - 1 AS goes_on FROM d WHERE missing > 0),
s AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY city ORDER BY day) AS stretch FROM dry)
SELECT city, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
    CAST(sum(missing) AS DECIMAL(28,6)) AS deficit
FROM s GROUP BY city, stretch
"""

IRRIGATION_ALERTS_SQL = f"""
WITH v AS (
    SELECT *, total_et0_fao_evapotranspiration > 5 AS high FROM ({GOLD_DAILY_HISTORY_SQL})
    WHERE day IS NOT NULL AND total_et0_fao_evapotranspiration IS NOT NULL
),
c AS (SELECT *, coalesce(lag(high) OVER (PARTITION BY city, day ORDER BY ingestion_time, bronze_record_id), false) AS before FROM v)
SELECT city, day, bronze_record_id, ingestion_time, CASE WHEN high THEN 'raised' ELSE 'withdrawn' END AS change,
    total_et0_fao_evapotranspiration AS total_et0,
    CAST(day - CAST(timezone('America/Sao_Paulo', ingestion_time) AS DATE) AS INTEGER) AS lead_days
FROM c WHERE high <> before
"""
