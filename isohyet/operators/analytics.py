"""Summaries over the layers: coverage, freshness, rollups and approximate statistics.

Every per-city aggregate here is an ordinary ``groupBy`` with partial (map-side)
aggregation, so a city holding a large share of the rows costs one pre-aggregated row
per map task, never a single oversized task. Window functions only run over
pre-aggregated tables (one row per city-day or per run) whose size per key is bounded by
the calendar, not by the number of payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.frames import with_positions, with_scalars
from isohyet.functions.time import format_day_minute, hours_between, utc_wall_clock, wall_clock
from isohyet.operators.layers import (
    GOLD_DAILY_CURRENT_SQL,
    INGESTION_RUNS_SQL,
    SILVER_HOURLY_HISTORY_SQL,
    distinct_hours,
    exact_mean,
    run_hours,
)
from isohyet.operators.versions import DAILY_LATEST_VERSION_SQL, HOURLY_LATEST_VERSION_SQL
from isohyet.schemas import DISPLAY_ZONE, SUM_TYPE

HOUR_MICROS = 3_600_000_000


def day_completeness(bronze: DataFrame) -> DataFrame:
    """Per run and local day: hours listed, distinct hours, temperatures present, 24-hour completeness."""
    return (
        distinct_hours(bronze)
        .groupBy("bronze_record_id", "city", F.to_date("record_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if("first").alias("distinct_hours"),
            F.count("temperature_2m").alias("temperatures"),
        )
        .withColumn("complete", F.col("distinct_hours") == 24)
    )


def hourly_gaps(bronze: DataFrame) -> DataFrame:
    """Missing stretches inside each run's hour list: consecutive distinct hours more than 1 h apart.

    A list is compared within its own row, so nothing is shuffled.
    """
    known = F.array_sort(F.array_distinct(F.filter("hours", lambda hour: hour.isNotNull())))
    ordered = run_hours(bronze).select("bronze_record_id", "city", known.alias("known"))
    later = F.slice("known", F.lit(2), F.greatest(F.size("known") - 1, F.lit(0)))
    micros = lambda start, end: F.timestamp_diff("MICROSECOND", start, end)
    gaps = F.filter(
        F.zip_with("known", later, lambda start, end: F.struct(start.alias("start"), end.alias("end"))),
        lambda gap: micros(gap["start"], gap["end"]) > HOUR_MICROS,
    )
    found = ordered.select("bronze_record_id", "city", F.explode_outer(gaps).alias("gap")).where(F.col("gap").isNotNull())
    return found.select(
        "bronze_record_id",
        "city",
        F.col("gap.start").alias("gap_start"),
        F.col("gap.end").alias("gap_end"),
        # whole hours strictly between the two readings
        F.floor((micros(F.col("gap.start"), F.col("gap.end")) - 1) / HOUR_MICROS).cast("long").alias("missing_hours"),
    )


def monthly_city_summary(daily_latest: DataFrame) -> DataFrame:
    """Per city and calendar month: day count, mean and max temperature, rain and ET0 totals."""
    return daily_latest.groupBy("city", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temp").alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.sum("total_precipitation").cast(SUM_TYPE).alias("total_precipitation"),
        F.sum("total_et0_fao_evapotranspiration").cast(SUM_TYPE).alias("total_et0_fao_evapotranspiration"),
    )


def et0_rolling_week(daily_latest: DataFrame) -> DataFrame:
    """Per city and day: seven-calendar-day rain and ET0 totals and the water balance."""
    week = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    rolled = daily_latest.select(
        "city",
        "day",
        F.sum("total_precipitation").over(week).cast("decimal(38,6)").alias("rain_7d"),
        F.sum("total_et0_fao_evapotranspiration").over(week).cast("decimal(38,6)").alias("et0_7d"),
    )
    return rolled.withColumn("balance_7d", (F.col("rain_7d") - F.col("et0_7d")).cast("decimal(38,6)"))


def high_et0_days(daily_latest: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Flag city-days whose newest daily ET0 is above ``threshold`` mm (NULL stays NULL)."""
    et0 = F.col("total_et0_fao_evapotranspiration")
    return daily_latest.select("city", "day", et0, (et0 > F.lit(threshold)).alias("high_demand"))


def hourly_kpis(hourly_latest: DataFrame) -> DataFrame:
    """Per city and local day of the newest hourly figures: temperature range, rain, mean humidity."""
    return hourly_latest.groupBy("city", F.to_date("record_time").alias("day")).agg(
        F.min("temperature_2m").alias("min_temp"),
        F.max("temperature_2m").alias("max_temp"),
        F.coalesce(F.sum("precipitation"), F.lit(0)).cast(SUM_TYPE).alias("total_precipitation"),
        exact_mean(F.col("relative_humidity_2m")).alias("avg_humidity"),
    )


def gold_listing(gold_current: DataFrame) -> DataFrame:
    """Current daily summaries numbered newest run first, then newest day (NULL day first), then city."""
    listed = with_positions(
        gold_current.select(
            "city",
            "ingestion_time",
            "day",
            "avg_temp",
            "max_temp",
            "total_precipitation",
            "total_et0_fao_evapotranspiration",
        ),
        ["ingestion_time", "day"],
        [F.col("ingestion_time").desc(), F.col("day").desc_nulls_first()],
        [F.col("city").asc()],
    )
    return listed.select(
        "position",
        "city",
        "ingestion_time",
        "day",
        "avg_temp",
        "max_temp",
        "total_precipitation",
        "total_et0_fao_evapotranspiration",
    )


def last_ingestion(gold_current: DataFrame, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Newest fetch time of the current daily summaries, and its display text in ``zone``."""
    newest = gold_current.agg(F.max("ingestion_time").alias("last_ingestion_time"))
    text = format_day_minute(wall_clock(F.col("last_ingestion_time"), zone))
    return newest.select(
        "last_ingestion_time", F.coalesce(text, F.lit("—")).alias("last_ingestion")
    )


def bronze_rows_per_city(bronze: DataFrame) -> DataFrame:
    """Raw payloads per city, repeated loads and empty payloads included."""
    return bronze.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))


def ingestions_per_city(runs: DataFrame) -> DataFrame:
    """Runs with hourly rows per city; ``runs`` has one row per run."""
    return runs.groupBy("city").agg(F.count("bronze_record_id").alias("ingestions"))


def approx_ingestions_per_city(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of runs per city; sketches merge map-side, so hot cities stay cheap."""
    return runs.groupBy("city").agg(
        F.approx_count_distinct("bronze_record_id", rsd).cast("double").alias("ingestions_estimate")
    )


def hourly_temperature_quantiles(hourly_latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact count and approximate 10th/50th/90th percentiles of newest hourly temperatures.

    ``percentile_approx`` keeps a mergeable sketch per city with rank error about
    ``1/accuracy`` of the count.
    """
    temps = hourly_latest.where(F.col("temperature_2m").isNotNull())
    q = F.percentile_approx(F.col("temperature_2m").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        temps.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q"))
        .select(
            "city",
            "n_hours",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def city_freshness(bronze: DataFrame) -> DataFrame:
    """Per city: newest fetch and commit times, and hours behind the newest fetch of any city."""
    per_city = bronze.groupBy("city").agg(
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.max("created_at").alias("last_created_at"),
    )
    newest = bronze.agg(F.max("ingestion_time").alias("_newest"))
    return with_scalars(per_city, newest).select(
        "city",
        "last_ingestion_time",
        "last_created_at",
        hours_between(F.col("last_ingestion_time"), F.col("_newest")).alias("hours_behind"),
    )


def runs_per_day(bronze: DataFrame) -> DataFrame:
    """Per UTC date of the fetch run: runs, payloads, cities and late-committed rows."""
    return bronze.groupBy(F.to_date(utc_wall_clock(F.col("ingestion_time"))).alias("run_date")).agg(
        F.countDistinct("ingestion_time").alias("runs"),
        F.count(F.lit(1)).alias("payloads"),
        F.countDistinct("city").alias("cities"),
        F.count(F.when(F.col("created_at") > F.col("ingestion_time"), 1)).alias("late_rows"),
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Payloads committed after their run, and whether a newer run of the city was already in place.

    A late row is superseded when some row of the same city has a later run time and
    was committed no later than it, i.e. when the earliest commit among the city's
    strictly newer runs is no later than its own commit. That suffix minimum is built in
    two levels so no task holds all runs of a city (a city fetched all day long has about
    as many runs as payloads): a window within each (city, UTC day) of runs, and a window
    over per-day minima per city, whose size is bounded by the calendar.
    """
    rows = bronze.select("id", "city", "ingestion_time", "created_at")
    runs = (
        rows.groupBy("city", "ingestion_time")
        .agg(F.min("created_at").alias("_first_commit"))
        .withColumn("_day", F.to_date(utc_wall_clock(F.col("ingestion_time"))))
    )
    later_same_day = (
        Window.partitionBy("city", "_day")
        .orderBy(F.unix_micros("ingestion_time"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    within_day = runs.select(
        "city", "ingestion_time", "_day", F.min("_first_commit").over(later_same_day).alias("_later_same_day")
    )
    later_days = Window.partitionBy("city").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = (
        runs.groupBy("city", "_day")
        .agg(F.min("_first_commit").alias("_day_first_commit"))
        .select("city", "_day", F.min("_day_first_commit").over(later_days).alias("_later_days"))
    )
    newer_commit = within_day.join(days, ["city", "_day"]).select(
        "city", "ingestion_time", F.least("_later_same_day", "_later_days").alias("_newer_commit")
    )
    late = rows.where(F.col("created_at") > F.col("ingestion_time"))
    return late.join(newer_commit, ["city", "ingestion_time"], "left").select(
        "id",
        "city",
        "ingestion_time",
        "created_at",
        hours_between(F.col("ingestion_time"), F.col("created_at")).alias("delay_hours"),
        F.coalesce(F.col("_newer_commit") <= F.col("created_at"), F.lit(False)).alias("superseded"),
    )


def repeated_payloads(bronze: DataFrame) -> DataFrame:
    """Payloads committed more than once: same city, run time and body text under several ids.

    The body is compared through its SHA-256 digest and length, so the shuffle carries
    a fixed-size key instead of the whole body.
    """
    keyed = bronze.select(
        "id",
        "city",
        "ingestion_time",
        F.sha2(F.col("raw_json"), 256).alias("_digest"),
        F.length("raw_json").alias("_length"),
    )
    return (
        keyed.groupBy("city", "ingestion_time", "_digest", "_length")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_id", "city", "ingestion_time", "copies")
    )


# Equivalent SQL (DuckDB dialect), used by the test suite.
DAY_COMPLETENESS_SQL = f"""
SELECT bronze_record_id, city, CAST(record_time AS DATE) AS day, COUNT(*) AS hours,
    COUNT(DISTINCT record_time) AS distinct_hours, COUNT(temperature_2m) AS temperatures,
    COUNT(DISTINCT record_time) = 24 AS complete
FROM ({SILVER_HOURLY_HISTORY_SQL}) WHERE record_time IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT bronze_record_id, city, record_time FROM ({SILVER_HOURLY_HISTORY_SQL})
           WHERE record_time IS NOT NULL),
n AS (SELECT bronze_record_id, city, record_time AS gap_start,
             lead(record_time) OVER (PARTITION BY bronze_record_id ORDER BY record_time) AS gap_end FROM h)
SELECT bronze_record_id, city, gap_start, gap_end,
    CAST(floor((epoch_us(gap_end) - epoch_us(gap_start) - 1) / 3600000000) AS BIGINT) AS missing_hours
FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

MONTHLY_CITY_SUMMARY_SQL = f"""
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS days, AVG(avg_temp) AS avg_temp,
    MAX(max_temp) AS max_temp, CAST(SUM(total_precipitation) AS DECIMAL(28,6)) AS total_precipitation,
    CAST(SUM(total_et0_fao_evapotranspiration) AS DECIMAL(28,6)) AS total_et0_fao_evapotranspiration
FROM ({DAILY_LATEST_VERSION_SQL}) GROUP BY 1, 2
"""

ET0_ROLLING_WEEK_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_LATEST_VERSION_SQL})),
r AS (
    SELECT a.city, a.day,
        CAST(SUM(b.total_precipitation) AS DECIMAL(38,6)) AS rain_7d,
        CAST(SUM(b.total_et0_fao_evapotranspiration) AS DECIMAL(38,6)) AS et0_7d
    FROM d a JOIN d b ON a.city = b.city AND b.day BETWEEN a.day - 6 AND a.day
    GROUP BY a.city, a.day
)
SELECT city, day, rain_7d, et0_7d, CAST(rain_7d - et0_7d AS DECIMAL(38,6)) AS balance_7d FROM r
"""

HIGH_ET0_DAYS_SQL = f"""
SELECT city, day, total_et0_fao_evapotranspiration, total_et0_fao_evapotranspiration > 5 AS high_demand
FROM ({DAILY_LATEST_VERSION_SQL})
"""

HOURLY_KPIS_SQL = f"""
SELECT city, CAST(record_time AS DATE) AS day, MIN(temperature_2m) AS min_temp, MAX(temperature_2m) AS max_temp,
    CAST(COALESCE(SUM(precipitation), 0) AS DECIMAL(28,6)) AS total_precipitation,
    CAST(SUM(relative_humidity_2m) AS DOUBLE) / NULLIF(COUNT(relative_humidity_2m), 0) AS avg_humidity
FROM ({HOURLY_LATEST_VERSION_SQL}) GROUP BY 1, 2
"""

GOLD_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY ingestion_time DESC, day DESC NULLS FIRST, city ASC) AS position,
    city, ingestion_time, day, avg_temp, max_temp, total_precipitation, total_et0_fao_evapotranspiration
FROM ({GOLD_DAILY_CURRENT_SQL})
"""

LAST_INGESTION_SQL = f"""
SELECT MAX(ingestion_time) AS last_ingestion_time,
    COALESCE(strftime(timezone('America/Sao_Paulo', MAX(ingestion_time)), '%d/%m/%Y %H:%M'), '—') AS last_ingestion
FROM ({GOLD_DAILY_CURRENT_SQL})
"""

BRONZE_ROWS_PER_CITY_SQL = "SELECT city, COUNT(*) AS rows FROM bronze_forecasts GROUP BY city"

INGESTIONS_PER_CITY_SQL = f"""
SELECT city, COUNT(DISTINCT bronze_record_id) AS ingestions FROM ({INGESTION_RUNS_SQL}) GROUP BY city
"""

CITY_FRESHNESS_SQL = """
SELECT city, MAX(ingestion_time) AS last_ingestion_time, MAX(created_at) AS last_created_at,
    ((SELECT epoch_us(MAX(ingestion_time)) FROM bronze_forecasts) - epoch_us(MAX(ingestion_time))) / 3600000000.0
        AS hours_behind
FROM bronze_forecasts GROUP BY city
"""

RUNS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', ingestion_time) AS DATE) AS run_date, COUNT(DISTINCT ingestion_time) AS runs,
    COUNT(*) AS payloads, COUNT(DISTINCT city) AS cities,
    COUNT(CASE WHEN created_at > ingestion_time THEN 1 END) AS late_rows
FROM bronze_forecasts GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT a.id, a.city, a.ingestion_time, a.created_at,
    (epoch_us(a.created_at) - epoch_us(a.ingestion_time)) / 3600000000.0 AS delay_hours,
    EXISTS (SELECT 1 FROM bronze_forecasts b WHERE b.city = a.city AND b.ingestion_time > a.ingestion_time
            AND b.created_at <= a.created_at) AS superseded
FROM bronze_forecasts a WHERE a.created_at > a.ingestion_time
"""

REPEATED_PAYLOADS_SQL = """
SELECT MIN(id) AS first_id, city, ingestion_time, COUNT(*) AS copies
FROM bronze_forecasts GROUP BY city, ingestion_time, raw_json HAVING COUNT(*) > 1
"""
