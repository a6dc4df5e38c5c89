"""The hourly (silver) and daily (gold) layers, in full-history and current form.

History keeps every fetch run, so one hour is forecast many times. *Current* keeps only
each city's newest run that produced hourly rows. All functions are pure
``DataFrame -> DataFrame`` transforms; storing them is the job of
:mod:`isohyet.plans.build`.

Plan notes. Unnesting is a ``Generate`` over each payload, with no shuffle. The daily
summary groups by (run, day); since all hours of a group come from one payload, the
partial aggregate before the shuffle already collapses each group to one row, so the
shuffle carries gold-sized data, not hourly rows. The current layer restricts *bronze*
to the winning payloads before unnesting, so only those payloads are parsed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isohyet.functions.payload import hour_list, hourly_object, strict_wall_clock
from isohyet.functions.payload_text import with_payload_lists
from isohyet.schemas import GOLD_COLUMNS, MEASURE_TYPE, MEASURES, PAYLOAD_VARIABLES, SILVER_COLUMNS

LINEAGE = ["bronze_record_id", "city", "ingestion_time", "created_at"]


def with_hourly(bronze: DataFrame) -> DataFrame:
    """Bronze lineage plus the parsed ``hourly`` struct (``id`` becomes ``bronze_record_id``)."""
    return bronze.select(
        F.col("id").alias("bronze_record_id"),
        "city",
        "ingestion_time",
        "created_at",
        hourly_object(F.col("raw_json")).alias("hourly"),
    )


def silver_hourly_history(bronze: DataFrame) -> DataFrame:
    """Typed hourly rows: one row per element of each payload's ``time`` list.

    Null and repeated hours still give rows; an absent or empty list gives none. A
    measure is NULL when its list is absent, null, too short or the element is null;
    elements beyond the end of ``time`` are ignored. Rows are never deduplicated.
    Numbers and numeric strings are read as ``decimal(18,6)`` by the JSON parser itself;
    other text fails the job.
    """
    # posexplode_outer + a filter on the position gives the same rows as posexplode,
    # but stops the optimizer from inferring a size() filter below the generator, which
    # would parse every payload a second time.
    exploded = (
        with_hourly(bronze)
        .select(*LINEAGE, "hourly", F.posexplode_outer(F.col("hourly.time")).alias("pos", "time_text"))
        .where(F.col("pos").isNotNull())
    )
    measures = [F.get(F.col("hourly").getField(m), F.col("pos")).alias(m) for m in MEASURES]
    return exploded.select(
        *LINEAGE, strict_wall_clock(F.col("time_text")).alias("record_time"), *measures
    ).select(*SILVER_COLUMNS)


def run_hours(bronze: DataFrame) -> DataFrame:
    """Each payload's hours as one list, its temperatures, and the hours that the list repeats.

    Facts about the hours of one payload need no more than this row. ``repeated`` holds each hour that
    occurs more than once; it is empty for nearly all payloads, which one pass over the list tells.
    """
    parsed = with_hourly(bronze).select(
        *LINEAGE,
        F.transform("hourly.time", strict_wall_clock).alias("hours"),
        F.col("hourly.temperature_2m").alias("temperatures"),
    )
    several = lambda hour: F.size(F.filter("hours", lambda other: other.eqNullSafe(hour))) > 1
    distinct = F.array_distinct("hours")
    repeated = F.when(F.size(distinct) < F.size("hours"), F.filter(distinct, several))
    return parsed.withColumn("repeated", F.coalesce(repeated, F.array().cast("array<timestamp_ntz>")))


def distinct_hours(bronze: DataFrame) -> DataFrame:
    """One row per non-null hour of each payload; ``first`` is true once for each distinct hour.

    Distinct hours can then be counted by adding up, which Spark does before it shuffles.
    """
    hours = run_hours(bronze).select(
        *LINEAGE, "hours", "temperatures", "repeated", F.posexplode_outer("hours").alias("_pos", "record_time")
    )
    first = ~F.array_contains("repeated", F.col("record_time")) | (
        F.array_position("hours", F.col("record_time")) == F.col("_pos") + 1
    )
    return hours.where(F.col("record_time").isNotNull()).select(
        *LINEAGE, "record_time", F.get("temperatures", F.col("_pos")).alias("temperature_2m"), F.coalesce(first, F.lit(True)).alias("first")
    )


def extra_hourly_series(bronze: DataFrame) -> DataFrame:
    """Hourly values of forecast variables beside the eight measures, whatever their names.

    Such variables are requested by some deployments only, so each body is read as a map from names
    to lists of any kind. One row per payload, variable and element of ``time``; hours and values are
    read as in :func:`silver_hourly_history`. A variable that is absent, null or no list gives none.
    """
    body = F.from_json("raw_json", PAYLOAD_VARIABLES, {"mode": "FAILFAST"})
    parsed = bronze.select(F.col("id").alias("bronze_record_id"), "city", "ingestion_time", body.alias("_b"))
    extras = F.map_filter("_b.hourly", lambda name, values: ~name.isin("time", *MEASURES))
    series = parsed.select(
        "bronze_record_id",
        "city",
        "ingestion_time",
        F.col("_b.hourly")["time"].cast("array<string>").alias("_time"),
        F.col("_b.hourly_units").alias("_units"),
        F.explode_outer(extras).alias("variable", "_values"),
    )
    is_list = F.schema_of_variant("_values").startswith("ARRAY")
    typed = series.where(F.col("variable").isNotNull()).select(
        "bronze_record_id",
        "city",
        "ingestion_time",
        "variable",
        F.col("_units")[F.col("variable")].alias("unit"),
        F.when(is_list, F.col("_values").cast(T.ArrayType(MEASURE_TYPE))).alias("_values"),
        F.posexplode_outer("_time").alias("_pos", "_hour"),
    )
    return typed.where(F.col("_pos").isNotNull() & F.col("_values").isNotNull()).select(
        "bronze_record_id",
        "city",
        "ingestion_time",
        strict_wall_clock(F.col("_hour")).alias("record_time"),
        "variable",
        "unit",
        F.get("_values", F.col("_pos")).alias("value"),
    )


def ingestion_runs(bronze: DataFrame) -> DataFrame:
    """Fetch runs that produced at least one hourly row: payloads with a non-empty hour list.

    Equivalent to the distinct runs of :func:`silver_hourly_history`, computed without
    unnesting and parsing only the hour list.
    """
    return bronze.where(F.size(hour_list(F.col("raw_json"))) > 0).select(
        "city", F.col("id").alias("bronze_record_id"), "ingestion_time"
    )


def newest_first(*tie_breaks: str) -> list[Column]:
    """Version order: newest ``ingestion_time`` first, then greatest ``bronze_record_id``."""
    return [F.col("ingestion_time").desc(), F.col("bronze_record_id").desc()] + [
        F.col(c).asc() for c in tie_breaks
    ]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    ``row_number() = 1`` lets Catalyst insert a ``WindowGroupLimit`` on both sides of
    the shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_run_per_city(runs: DataFrame) -> DataFrame:
    """Each city's newest run among runs with hourly rows (``created_at`` plays no part)."""
    return latest_per_key(runs, ["city"], newest_first()).select(
        "city", "bronze_record_id", "ingestion_time"
    )


def current_payloads(bronze: DataFrame) -> DataFrame:
    """The bronze rows of each city's newest run with hourly rows."""
    latest = latest_run_per_city(ingestion_runs(bronze)).select(
        "city", F.col("bronze_record_id").alias("id")
    )
    return bronze.join(latest, ["city", "id"], "left_semi")


def silver_hourly_current(bronze: DataFrame) -> DataFrame:
    """Hourly rows of each city's newest run, every repeat kept.

    Equal to the rows of :func:`silver_hourly_history` whose run is the city's latest;
    the restriction is applied to bronze first so only winning payloads are unnested.
    """
    return silver_hourly_history(current_payloads(bronze))


def restrict_to_runs(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of a stored layer whose ``(city, bronze_record_id)`` is a latest run."""
    return rows.join(latest.select("city", "bronze_record_id"), ["city", "bronze_record_id"], "left_semi")


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values: exact decimal sum over count, as a double."""
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def gold_daily(silver: DataFrame) -> DataFrame:
    """Daily summary per city, run and local day of ``record_time``.

    Aggregates skip NULLs and are NULL over no value (sums included). Humidity is not
    summarised; repeated hours count each time. A NULL hour forms a NULL-day group.
    """
    return (
        silver.groupBy(
            "city", "bronze_record_id", "ingestion_time", F.to_date("record_time").alias("day")
        )
        .agg(
            exact_mean(F.col("temperature_2m")).alias("avg_temp"),
            F.max("temperature_2m").alias("max_temp"),
            F.sum("precipitation").alias("total_precipitation"),
            exact_mean(F.col("dew_point_2m")).alias("avg_dew_point_2m"),
            exact_mean(F.col("shortwave_radiation")).alias("avg_shortwave_radiation"),
            exact_mean(F.col("wind_speed_10m")).alias("avg_wind_speed_10m"),
            exact_mean(F.col("vapour_pressure_deficit")).alias("avg_vapour_pressure_deficit"),
            F.sum("et0_fao_evapotranspiration").alias("total_et0_fao_evapotranspiration"),
        )
        .select(*GOLD_COLUMNS)
    )


def gold_daily_history(bronze: DataFrame) -> DataFrame:
    """Daily summaries of every run."""
    return gold_daily(silver_hourly_history(bronze))


def gold_daily_current(bronze: DataFrame) -> DataFrame:
    """Daily summaries of each city's newest run."""
    return gold_daily(silver_hourly_current(bronze))


def payload_series(bronze: DataFrame) -> DataFrame:
    """Hour list and eight measure lists of each payload, elements as written in the body."""
    payloads = bronze.select(F.col("id").alias("bronze_record_id"), "city", "ingestion_time", "created_at", "raw_json")
    return with_payload_lists(payloads, "raw_json")


# Equivalent SQL (DuckDB dialect) over the stored tables, used by the test suite to check
# the DataFrame jobs independently: it unnests with an index series instead of posexplode.
_MEASURE_SQL = ",\n    ".join(
    f"CAST(json_extract_string(h -> '{m}', '$[' || i || ']') AS DECIMAL(18,6)) AS {m}" for m in MEASURES
)

SILVER_HOURLY_HISTORY_SQL = f"""
SELECT id AS bronze_record_id, city, ingestion_time, created_at,
    CAST(json_extract_string(h -> 'time', '$[' || i || ']') AS TIMESTAMP) AS record_time,
    {_MEASURE_SQL}
FROM (SELECT *, CAST(raw_json AS JSON) -> 'hourly' AS h FROM bronze_forecasts) p,
     generate_series(0, CAST(COALESCE(json_array_length(h -> 'time'), 0) AS BIGINT) - 1) s(i)
"""

EXTRA_HOURLY_SERIES_SQL = f"""
SELECT id AS bronze_record_id, city, ingestion_time,
    CAST(json_extract_string(h -> 'time', '$[' || i || ']') AS TIMESTAMP) AS record_time,
    variable, json_extract_string(b, '$.hourly_units."' || variable || '"') AS unit,
    CAST(json_extract_string(h, '$."' || variable || '"[' || i || ']') AS DECIMAL(18,6)) AS value
FROM (SELECT id, city, ingestion_time, b, b -> 'hourly' AS h, unnest(json_keys(b -> 'hourly')) AS variable
      FROM (SELECT *, CAST(raw_json AS JSON) AS b FROM bronze_forecasts)) p,
     generate_series(0, CAST(COALESCE(json_array_length(h -> 'time'), 0) AS BIGINT) - 1) s(i)
WHERE variable NOT IN ('time', {", ".join(f"'{m}'" for m in MEASURES)})
    AND json_type(h, '$."' || variable || '"') = 'ARRAY'
"""

INGESTION_RUNS_SQL = f"""
SELECT DISTINCT city, bronze_record_id, ingestion_time FROM ({SILVER_HOURLY_HISTORY_SQL})
"""

LATEST_RUN_PER_CITY_SQL = f"""
SELECT city, bronze_record_id, ingestion_time FROM ({INGESTION_RUNS_SQL})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1
"""

SILVER_HOURLY_CURRENT_SQL = f"""
SELECT s.* FROM ({SILVER_HOURLY_HISTORY_SQL}) s
WHERE (s.city, s.bronze_record_id) IN (SELECT (city, bronze_record_id) FROM ({LATEST_RUN_PER_CITY_SQL}))
"""


def gold_sql(silver_sql: str) -> str:
    """Daily summary SQL over the rows of ``silver_sql``."""
    def mean(c: str) -> str:
        return f"CAST(SUM({c}) AS DOUBLE) / NULLIF(COUNT({c}), 0)"

    return f"""
SELECT city, bronze_record_id, ingestion_time, CAST(record_time AS DATE) AS day,
    {mean('temperature_2m')} AS avg_temp,
    MAX(temperature_2m) AS max_temp,
    CAST(SUM(precipitation) AS DECIMAL(28,6)) AS total_precipitation,
    {mean('dew_point_2m')} AS avg_dew_point_2m,
    {mean('shortwave_radiation')} AS avg_shortwave_radiation,
    {mean('wind_speed_10m')} AS avg_wind_speed_10m,
    {mean('vapour_pressure_deficit')} AS avg_vapour_pressure_deficit,
    CAST(SUM(et0_fao_evapotranspiration) AS DECIMAL(28,6)) AS total_et0_fao_evapotranspiration
FROM ({silver_sql})
GROUP BY city, bronze_record_id, ingestion_time, CAST(record_time AS DATE)
"""


GOLD_DAILY_HISTORY_SQL = gold_sql(SILVER_HOURLY_HISTORY_SQL)
GOLD_DAILY_CURRENT_SQL = gold_sql(SILVER_HOURLY_CURRENT_SQL)
