"""Saved dashboard selections, answered for every request at once.

A selection names cities, an inclusive day range, a ranking metric and one city-day for
the hourly view. Instead of querying once per request, all requests are expanded to the
(city, day) pairs they ask for and joined to the latest-version views on that key, so
the work is one set of distributed joins and aggregations whatever the number of
requests. The key (city, day) is unique on the daily side, so a hot city never turns
into a many-to-many join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.text import fixed, fixed_or_missing, signed_delta, with_suffix_or_missing, with_unit
from isohyet.operators.labels import with_city_label
from isohyet.operators.layers import GOLD_DAILY_HISTORY_SQL, gold_daily_history, latest_per_key, newest_first
from isohyet.operators.versions import DAILY_LATEST_VERSION_SQL, HOURLY_LATEST_VERSION_SQL
from isohyet.schemas import LATEST_DAILY_METRICS, LATEST_HOURLY_MEASURES

SUMMARY_METRICS = [
    "avg_temp",
    "max_temp",
    "total_precipitation",
    "total_et0_fao_evapotranspiration",
    "avg_wind_speed_10m",
]


def default_period(today: dt.date, days: int = 7) -> tuple[dt.date, dt.date]:
    """The default selection window: the ``days`` calendar days ending ``today``."""
    return today - dt.timedelta(days=days - 1), today


def period_filter(daily: DataFrame, start: dt.date, end: dt.date, cities: list[str]) -> DataFrame:
    """Rows of a daily frame with ``day`` in [start, end] and ``city`` in ``cities``.

    Both predicates are plain column filters, so they reach the Parquet scan of a stored
    layer and pass below the version window (they only touch its partition keys).
    """
    return daily.where(F.col("day").between(F.lit(start), F.lit(end)) & F.col("city").isin(list(cities)))


def day_filter(hourly: DataFrame, day: dt.date, cities: list[str]) -> DataFrame:
    """Rows of an hourly frame on local calendar ``day`` for ``cities``."""
    return hourly.where((F.to_date("record_time") == F.lit(day)) & F.col("city").isin(list(cities)))


def selected_cities(requests: DataFrame) -> DataFrame:
    """(request_id, city) for each distinct entry of a request's city list."""
    return requests.select(
        "request_id", F.explode(F.array_distinct("cities")).alias("city")
    ).where(F.col("city").isNotNull())


def selected_days(requests: DataFrame) -> DataFrame:
    """(request_id, city, day) for every selected city and every day of the range."""
    ranged = requests.select(
        "request_id",
        F.explode(F.array_distinct("cities")).alias("city"),
        F.sequence("start_day", "end_day").alias("days"),
    ).where(F.col("city").isNotNull() & (F.col("start_day") <= F.col("end_day")))
    return ranged.select("request_id", "city", F.explode("days").alias("day"))


def payloads_of_cities(bronze: DataFrame, cities: DataFrame) -> DataFrame:
    """The raw payloads of ``cities`` (column ``city``), so that no other payload is parsed."""
    return bronze.join(cities.distinct(), "city", "left_semi")


def request_daily_views(gold_history: DataFrame, labels: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest daily summary of each selected city and day, per request.

    Gold history is first cut to the requested (city, day) pairs, then resolved to the
    newest version, so the version shuffle only carries what some request needs.
    """
    wanted = selected_days(requests)
    needed = wanted.select("city", "day").distinct()
    candidates = gold_history.join(needed, ["city", "day"], "left_semi")
    latest = latest_per_key(candidates, ["city", "day"], newest_first())
    return with_city_label(latest.join(wanted, ["city", "day"]), labels).select(
        "request_id", "city", "day", *LATEST_DAILY_METRICS, "city_label"
    )


def request_hourly_views(silver_history: DataFrame, labels: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest hourly forecast of each request's hourly city on its hourly day."""
    wanted = requests.where(F.col("hourly_city").isNotNull()).select(
        "request_id", F.col("hourly_city").alias("city"), F.col("hourly_day").alias("day")
    )
    needed = wanted.select("city", "day").distinct()
    candidates = silver_history.where(F.col("record_time").isNotNull()).withColumn(
        "day", F.to_date("record_time")
    ).join(needed, ["city", "day"], "left_semi")
    latest = latest_per_key(candidates, ["city", "record_time"], newest_first())
    return with_city_label(latest.join(wanted, ["city", "day"]), labels).select(
        "request_id", "record_time", "city", *LATEST_HOURLY_MEASURES, "city_label"
    )


def city_period_summary(daily_views: DataFrame) -> DataFrame:
    """Per request and city: period means, maximum and totals of the newest daily figures.

    Totals of nothing are 0, means and extremes of nothing are NULL.
    """
    return daily_views.groupBy("request_id", "city", "city_label").agg(
        F.avg("avg_temp").alias("avg_temp"),
        F.max("max_temp").cast("double").alias("max_temp"),
        F.coalesce(F.sum("total_precipitation"), F.lit(0)).cast("double").alias("total_precipitation"),
        F.coalesce(F.sum("total_et0_fao_evapotranspiration"), F.lit(0))
        .cast("double")
        .alias("total_et0_fao_evapotranspiration"),
        F.avg("avg_wind_speed_10m").alias("avg_wind_speed_10m"),
    ).select("request_id", "city", "city_label", *SUMMARY_METRICS)


def overview_kpis(daily_views: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request with rows: last-day temperature and ET0 means, period rain and wind.

    Days are summed up first, so no task holds all rows of a request.
    """
    averaged = {"temp": "avg_temp", "et0": "total_et0_fao_evapotranspiration", "wind": "avg_wind_speed_10m"}
    days = daily_views.groupBy("request_id", "day").agg(
        F.sum("total_precipitation").alias("rain"),
        *[F.sum(F.col(c).cast("double")).alias(f"{k}_sum") for k, c in averaged.items()],
        *[F.count(c).alias(f"{k}_count") for k, c in averaged.items()],
    )
    kpis = days.groupBy("request_id").agg(
        F.max("day").alias("last_day"),
        F.max_by(F.try_divide("temp_sum", "temp_count"), "day").alias("avg_temp_last_day"),
        F.coalesce(F.sum("rain"), F.lit(0)).cast("double").alias("total_precipitation"),
        F.max_by(F.try_divide("et0_sum", "et0_count"), "day").alias("avg_et0_last_day"),
        F.try_divide(F.sum("wind_sum"), F.sum("wind_count")).alias("avg_wind_speed_10m"),
    )
    chosen = requests.select(
        "request_id", F.size(F.array_distinct("cities")).cast("int").alias("cities_selected")
    )
    return kpis.join(chosen, "request_id").select(
        "request_id",
        "last_day",
        "avg_temp_last_day",
        "total_precipitation",
        "avg_et0_last_day",
        "avg_wind_speed_10m",
        "cities_selected",
    )


def latest_day_slice(daily_views: DataFrame) -> DataFrame:
    """Daily rows on each request's last available day.

    Earlier days are dropped before the shuffle, since only the first rank is kept.
    """
    newest = F.rank().over(Window.partitionBy("request_id").orderBy(F.col("day").desc()))
    return (
        daily_views.withColumn("_rank", newest)
        .where(F.col("_rank") == 1)
        .select("request_id", "city", "day", *LATEST_DAILY_METRICS, "city_label")
    )


def city_report(summary: DataFrame) -> DataFrame:
    """City summary as displayed: label and five metrics at one decimal, '—' when missing."""
    return summary.select(
        "request_id", "city_label", *[fixed_or_missing(F.col(m), 1).alias(m) for m in SUMMARY_METRICS]
    )


def hourly_report(hourly_views: DataFrame) -> DataFrame:
    """Hourly table as displayed: temperature at 1 decimal, humidity at 0, rain and ET0 at 2."""
    return hourly_views.select(
        "request_id",
        "record_time",
        fixed(F.col("temperature_2m"), 1).alias("temperature"),
        fixed(F.col("relative_humidity_2m"), 0).alias("humidity"),
        fixed(F.col("precipitation"), 2).alias("precipitation"),
        fixed(F.col("et0_fao_evapotranspiration"), 2).alias("et0"),
    )


def city_cards(daily_views: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and selected city: last day's figures, change from the previous row, period rain.

    The change is against the previous available row, across any gap. A selected city
    without rows keeps a row of NULLs.
    """
    per_city = Window.partitionBy("request_id", "city")
    newest = per_city.orderBy(F.col("day").desc())
    cards = (
        daily_views.withColumn("_rank", F.row_number().over(newest))
        .withColumn("_previous", F.lead("avg_temp").over(newest))
        .withColumn("_rain", F.sum("total_precipitation").over(per_city))
        .where("_rank = 1")
        .select(
            "request_id",
            "city",
            F.col("day").alias("latest_day"),
            "avg_temp",
            (F.col("avg_temp") - F.col("_previous")).alias("avg_temp_change"),
            F.col("max_temp").cast("double").alias("latest_max_temp"),
            F.coalesce(F.col("_rain"), F.lit(0)).cast("double").alias("total_precipitation"),
            F.col("total_et0_fao_evapotranspiration").cast("double").alias("latest_et0"),
        )
    )
    return selected_cities(requests).join(cards, ["request_id", "city"], "left")


def city_card_text(cards: DataFrame) -> DataFrame:
    """City cards as displayed: temperatures in °C, rain and ET0 in mm, the change signed."""
    return cards.select(
        "request_id",
        "city",
        with_suffix_or_missing(F.col("avg_temp"), " °C").alias("avg_temp"),
        signed_delta(F.col("avg_temp_change"), " °C").alias("avg_temp_change"),
        with_suffix_or_missing(F.col("latest_max_temp"), " °C").alias("latest_max_temp"),
        with_suffix_or_missing(F.col("total_precipitation"), " mm").alias("total_precipitation"),
        with_suffix_or_missing(F.col("latest_et0"), " mm").alias("latest_et0"),
    )


def dashboard_headlines(overview: DataFrame, hourly_views: DataFrame) -> DataFrame:
    """Headline figures of the overview and the hourly page, as displayed.

    The hourly texts are NULL for a selection without hourly rows.
    """
    shown = lambda c, unit: with_suffix_or_missing(F.col(c), f" {unit}")
    hours = hourly_views.groupBy("request_id").agg(
        F.min("temperature_2m").alias("low"),
        F.max("temperature_2m").alias("high"),
        F.coalesce(F.sum("precipitation"), F.lit(0)).alias("rain"),
        F.avg("relative_humidity_2m").alias("humidity"),
    )
    hours = hours.select(
        "request_id",
        shown("low", "°C").alias("hourly_min_temp"),
        shown("high", "°C").alias("hourly_max_temp"),
        shown("rain", "mm").alias("hourly_precipitation"),
        shown("humidity", "%").alias("hourly_humidity"),
    )
    return overview.select(
        "request_id",
        F.date_format("last_day", "dd/MM/yyyy").alias("last_day"),
        shown("avg_temp_last_day", "°C").alias("temperature"),
        shown("total_precipitation", "mm").alias("precipitation"),
        shown("avg_et0_last_day", "mm/dia").alias("et0"),
        shown("avg_wind_speed_10m", "km/h").alias("wind"),
    ).join(hours, "request_id", "left")


def dashboard_as_shown(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, city and day: the figures available when it was made, beside the newest ones.

    Both are the greatest version of a city-day, once among all payloads and once among those
    committed by the time of the request. Greatest values merge, so a city-day that many requests
    ask for is summed up before the shuffle.
    """
    figures = {
        "record_id": "bronze_record_id",
        "avg_temp": "avg_temp",
        "max_temp": "max_temp",
        "precipitation": "total_precipitation",
        "et0": "total_et0_fao_evapotranspiration",
    }
    gold = gold_daily_history(payloads_of_cities(bronze, selected_cities(requests).select("city")))
    wanted = selected_days(requests).join(requests.select("request_id", "requested_at"), "request_id")
    committed = bronze.select(F.col("id").alias("bronze_record_id"), "created_at")
    versions = gold.join(wanted.select("city", "day").distinct(), ["city", "day"], "left_semi").join(committed, "bronze_record_id")
    version = F.struct("ingestion_time", *figures.values())
    both = (
        versions.join(wanted, ["city", "day"])
        .groupBy("request_id", "city", "day")
        .agg(
            F.max(version).alias("newest"),
            F.max(F.when(F.col("created_at") <= F.col("requested_at"), version)).alias("shown"),
        )
    )
    same = [F.col("shown")[c].eqNullSafe(F.col("newest")[c]) for n, c in figures.items() if n != "record_id"]
    changed = F.col("shown").isNull() | ~reduce(Column.__and__, same)
    pairs = [F.col(age)[c].alias(f"{age}_{name}") for name, c in figures.items() for age in ("shown", "newest")]
    return both.select("request_id", "city", "day", changed.alias("changed"), *pairs)


def city_ranking(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, cities ranked by its chosen metric: descending, NULLs last, ties by city."""
    metric = F.col("metric")
    value = F.lit(None).cast("double")
    for name in SUMMARY_METRICS:
        value = F.when(metric == name, F.col(name)).otherwise(value)
    ranked = summary.join(requests.select("request_id", "metric"), "request_id").withColumn(
        "value", value
    )
    order = Window.partitionBy("request_id").orderBy(F.col("value").desc_nulls_last(), F.col("city"))
    return ranked.select(
        "request_id",
        F.row_number().over(order).alias("position"),
        "city",
        "city_label",
        "metric",
        "value",
        with_unit(F.col("value"), metric).alias("value_label"),
    )


def daily_series(daily_views: DataFrame) -> DataFrame:
    """Long format: four rows per selected city-day (mean and max temperature, rain, ET0)."""
    metrics = ["avg_temp", "max_temp", "total_precipitation", "total_et0_fao_evapotranspiration"]
    wide = daily_views.select(
        "request_id", "city", "city_label", "day", *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    return wide.unpivot(["request_id", "city", "city_label", "day"], metrics, "metric", "value")


def chosen_metric_series(daily_views: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, city and day: the value of the request's chosen ranking metric, as double."""
    metric = F.col("metric")
    value = F.lit(None).cast("double")
    for name in SUMMARY_METRICS:
        value = F.when(metric == name, F.col(name).cast("double")).otherwise(value)
    return daily_views.join(requests.select("request_id", "metric"), "request_id").select(
        "request_id", "city", "city_label", "day", "metric", value.alias("value")
    )


def hourly_series(hourly_views: DataFrame) -> DataFrame:
    """Long format: four rows per selected hour (temperature, humidity, rain, ET0)."""
    metrics = ["temperature_2m", "relative_humidity_2m", "precipitation", "et0_fao_evapotranspiration"]
    wide = hourly_views.select(
        "request_id", "city", "city_label", "record_time", *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    return wide.unpivot(["request_id", "city", "city_label", "record_time"], metrics, "metric", "value")



# Equivalent SQL (DuckDB dialect), used by the test suite.
_DAILY_COLUMNS = ", ".join(f"d.{c}" for c in LATEST_DAILY_METRICS)
_HOURLY_COLUMNS = ", ".join(f"h.{c}" for c in LATEST_HOURLY_MEASURES)

REQUEST_DAILY_VIEWS_SQL = f"""
SELECT s.request_id, d.city, d.day, {_DAILY_COLUMNS}, d.city_label
FROM (SELECT DISTINCT request_id, unnest(cities) AS city, start_day, end_day FROM dashboard_requests) s
JOIN ({DAILY_LATEST_VERSION_SQL}) d ON d.city = s.city AND d.day BETWEEN s.start_day AND s.end_day
"""

REQUEST_HOURLY_VIEWS_SQL = f"""
SELECT r.request_id, h.record_time, h.city, {_HOURLY_COLUMNS}, h.city_label
FROM dashboard_requests r
JOIN ({HOURLY_LATEST_VERSION_SQL}) h ON h.city = r.hourly_city AND CAST(h.record_time AS DATE) = r.hourly_day
"""

CITY_PERIOD_SUMMARY_SQL = f"""
SELECT request_id, city, city_label, AVG(avg_temp) AS avg_temp, CAST(MAX(max_temp) AS DOUBLE) AS max_temp,
    CAST(COALESCE(SUM(total_precipitation), 0) AS DOUBLE) AS total_precipitation,
    CAST(COALESCE(SUM(total_et0_fao_evapotranspiration), 0) AS DOUBLE) AS total_et0_fao_evapotranspiration,
    AVG(avg_wind_speed_10m) AS avg_wind_speed_10m
FROM ({REQUEST_DAILY_VIEWS_SQL}) GROUP BY 1, 2, 3
"""

OVERVIEW_KPIS_SQL = f"""
WITH v AS ({REQUEST_DAILY_VIEWS_SQL}),
l AS (SELECT request_id, MAX(day) AS last_day FROM v GROUP BY 1)
SELECT v.request_id, l.last_day,
    AVG(CASE WHEN v.day = l.last_day THEN v.avg_temp END) AS avg_temp_last_day,
    CAST(COALESCE(SUM(v.total_precipitation), 0) AS DOUBLE) AS total_precipitation,
    AVG(CASE WHEN v.day = l.last_day THEN CAST(v.total_et0_fao_evapotranspiration AS DOUBLE) END) AS avg_et0_last_day,
    AVG(v.avg_wind_speed_10m) AS avg_wind_speed_10m,
    CAST(len(list_distinct(r.cities)) AS INTEGER) AS cities_selected
FROM v JOIN l ON l.request_id = v.request_id JOIN dashboard_requests r ON r.request_id = v.request_id
GROUP BY v.request_id, l.last_day, r.cities
"""

LATEST_DAY_SLICE_SQL = f"""
SELECT * EXCLUDE (last_day) FROM (
    SELECT *, MAX(day) OVER (PARTITION BY request_id) AS last_day FROM ({REQUEST_DAILY_VIEWS_SQL})
) WHERE day = last_day
"""

CITY_CARDS_SQL = f"""
WITH o AS (
    SELECT *, row_number() OVER w AS rn, lead(avg_temp) OVER w AS previous_temp,
        SUM(total_precipitation) OVER (PARTITION BY request_id, city) AS rain
    FROM ({REQUEST_DAILY_VIEWS_SQL})
    WINDOW w AS (PARTITION BY request_id, city ORDER BY day DESC)
),
c AS (
    SELECT request_id, city, day AS latest_day, avg_temp, avg_temp - previous_temp AS avg_temp_change,
        CAST(max_temp AS DOUBLE) AS latest_max_temp, CAST(COALESCE(rain, 0) AS DOUBLE) AS total_precipitation,
        CAST(total_et0_fao_evapotranspiration AS DOUBLE) AS latest_et0
    FROM o WHERE rn = 1
)
SELECT s.request_id, s.city, c.latest_day, c.avg_temp, c.avg_temp_change, c.latest_max_temp,
    c.total_precipitation, c.latest_et0
FROM (SELECT DISTINCT request_id, unnest(cities) AS city FROM dashboard_requests) s
LEFT JOIN c ON c.request_id = s.request_id AND c.city = s.city
"""

CITY_RANKING_SQL = f"""
WITH r AS (
    SELECT c.*, q.metric, CASE q.metric WHEN 'avg_temp' THEN c.avg_temp WHEN 'max_temp' THEN c.max_temp
        WHEN 'total_precipitation' THEN c.total_precipitation
        WHEN 'total_et0_fao_evapotranspiration' THEN c.total_et0_fao_evapotranspiration
        WHEN 'avg_wind_speed_10m' THEN c.avg_wind_speed_10m END AS value
    FROM ({CITY_PERIOD_SUMMARY_SQL}) c JOIN dashboard_requests q ON q.request_id = c.request_id
)
SELECT request_id,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY value DESC NULLS LAST, city) AS INTEGER) AS position,
    city, city_label, metric, value,
    printf('%.1f', value) || CASE WHEN metric IN ('avg_temp', 'max_temp') THEN '°C'
        WHEN metric = 'avg_wind_speed_10m' THEN ' km/h' ELSE ' mm' END AS value_label
FROM r
"""

CITY_REPORT_SQL = f"""
SELECT request_id, city_label,
    COALESCE(printf('%.1f', avg_temp), '—') AS avg_temp, COALESCE(printf('%.1f', max_temp), '—') AS max_temp,
    COALESCE(printf('%.1f', total_precipitation), '—') AS total_precipitation,
    COALESCE(printf('%.1f', total_et0_fao_evapotranspiration), '—') AS total_et0_fao_evapotranspiration,
    COALESCE(printf('%.1f', avg_wind_speed_10m), '—') AS avg_wind_speed_10m
FROM ({CITY_PERIOD_SUMMARY_SQL})
"""

HOURLY_REPORT_SQL = f"""
SELECT request_id, record_time,
    printf('%.1f', CAST(temperature_2m AS DOUBLE)) AS temperature,
    printf('%.0f', CAST(relative_humidity_2m AS DOUBLE)) AS humidity,
    printf('%.2f', CAST(precipitation AS DOUBLE)) AS precipitation,
    printf('%.2f', CAST(et0_fao_evapotranspiration AS DOUBLE)) AS et0
FROM ({REQUEST_HOURLY_VIEWS_SQL})
"""

DAILY_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT request_id, city, city_label, day, '{m}' AS metric, CAST({m} AS DOUBLE) AS value "
    f"FROM ({REQUEST_DAILY_VIEWS_SQL})"
    for m in ["avg_temp", "max_temp", "total_precipitation", "total_et0_fao_evapotranspiration"]
)

CHOSEN_METRIC_SERIES_SQL = f"""
SELECT v.request_id, v.city, v.city_label, v.day, r.metric,
    CAST(CASE r.metric WHEN 'avg_temp' THEN v.avg_temp WHEN 'max_temp' THEN v.max_temp
        WHEN 'total_precipitation' THEN v.total_precipitation
        WHEN 'total_et0_fao_evapotranspiration' THEN v.total_et0_fao_evapotranspiration
        WHEN 'avg_wind_speed_10m' THEN v.avg_wind_speed_10m END AS DOUBLE) AS value
FROM ({REQUEST_DAILY_VIEWS_SQL}) v JOIN dashboard_requests r ON r.request_id = v.request_id
"""

HOURLY_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT request_id, city, city_label, record_time, '{m}' AS metric, CAST({m} AS DOUBLE) AS value "
    f"FROM ({REQUEST_HOURLY_VIEWS_SQL})"
    for m in ["temperature_2m", "relative_humidity_2m", "precipitation", "et0_fao_evapotranspiration"]
)

DASHBOARD_HEADLINES_SQL = f"""
WITH h AS (
    SELECT request_id, min(temperature_2m) AS low, max(temperature_2m) AS high, coalesce(sum(precipitation), 0) AS rain,
        avg(relative_humidity_2m) AS humidity
    FROM ({REQUEST_HOURLY_VIEWS_SQL}) GROUP BY request_id
)
SELECT k.request_id, strftime(last_day, '%d/%m/%Y') AS last_day,
    coalesce(printf('%.1f °C', avg_temp_last_day), '—') AS temperature,
    coalesce(printf('%.1f mm', total_precipitation), '—') AS precipitation,
    coalesce(printf('%.1f mm/dia', avg_et0_last_day), '—') AS et0,
    coalesce(printf('%.1f km/h', avg_wind_speed_10m), '—') AS wind,
    CASE WHEN h.request_id IS NOT NULL THEN coalesce(printf('%.1f °C', low::DOUBLE), '—') END AS hourly_min_temp,
    CASE WHEN h.request_id IS NOT NULL THEN coalesce(printf('%.1f °C', high::DOUBLE), '—') END AS hourly_max_temp,
    CASE WHEN h.request_id IS NOT NULL THEN printf('%.1f mm', rain::DOUBLE) END AS hourly_precipitation,
    CASE WHEN h.request_id IS NOT NULL THEN coalesce(printf('%.1f %%', humidity), '—') END AS hourly_humidity
FROM ({OVERVIEW_KPIS_SQL}) k LEFT JOIN h USING (request_id)
"""

DASHBOARD_AS_SHOWN_SQL = f"""
WITH w AS (
    SELECT DISTINCT request_id, requested_at, city, CAST(day AS DATE) AS day
    FROM (SELECT request_id, requested_at, unnest(cities) AS city, start_day, end_day FROM dashboard_requests) r,
        generate_series(start_day, end_day, INTERVAL 1 DAY) s(day)
    WHERE city IS NOT NULL
),
v AS (
    SELECT w.*, g.* EXCLUDE (city, day), b.created_at <= requested_at AS known
    FROM w JOIN ({GOLD_DAILY_HISTORY_SQL}) g ON g.city = w.city AND g.day = w.day JOIN bronze_forecasts b ON b.id = g.bronze_record_id
),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY request_id, city, day ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1),
s AS (SELECT * FROM v WHERE known
    QUALIFY row_number() OVER (PARTITION BY request_id, city, day ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1)
SELECT n.request_id, n.city, n.day,
    s.bronze_record_id IS NULL OR s.avg_temp IS DISTINCT FROM n.avg_temp OR s.max_temp IS DISTINCT FROM n.max_temp
        OR s.total_precipitation IS DISTINCT FROM n.total_precipitation
        OR s.total_et0_fao_evapotranspiration IS DISTINCT FROM n.total_et0_fao_evapotranspiration AS changed,
    s.bronze_record_id AS shown_record_id, n.bronze_record_id AS newest_record_id, s.avg_temp AS shown_avg_temp, n.avg_temp AS newest_avg_temp,
    s.max_temp AS shown_max_temp, n.max_temp AS newest_max_temp, s.total_precipitation AS shown_precipitation,
    n.total_precipitation AS newest_precipitation, s.total_et0_fao_evapotranspiration AS shown_et0, n.total_et0_fao_evapotranspiration AS newest_et0
FROM n LEFT JOIN s ON s.request_id = n.request_id AND s.city = n.city AND s.day = n.day
"""
