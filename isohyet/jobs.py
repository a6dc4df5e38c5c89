"""Ready-to-run jobs: each reads the stored tables under ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Every job reads whole tables
with explicit schemas and composes the operators of :mod:`isohyet.operators`; nothing is
collected to the driver, so the caller decides whether to show, count or write the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators import analytics, ingest, irrigation, labels, layers, locations, quality, selections, versions
from isohyet.plans.build import build_layers, stored_layers
from isohyet.plans.storage import work_root
from isohyet.sources.tables import read_bronze, read_labels, read_requests, read_table


# --- layers -----------------------------------------------------------------------------

def payload_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.payload_series(read_bronze(spark, tables_dir))


def silver_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.silver_hourly_history(read_bronze(spark, tables_dir))


def extra_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly values of requested variables that the layers leave out."""
    return layers.extra_hourly_series(read_bronze(spark, tables_dir))


def ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.ingestion_runs(read_bronze(spark, tables_dir))


def latest_run_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.latest_run_per_city(layers.ingestion_runs(read_bronze(spark, tables_dir)))


def silver_hourly_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.silver_hourly_current(read_bronze(spark, tables_dir))


def gold_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.gold_daily_history(read_bronze(spark, tables_dir))


def gold_daily_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.gold_daily_current(read_bronze(spark, tables_dir))


# --- versions ---------------------------------------------------------------------------

def daily_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.daily_latest_version(
        layers.gold_daily_history(read_bronze(spark, tables_dir)), read_labels(spark, tables_dir)
    )


def hourly_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.hourly_latest_version(
        layers.silver_hourly_history(read_bronze(spark, tables_dir)), read_labels(spark, tables_dir)
    )


def daily_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.daily_version_counts(layers.gold_daily_history(read_bronze(spark, tables_dir)))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.forecast_revisions(read_bronze(spark, tables_dir))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.forecast_skill(layers.gold_daily_history(read_bronze(spark, tables_dir)))


def forecast_lead_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.forecast_lead_drift(layers.gold_daily_history(read_bronze(spark, tables_dir)))


# --- analytics --------------------------------------------------------------------------

def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.day_completeness(read_bronze(spark, tables_dir))


def hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_gaps(read_bronze(spark, tables_dir))


def monthly_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_city_summary(daily_latest_version(spark, tables_dir))


def et0_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.et0_rolling_week(daily_latest_version(spark, tables_dir))


def high_et0_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.high_et0_days(daily_latest_version(spark, tables_dir))


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_kpis(hourly_latest_version(spark, tables_dir))


def gold_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gold_listing(layers.gold_daily_current(read_bronze(spark, tables_dir)))


def last_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.last_ingestion(layers.latest_run_per_city(layers.ingestion_runs(read_bronze(spark, tables_dir))))


def bronze_rows_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.bronze_rows_per_city(read_bronze(spark, tables_dir))


def ingestions_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingestions_per_city(layers.ingestion_runs(read_bronze(spark, tables_dir)))


def approx_ingestions_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_ingestions_per_city(layers.ingestion_runs(read_bronze(spark, tables_dir)))


def hourly_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_temperature_quantiles(hourly_latest_version(spark, tables_dir))


def city_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.city_freshness(read_bronze(spark, tables_dir))


def runs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.runs_per_day(read_bronze(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_arrivals(read_bronze(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.repeated_payloads(read_bronze(spark, tables_dir))


def city_label_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.city_label_lookup(read_bronze(spark, tables_dir), read_labels(spark, tables_dir))


# --- quality ----------------------------------------------------------------------------

def duplicate_history_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_history_hours(read_bronze(spark, tables_dir))


def duplicate_current_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_current_hours(layers.silver_hourly_current(read_bronze(spark, tables_dir)))


def payload_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_shape_audit(read_bronze(spark, tables_dir))


def bronze_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking the table's constraints: a NULL column, a repeated id, a body that is not JSON."""
    return quality.bronze_violations(read_bronze(spark, tables_dir))


def quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen assertions over freshly built and stored layers.

    The layers are built once into a work folder (payloads parsed once), and the checks
    scan the stored copies, as the gated daily run does.
    """
    root = work_root(spark, "quality-layers")
    build_layers(spark, read_bronze(spark, tables_dir), root)
    return quality.quality_tests(stored_layers(spark, root))


# --- irrigation -------------------------------------------------------------------------

def water_deficit_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irrigation.water_deficit_spells(daily_latest_version(spark, tables_dir))


def irrigation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return irrigation.irrigation_alerts(layers.gold_daily_history(read_bronze(spark, tables_dir)))


# --- dashboard selections ---------------------------------------------------------------

def request_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.request_daily_views(
        layers.gold_daily_history(
            selections.payloads_of_cities(
                read_bronze(spark, tables_dir), read_requests(spark, tables_dir).select(F.explode("cities").alias("city"))
            )
        ),
        read_labels(spark, tables_dir),
        read_requests(spark, tables_dir),
    )


def request_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.request_hourly_views(
        layers.silver_hourly_history(
            selections.payloads_of_cities(
                read_bronze(spark, tables_dir), read_requests(spark, tables_dir).select(F.col("hourly_city").alias("city"))
            )
        ),
        read_labels(spark, tables_dir),
        read_requests(spark, tables_dir),
    )


def city_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.city_period_summary(request_daily_views(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.overview_kpis(request_daily_views(spark, tables_dir), read_requests(spark, tables_dir))


def latest_day_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.latest_day_slice(request_daily_views(spark, tables_dir))


def city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.city_report(city_period_summary(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.hourly_report(request_hourly_views(spark, tables_dir))


def city_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.city_cards(request_daily_views(spark, tables_dir), read_requests(spark, tables_dir))


def dashboard_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures of each selection as display text."""
    return selections.dashboard_headlines(overview_kpis(spark, tables_dir), request_hourly_views(spark, tables_dir))


def dashboard_as_shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each selection showed when it was made, beside the newest figures."""
    return selections.dashboard_as_shown(read_bronze(spark, tables_dir), read_requests(spark, tables_dir))


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.city_ranking(city_period_summary(spark, tables_dir), read_requests(spark, tables_dir))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.daily_series(request_daily_views(spark, tables_dir))


def chosen_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selection's chosen metric per city and day, for its daily table."""
    return selections.chosen_metric_series(request_daily_views(spark, tables_dir), read_requests(spark, tables_dir))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.hourly_series(request_hourly_views(spark, tables_dir))


# --- locations --------------------------------------------------------------------------

def location_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_table(read_table(spark, tables_dir, "location_configs"))


def location_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration documents rejected whole, with the reason."""
    return locations.rejected_documents(read_table(spark, tables_dir, "location_configs"))


def active_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.active_locations(read_table(spark, tables_dir, "location_configs"))


def location_config_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_config_changes(read_table(spark, tables_dir, "location_configs"))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_coverage(
        read_table(spark, tables_dir, "location_configs"), read_bronze(spark, tables_dir)
    )


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days on which a configured city wasn't fetched."""
    return locations.fetch_outages(read_table(spark, tables_dir, "location_configs"), read_bronze(spark, tables_dir))


# --- ingest -----------------------------------------------------------------------------

def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_quarantine(read_table(spark, tables_dir, "api_responses"))


def daily_ingest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze rows that landed responses would append (computed, not written)."""
    return ingest.daily_ingest_rows(
        read_table(spark, tables_dir, "api_responses"), read_bronze(spark, tables_dir)
    )


def ingest_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest daily figures that landed responses would add or replace."""
    return ingest.ingest_impact(daily_ingest_rows(spark, tables_dir), read_bronze(spark, tables_dir))


def backfilled_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy bronze rows with UTC instants (computed, not written)."""
    return ingest.backfilled_timestamps(read_table(spark, tables_dir, "bronze_legacy"))
