"""Location configuration: decoding documents, the configuration in force, and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.config_docs import decode_documents
from isohyet.functions.frames import with_scalars
from isohyet.functions.time import utc_wall_clock
from isohyet.operators.irrigation import day_stretches


def decoded_documents(configs: DataFrame) -> DataFrame:
    """Every configuration document with its decoded entries (NULL when rejected) and reason."""
    return configs.withColumn("_doc", decode_documents(F.col("config_json"))).select(
        "config_id",
        "deployment",
        "submitted_at",
        F.col("_doc.entries").alias("entries"),
        F.col("_doc.reason").alias("reason"),
    )


def valid_documents(configs: DataFrame) -> DataFrame:
    return decoded_documents(configs).where(F.col("reason").isNull()).drop("reason")


def rejected_documents(configs: DataFrame) -> DataFrame:
    """Documents rejected whole, with the reason."""
    return decoded_documents(configs).where(F.col("reason").isNotNull()).select(
        "config_id", "deployment", "submitted_at", "reason"
    )


def location_rows(documents: DataFrame) -> DataFrame:
    """One row per (config_id, city) of decoded documents."""
    return documents.select(
        "config_id", "deployment", F.explode("entries").alias("e")
    ).select("config_id", "deployment", "e.city", "e.lat", "e.lon")


def location_table(configs: DataFrame) -> DataFrame:
    """Location rows of every valid configuration document."""
    return location_rows(valid_documents(configs))


def active_locations(configs: DataFrame) -> DataFrame:
    """Each deployment's newest valid document, as location rows; invalid newer documents are passed over."""
    newest = Window.partitionBy("deployment").orderBy(
        F.col("submitted_at").desc(), F.col("config_id").desc()
    )
    chosen = (
        valid_documents(configs)
        .withColumn("_rank", F.row_number().over(newest))
        .where("_rank = 1")
    )
    return location_rows(chosen).select("deployment", "config_id", "city", "lat", "lon")


def location_config_changes(configs: DataFrame) -> DataFrame:
    """Cities added, removed or moved between consecutive valid documents of a deployment.

    Each valid document is linked to its predecessor with ``lag``; the predecessor's
    entries are re-keyed to the newer document and full-outer-joined with the newer
    entries on (config_id, city).
    """
    docs = valid_documents(configs)
    order = Window.partitionBy("deployment").orderBy("submitted_at", "config_id")
    links = docs.select(
        "config_id", "deployment", F.lag("config_id").over(order).alias("previous_id")
    ).where(F.col("previous_id").isNotNull())
    entries = location_rows(docs)
    newer = entries.select("config_id", "deployment", "city", "lat", "lon")
    older = (
        entries.select(
            F.col("config_id").alias("previous_id"),
            "city",
            F.col("lat").alias("old_lat"),
            F.col("lon").alias("old_lon"),
        )
        .join(links, "previous_id")
        .select("config_id", "deployment", "city", "old_lat", "old_lon")
    )
    both = newer.join(older, ["config_id", "deployment", "city"], "full")
    change = (
        F.when(F.col("old_lat").isNull() & F.col("old_lon").isNull(), "added")
        .when(F.col("lat").isNull() & F.col("lon").isNull(), "removed")
        .when((F.col("lat") != F.col("old_lat")) | (F.col("lon") != F.col("old_lon")), "moved")
    )
    return both.select("deployment", "config_id", "city", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def fetch_outages(configs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per city, each stretch of UTC dates on which it was configured but none of its forecasts was fetched.

    A document is in force from the date after its submission until that of the deployment's next
    valid document, so looking up the one in force on a date takes no join. Dates run from the first
    to the last fetch of any city.
    """
    dates = bronze.select("city", F.to_date(utc_wall_clock(F.col("ingestion_time"))).alias("date")).distinct()
    span = dates.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    order = Window.partitionBy("deployment").orderBy("submitted_at", "config_id")
    since = F.date_add(F.to_date(utc_wall_clock(F.col("submitted_at"))), 1)
    in_force = with_scalars(
        valid_documents(configs).withColumn("_since", since).withColumn("_until", F.lead("_since").over(order)), span
    )
    in_force = in_force.withColumn("_from", F.greatest("_since", "_first")).withColumn(
        "_to", F.least(F.date_sub("_until", 1), "_last")
    )
    due = (
        in_force.where(F.col("_from") <= F.col("_to"))
        .select(F.explode("entries.city").alias("city"), F.sequence("_from", "_to").alias("_dates"))
        .select("city", F.explode("_dates").alias("date"))
        .distinct()
    )
    missed = due.join(dates, ["city", "date"], "left_anti")
    return day_stretches(missed, ["city"], "date").select(
        "city", F.col("first").alias("first_date"), F.col("last").alias("last_date"), "days"
    )


def location_coverage(configs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Configured cities versus cities with raw payloads: flag, payload count and newest fetch."""
    configured = active_locations(configs).select("city").distinct().withColumn("configured", F.lit(True))
    seen = bronze.groupBy("city").agg(
        F.count(F.lit(1)).alias("payloads"), F.max("ingestion_time").alias("last_ingestion_time")
    )
    return configured.join(seen, "city", "full").select(
        "city",
        F.coalesce(F.col("configured"), F.lit(False)).alias("configured"),
        F.coalesce(F.col("payloads"), F.lit(0)).cast("long").alias("payloads"),
        "last_ingestion_time",
    )

