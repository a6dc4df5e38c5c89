"""Display names for cities, falling back to the city key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_city_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``city_label``: the label stored for exactly this key, else the key itself.

    The label table is unique per city, so the left join never multiplies rows. Spark
    broadcasts it when its measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise; no size is assumed here.
    """
    named = labels.select("city", F.col("city_label").alias("_label"))
    return (
        df.join(named, "city", "left")
        .withColumn("city_label", F.coalesce(F.col("_label"), F.col("city")))
        .drop("_label")
    )


def city_label_lookup(bronze: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per city with raw payloads and its display name."""
    return with_city_label(bronze.select("city").distinct(), labels).select("city", "city_label")


# Equivalent SQL (DuckDB dialect), used by the test suite.
CITY_LABEL_LOOKUP_SQL = """
SELECT b.city, COALESCE(l.city_label, b.city) AS city_label
FROM (SELECT DISTINCT city FROM bronze_forecasts) b LEFT JOIN city_labels l ON l.city = b.city
"""
