"""Data-quality checks on bronze and the four layers.

A check reports its violations; it passes when there are none. Counting checks run as
one aggregation per layer (all not-null counts of a layer in a single pass), and
uniqueness checks are a ``groupBy`` on the key with partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.json_text import is_json
from isohyet.operators.layers import (
    GOLD_DAILY_CURRENT_SQL,
    GOLD_DAILY_HISTORY_SQL,
    SILVER_HOURLY_CURRENT_SQL,
    SILVER_HOURLY_HISTORY_SQL,
    run_hours,
)
from isohyet.schemas import MEASURES, PAYLOAD_SHAPE

SILVER_CHECKED = ["city", "bronze_record_id", "ingestion_time", "record_time"]
GOLD_CHECKED = ["city", "bronze_record_id", "ingestion_time", "day"]

# Layers in check order with the columns that must never be NULL.
NOT_NULL_COLUMNS = {
    "silver_hourly_history": SILVER_CHECKED,
    "silver_hourly_current": SILVER_CHECKED,
    "gold_daily_history": GOLD_CHECKED,
    "gold_daily_current": GOLD_CHECKED,
}

# Uniqueness checks: (test name, layer, key columns).
UNIQUE_KEYS = [
    ("unique__silver_hourly_current__city_record_time", "silver_hourly_current", ["city", "record_time"]),
    (
        "unique__silver_hourly_history__bronze_record_id_record_time",
        "silver_hourly_history",
        ["bronze_record_id", "record_time"],
    ),
]


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups holding more than one row, with ``total_rows``; NULL key values group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .where(F.col("total_rows") > 1)
    )


def duplicate_current_hours(silver_current: DataFrame) -> DataFrame:
    """City hours occurring more than once in the current hourly layer."""
    return duplicate_keys(silver_current, ["city", "record_time"])


def duplicate_history_hours(bronze: DataFrame) -> DataFrame:
    """Hours occurring more than once within one fetch run, found inside its payload without a shuffle."""
    times = lambda hour: F.size(F.filter("hours", lambda other: other.eqNullSafe(hour))).cast("long")
    counted = F.transform("repeated", lambda hour: F.struct(hour.alias("record_time"), times(hour).alias("total_rows")))
    found = run_hours(bronze).select("bronze_record_id", F.explode_outer(counted).alias("r")).where(F.col("r").isNotNull())
    return found.select("bronze_record_id", "r.record_time", "r.total_rows")


def null_counts(df: DataFrame, layer: str, columns: list[str]) -> DataFrame:
    """One row per column: ``test`` name and the number of NULLs, counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column", "failures").select(
        F.concat(F.lit(f"not_null__{layer}__"), F.col("column")).alias("test"), "failures"
    )


def quality_tests(layers: dict[str, DataFrame]) -> DataFrame:
    """The eighteen assertions over the four layers: failures per test and whether it passed."""
    parts = [null_counts(layers[name], name, cols) for name, cols in NOT_NULL_COLUMNS.items()]
    for test, layer, keys in UNIQUE_KEYS:
        parts.append(
            duplicate_keys(layers[layer], keys).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(test).alias("test"), "failures"
            )
        )
    results = reduce(DataFrame.unionByName, parts)
    return results.withColumn("passed", F.col("failures") == 0)


def payload_shape_audit(bronze: DataFrame) -> DataFrame:
    """Profile each payload's hour and measure lists: sizes, nulls, repeats, ragged measures.

    Parsed permissively so that malformed payloads are reported instead of failing.
    """
    parsed = bronze.select(
        F.col("id").alias("bronze_record_id"),
        "city",
        F.from_json("raw_json", PAYLOAD_SHAPE).getField("hourly").alias("h"),
    )
    # An absent list counts as empty; the size of NULL depends on the session's ANSI mode.
    time = F.coalesce("h.time", F.array().cast("array<string>"))
    n_hours = F.size(time)
    null_hours = F.size(F.filter(time, lambda x: x.isNull()))
    distinct_hours = F.size(F.array_distinct(F.filter(time, lambda x: x.isNotNull())))

    def count_measures(predicate) -> F.Column:
        return reduce(lambda a, b: a + b, [F.when(predicate(F.col("h").getField(m)), 1).otherwise(0) for m in MEASURES])

    return parsed.select(
        "bronze_record_id",
        "city",
        F.col("h").isNotNull().alias("has_hourly"),
        n_hours.cast("int").alias("n_hours"),
        null_hours.cast("int").alias("null_hours"),
        (n_hours - null_hours - distinct_hours).cast("int").alias("repeated_hours"),
        count_measures(lambda a: a.isNull()).cast("int").alias("missing_measures"),
        count_measures(lambda a: a.isNotNull() & (F.size(a) < n_hours)).cast("int").alias("short_measures"),
        count_measures(lambda a: a.isNotNull() & (F.size(a) > n_hours)).cast("int").alias("long_measures"),
    )


def bronze_violations(bronze: DataFrame) -> DataFrame:
    """Rows a bronze batch must not contain: a NULL column, a repeated ``id`` or a body that is not JSON.

    Returns ``(id, problem)`` rows; an empty result means the batch may be written.
    """
    nulls = bronze.where(
        reduce(lambda a, b: a | b, [F.col(c).isNull() for c in bronze.columns])
    ).select("id", F.lit("null_column").alias("problem"))
    repeated = duplicate_keys(bronze, ["id"]).select("id", F.lit("repeated_id").alias("problem"))
    invalid = bronze.where(
        F.col("raw_json").isNotNull() & ~is_json("raw_json")
    ).select("id", F.lit("invalid_json").alias("problem"))
    return nulls.unionByName(repeated).unionByName(invalid)


# Equivalent SQL (DuckDB dialect), used by the test suite.
DUPLICATE_HISTORY_HOURS_SQL = f"""
SELECT bronze_record_id, record_time, COUNT(*) AS total_rows FROM ({SILVER_HOURLY_HISTORY_SQL})
GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

DUPLICATE_CURRENT_HOURS_SQL = f"""
SELECT city, record_time, COUNT(*) AS total_rows FROM ({SILVER_HOURLY_CURRENT_SQL})
GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

_LAYER_SQL = {
    "silver_hourly_history": SILVER_HOURLY_HISTORY_SQL,
    "silver_hourly_current": SILVER_HOURLY_CURRENT_SQL,
    "gold_daily_history": GOLD_DAILY_HISTORY_SQL,
    "gold_daily_current": GOLD_DAILY_CURRENT_SQL,
}

QUALITY_TESTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'not_null__{layer}__{c}' AS test, COUNT(*) FILTER (WHERE {c} IS NULL) AS failures, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({_LAYER_SQL[layer]})"
        for layer, cols in NOT_NULL_COLUMNS.items()
        for c in cols
    ]
    + [
        f"SELECT '{test}' AS test, COUNT(*) AS failures, COUNT(*) = 0 AS passed FROM "
        f"(SELECT 1 FROM ({_LAYER_SQL[layer]}) GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1)"
        for test, layer, keys in UNIQUE_KEYS
    ]
)
