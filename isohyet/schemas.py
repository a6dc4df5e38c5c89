"""Explicit schemas for every stored table and derived layer.

Nothing in the library infers a schema: inputs are read with the types below and
every layer is projected to the column order given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight hourly measures of a forecast payload, in payload order. Silver keeps all
# eight; gold summarises all but humidity.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "dew_point_2m",
    "shortwave_radiation",
    "wind_speed_10m",
    "vapour_pressure_deficit",
    "et0_fao_evapotranspiration",
]

# Exact numeric type of a stored hourly measure and of a daily sum over it.
MEASURE_TYPE = T.DecimalType(18, 6)
SUM_TYPE = T.DecimalType(28, 6)

# Zone in which the forecast service reports local wall-clock hours and in which
# freshness stamps are displayed.
DISPLAY_ZONE = "America/Sao_Paulo"

BRONZE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BRONZE_LEGACY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOCATION_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("deployment", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("config_json", T.StringType()),
    ]
)

CITY_LABELS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("city_label", T.StringType()),
    ]
)

DASHBOARD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("cities", T.ArrayType(T.StringType())),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("hourly_city", T.StringType()),
        T.StructField("hourly_day", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "bronze_forecasts": BRONZE,
    "bronze_legacy": BRONZE_LEGACY,
    "api_responses": API_RESPONSES,
    "location_configs": LOCATION_CONFIGS,
    "city_labels": CITY_LABELS,
    "dashboard_requests": DASHBOARD_REQUESTS,
}

# Typed parse target for the hourly layer: hours as text (cast afterwards), measures read
# straight into decimal(18,6). The JSON reader converts numbers and numeric strings alike
# and, in FAILFAST mode, fails the job on any other text.
PAYLOAD_HOURLY_TYPED = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(m, T.ArrayType(MEASURE_TYPE)) for m in MEASURES]
            ),
        )
    ]
)

# Parse target for profiling list shapes: hours as text, measure elements left as variants
# (sizes are all that is needed, and any element kind parses).
PAYLOAD_SHAPE = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(m, T.ArrayType(T.VariantType())) for m in MEASURES]
            ),
        )
    ]
)

# Parse target when a payload's variables aren't known by name.
PAYLOAD_VARIABLES = T.StructType(
    [
        T.StructField("hourly", T.MapType(T.StringType(), T.VariantType())),
        T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Parse target when only the hour list matters (which runs produced hourly rows).
PAYLOAD_HOURS = T.StructType(
    [T.StructField("hourly", T.StructType([T.StructField("time", T.ArrayType(T.StringType()))]))]
)

SILVER_COLUMNS = [
    "bronze_record_id",
    "city",
    "ingestion_time",
    "created_at",
    "record_time",
] + MEASURES

SILVER = T.StructType(
    [
        T.StructField("bronze_record_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("record_time", T.TimestampNTZType()),
    ]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES]
)

# Daily metrics in gold column order, and the run/day key in front of them.
GOLD_METRICS = [
    "avg_temp",
    "max_temp",
    "total_precipitation",
    "avg_dew_point_2m",
    "avg_shortwave_radiation",
    "avg_wind_speed_10m",
    "avg_vapour_pressure_deficit",
    "total_et0_fao_evapotranspiration",
]
GOLD_COLUMNS = ["city", "bronze_record_id", "ingestion_time", "day"] + GOLD_METRICS

# Daily metrics in the order the latest-version views list them.
LATEST_DAILY_METRICS = [
    "avg_temp",
    "max_temp",
    "total_precipitation",
    "total_et0_fao_evapotranspiration",
    "avg_dew_point_2m",
    "avg_shortwave_radiation",
    "avg_wind_speed_10m",
    "avg_vapour_pressure_deficit",
]

# Hourly columns kept by the latest-version hourly view, in output order.
LATEST_HOURLY_MEASURES = [
    "temperature_2m",
    "et0_fao_evapotranspiration",
    "precipitation",
    "relative_humidity_2m",
]
