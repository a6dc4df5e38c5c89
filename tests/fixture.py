"""A six-payload hand fixture exercising ragged lists, ties, empty payloads and day gaps.

All payloads, cities and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from isohyet.schemas import BRONZE

UTC = dt.timezone.utc


def run(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 3, 0, tzinfo=UTC)


def payload(hourly: dict | None) -> str:
    body = {"latitude": -21.0, "longitude": -48.0, "timezone": "America/Sao_Paulo"}
    if hourly is not None:
        body["hourly"] = hourly
    return json.dumps(body)


def hand_rows(**overrides) -> list[tuple]:
    """The six bronze rows; keyword overrides replace the ``hourly`` object of an id."""
    hourly = {
        1: {
            "time": ["2026-03-01T22:00", "2026-03-01T23:00", "2026-03-02T00:00", "2026-03-02T01:00"],
            "temperature_2m": [20, 22, 18, 16],
            "precipitation": [0.5, 1.5, 0, 2],
            "et0_fao_evapotranspiration": [2.5, 2.5, 3, 2.5],
        },
        2: {
            "time": ["2026-03-01T22:00", "2026-03-01T23:00"],
            "temperature_2m": [10],
            "et0_fao_evapotranspiration": [1, 1, 9],
        },
        3: {"time": ["2026-03-02T00:00"], "temperature_2m": [30], "precipitation": [9], "et0_fao_evapotranspiration": [9]},
        4: {
            "time": ["2026-03-02T00:00", "2026-03-04T00:00"],
            "temperature_2m": [17, "19.5"],
            "precipitation": [None, 1],
            "et0_fao_evapotranspiration": [6, None],
        },
        5: {"time": []},
        6: None,
    }
    for key, value in overrides.items():
        hourly[int(key.removeprefix("id"))] = value
    cities = {1: "a", 2: "b", 3: "a", 4: "a", 5: "b", 6: "c"}
    days = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3}
    return [(i, cities[i], payload(hourly[i]), run(days[i]), run(days[i])) for i in range(1, 7)]


def hand_bronze(spark, **overrides):
    return spark.createDataFrame(hand_rows(**overrides), BRONZE)


def hand_labels(spark):
    return spark.createDataFrame([("a", "Alpha")], "city string, city_label string")


def hand_requests(spark):
    return spark.createDataFrame(
        [
            (
                1,
                run(5),
                ["a", "b", "c", "b"],
                dt.date(2026, 3, 1),
                dt.date(2026, 3, 4),
                "avg_temp",
                "a",
                dt.date(2026, 3, 2),
            ),
            (2, run(5), [], dt.date(2026, 3, 1), dt.date(2026, 3, 4), "max_temp", None, dt.date(2026, 3, 1)),
        ],
        "request_id bigint, requested_at timestamp, cities array<string>, start_day date, end_day date, "
        "metric string, hourly_city string, hourly_day date",
    )
