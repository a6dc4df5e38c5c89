"""Fetching hourly forecasts per location and landing the raw responses.

Locations are spread over a fixed number of partitions and each partition calls the
forecast service for its rows inside ``mapInPandas``, so the number of partitions caps
the number of concurrent requests (and so the load on the service). The transport is
injected: production passes an HTTP transport for the service's base URL; tests pass a
fake. Responses are landed as they are, status and body included, with one request time
for the whole run; admitting them into bronze is the ingest's job, which rejects a run
with any failed response.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.schemas import DISPLAY_ZONE, MEASURES

# Ship this module's code with the tasks that run it, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The eight hourly variables every request must include.
REQUIRED_VARIABLES = MEASURES

Transport = Callable[[dict], tuple[int, str]]

FETCHED_COLUMNS = {
    "run_id": "long",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "status_code": "int",
    "body": "string",
    "received_at": "timestamp",
}


def hourly_variables(extra: str | None = None) -> list[str]:
    """Requested variables: the caller's comma list (trimmed, blanks dropped) then the required ones.

    Each name is kept at its first occurrence.
    """
    names = [v.strip() for v in (extra or "").split(",")] + list(REQUIRED_VARIABLES)
    seen: dict[str, None] = {}
    for name in names:
        if name and name not in seen:
            seen[name] = None
    return list(seen)


class HttpTransport:
    """GET ``base_url`` with the request parameters; returns (status, body text)."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple[int, str]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def request_params(lat: float, lon: float, variables: list[str], zone: str) -> dict:
    return {
        "latitude": lat,
        "longitude": lon,
        "hourly": ",".join(variables),
        "timezone": zone,
    }


def fetch_payloads(
    locations: DataFrame,
    transport: Transport,
    run_id: int,
    run_time: dt.datetime,
    extra_variables: str | None = None,
    zone: str = DISPLAY_ZONE,
    concurrency: int = 4,
) -> DataFrame:
    """Call the service once per city of ``locations`` (``city, lat, lon``) and return the responses.

    Of a city that is listed more than once, the smallest coordinates are asked for.
    """
    place = F.min(F.struct("lat", "lon"))
    locations = locations.groupBy("city").agg(place.alias("_place")).select("city", "_place.lat", "_place.lon")
    variables = hourly_variables(extra_variables)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = transport(request_params(row.lat, row.lon, variables, zone))
                out.append(
                    {
                        "run_id": run_id,
                        "city": row.city,
                        "latitude": float(row.lat),
                        "longitude": float(row.lon),
                        "status_code": int(status),
                        "body": body,
                        "received_at": pd.Timestamp.now(tz="UTC"),
                    }
                )
            yield pd.DataFrame(out, columns=list(FETCHED_COLUMNS))

    landed = locations.select("city", "lat", "lon").repartition(concurrency).mapInPandas(
        fetch, ", ".join(f"{c} {t}" for c, t in FETCHED_COLUMNS.items())
    )
    return landed.select(
        "run_id",
        "city",
        F.lit(run_time).cast("timestamp").alias("requested_at"),
        "latitude",
        "longitude",
        "status_code",
        "body",
        "received_at",
    )
