"""Queries without exact equivalent SQL, checked against brute-force Python or batch twins."""

import json
import math
import os

import pytest

from compare import rows_of
from isohyet import jobs
from isohyet.streaming import runs as stream_runs


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_ingestions_within_five_percent(spark, sf01):
    exact = {r.city: r.ingestions for r in jobs.ingestions_per_city(spark, sf01).collect()}
    approx = {r.city: r.ingestions_estimate for r in jobs.approx_ingestions_per_city(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for city, n in exact.items():
        assert abs(approx[city] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    hlv = jobs.hourly_latest_version(spark, sf01).where("temperature_2m is not null")
    values = {}
    for r in hlv.select("city", "temperature_2m").collect():
        values.setdefault(r.city, []).append(float(r.temperature_2m))
    got = {r.city: r for r in jobs.hourly_temperature_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[city]
        assert row.n_hours == n
        for q, v in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (city, q, v)


def decode(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not doc:
        return None
    out = {}
    for city, spec in doc.items():
        if not isinstance(spec, dict) or "lat" not in spec or "lon" not in spec:
            return None
        coords = []
        for v in (spec["lat"], spec["lon"]):
            if isinstance(v, bool) or v is None:
                return None
            try:
                f = float(v)
            except (TypeError, ValueError):
                return None
            if not math.isfinite(f):
                return None
            coords.append(f)
        out[city] = tuple(coords)
    return out


def test_location_jobs_match_python(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "location_configs.parquet")).collect()
    decoded = {d.config_id: (d, decode(d.config_json)) for d in docs}
    expected_rows = {
        (cid, d.deployment, city, lat, lon)
        for cid, (d, m) in decoded.items() if m for city, (lat, lon) in m.items()
    }
    got = {tuple(r) for r in jobs.location_table(spark, sf01).collect()}
    assert got == expected_rows
    rejected = {r.config_id for r in jobs.location_rejections(spark, sf01).collect()}
    assert rejected == {cid for cid, (_, m) in decoded.items() if m is None}

    newest = {}
    for cid, (d, m) in decoded.items():
        if m is None:
            continue
        key = (d.submitted_at, cid)
        if d.deployment not in newest or key > newest[d.deployment][0]:
            newest[d.deployment] = (key, cid, m)
    expected_active = {(dep, cid, city, lat, lon) for dep, (_, cid, m) in newest.items() for city, (lat, lon) in m.items()}
    assert {tuple(r) for r in jobs.active_locations(spark, sf01).collect()} == expected_active

    changes = set()
    by_dep = {}
    for cid, (d, m) in decoded.items():
        if m is not None:
            by_dep.setdefault(d.deployment, []).append(((d.submitted_at, cid), cid, m))
    for dep, versions in by_dep.items():
        prev = {}
        for _, cid, m in sorted(versions):
            for city in m.keys() - prev.keys():
                changes.add((dep, cid, city, "added"))
            for city in prev.keys() - m.keys():
                changes.add((dep, cid, city, "removed"))
            for city in m.keys() & prev.keys():
                if m[city] != prev[city]:
                    changes.add((dep, cid, city, "moved"))
            prev = m
    assert {tuple(r) for r in jobs.location_config_changes(spark, sf01).collect()} == changes

    bronze = spark.read.parquet(os.path.join(sf01, "bronze_forecasts.parquet")).select("city", "ingestion_time").collect()
    configured = {city for (_, _, city, _, _) in expected_active}
    payloads = {}
    for r in bronze:
        payloads.setdefault(r.city, []).append(r.ingestion_time)
    expected_cov = {
        (c, c in configured, len(payloads.get(c, [])), max(payloads[c]) if c in payloads else None)
        for c in configured | payloads.keys()
    }
    assert {tuple(r) for r in jobs.location_coverage(spark, sf01).collect()} == expected_cov


def test_payload_series_elements_are_verbatim(spark, sf001):
    rows = jobs.payload_series(spark, sf001).collect()
    bodies = {r.id: r.raw_json for r in spark.read.parquet(os.path.join(sf001, "bronze_forecasts.parquet")).collect()}
    for r in rows:
        body = bodies[r.bronze_record_id]
        parsed = json.loads(body, parse_float=str, parse_int=str).get("hourly")
        for name in ["time", "temperature_2m", "vapour_pressure_deficit"]:
            lst = r[name]
            want = parsed.get(name) if isinstance(parsed, dict) else None
            if lst is None:
                assert not isinstance(want, list)
                continue
            assert [None if v is None else str(v) for v in want] == lst
            for v in lst:
                if v is not None and name != "time":
                    assert v in body


def test_streams_equal_batch_layers(spark, sf001):
    assert rows_of(stream_runs.silver_history_stream(spark, sf001).collect()) == rows_of(jobs.silver_hourly_history(spark, sf001).collect())
    assert rows_of(stream_runs.gold_history_stream(spark, sf001).collect()) == rows_of(jobs.gold_daily_history(spark, sf001).collect())
    assert rows_of(stream_runs.current_hourly_merge(spark, sf001).collect()) == rows_of(jobs.silver_hourly_current(spark, sf001).collect())
    merged = stream_runs.latest_daily_merge(spark, sf001).drop("bronze_record_id", "ingestion_time")
    dlv = jobs.daily_latest_version(spark, sf001).drop("city_label")
    assert rows_of(merged.select(*dlv.columns).collect()) == rows_of(dlv.collect())
