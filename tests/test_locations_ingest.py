"""Configuration documents, landed responses and the legacy timestamp repair."""

import datetime as dt

import pytest

from isohyet.functions.config_docs import decode_document
from isohyet.operators import ingest, locations
from isohyet.plans.ingest import BronzeStore, run_daily_ingest, run_timestamp_backfill
from isohyet.plans.storage import current_version
from isohyet.schemas import API_RESPONSES, BRONZE, BRONZE_LEGACY, LOCATION_CONFIGS
from isohyet.sources.fetch import fetch_payloads, hourly_variables

UTC = dt.timezone.utc


# The configuration documents below, valid and deliberately broken, are made up for the test.
@pytest.mark.parametrize(
    "text, reason",
    [
        ("{}", "empty object"),
        ("[]", "not a JSON object"),
        ('{"a": {"lat": 1}}', "entry 'a' lacks lat/lon"),
        ('{"a": {"lat": null, "lon": 2}}', "entry 'a' has a non-numeric coordinate"),
        ('{"a": {"lat": 1, "lon": 2}', "invalid JSON"),
        ('{"a": {"lat": 1, "lng": 2}}', "entry 'a' lacks lat/lon"),
        ('{"a": {"lat": 1, "lon": ' + "9" * 400 + "}}", "entry 'a' has a non-numeric coordinate"),
        ('{"a": {"lat": "1e999", "lon": 2}}', "entry 'a' has a non-numeric coordinate"),
    ],
)
def test_rejected_documents(text, reason):
    assert decode_document(text) == (None, reason)


def test_document_decoding_rules():
    entries, reason = decode_document('{"s\\u00e3o x": {"lat": "-1.5", "lon": 2, "elevation": 3}, "b": {"lat": 1, "lon": 1}, "b": {"lat": 5, "lon": 6}}')
    assert reason is None
    assert {e["city"]: (e["lat"], e["lon"]) for e in entries} == {"são x": (-1.5, 2.0), "b": (5.0, 6.0)}


def configs(spark):
    # Made-up configuration history of two deployments; document 3 is deliberately empty.
    rows = [
        (1, "d", dt.datetime(2026, 1, 1, tzinfo=UTC), '{"a": {"lat": 1, "lon": 1}, "b": {"lat": 2, "lon": 2}}'),
        (2, "d", dt.datetime(2026, 1, 2, tzinfo=UTC), '{"a": {"lat": 1, "lon": 1.5}, "c": {"lat": 3, "lon": 3}}'),
        (3, "d", dt.datetime(2026, 1, 3, tzinfo=UTC), "{}"),
        (4, "e", dt.datetime(2026, 1, 1, tzinfo=UTC), '{"z": {"lat": 0, "lon": 0}}'),
    ]
    return spark.createDataFrame(rows, LOCATION_CONFIGS)


def test_active_locations_pass_over_invalid_newer_document(spark):
    rows = {(r.deployment, r.city): r.config_id for r in locations.active_locations(configs(spark)).collect()}
    assert rows == {("d", "a"): 2, ("d", "c"): 2, ("e", "z"): 4}


def test_location_config_changes(spark):
    rows = {(r.config_id, r.city, r.change) for r in locations.location_config_changes(configs(spark)).collect()}
    assert rows == {(1, "a", "added"), (1, "b", "added"), (2, "a", "moved"), (2, "b", "removed"), (2, "c", "added"), (4, "z", "added")}


def test_rejected_documents_are_reported(spark):
    rejected = locations.rejected_documents(configs(spark)).collect()
    assert [(r.config_id, r.reason) for r in rejected] == [(3, "empty object")]


def test_hourly_variables_order():
    assert hourly_variables(" rain,,precipitation,rain")[:3] == ["rain", "precipitation", "temperature_2m"]
    assert len(hourly_variables(" rain,,precipitation,rain")) == 9


def responses(spark):
    # Made-up landed responses: a failed run, a clean run delivered twice, a cut-off body.
    at1 = dt.datetime(2026, 4, 1, 3, 0, tzinfo=UTC)
    at2 = dt.datetime(2026, 4, 1, 3, 5, tzinfo=UTC)
    body = '{"hourly": {"time": []}}'
    rows = [
        (1, "a", at1, 0.0, 0.0, 200, body, at1),
        (1, "b", at1, 0.0, 0.0, 500, '{"error": true}', at1),
        (2, "a", at2, 0.0, 0.0, 200, body, at2),
        (2, "b", at2, 0.0, 0.0, 200, body, at2),
        (2, "b", at2, 0.0, 0.0, 200, body, at2),
        (3, "a", at2, 0.0, 0.0, 200, '{"cut', at2),
    ]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_quarantine_classification(spark):
    rows = {(r.run_id, r.city): (r.reason, r.run_accepted) for r in ingest.ingest_quarantine(responses(spark)).collect()}
    assert rows == {
        (1, "a"): ("ok", False),
        (1, "b"): ("http_status", False),
        (2, "a"): ("ok", True),
        (2, "b"): ("ok", True),
        (3, "a"): ("invalid_json", False),
    }


def test_daily_ingest_appends_once(spark, scratch):
    initial = spark.createDataFrame(
        [(7, "a", "{}", dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC))], BRONZE
    )
    store = BronzeStore(initial, f"{scratch}/loads")
    appended = run_daily_ingest(spark, responses(spark), store, f"{scratch}/quarantine").collect()
    assert sorted((r.id, r.city) for r in appended) == [(8, "a"), (9, "b")] or sorted(r.id for r in appended) == [8, 9]
    assert all(r.ingestion_time == r.created_at for r in appended)
    again = run_daily_ingest(spark, responses(spark), store, f"{scratch}/quarantine").collect()
    assert again == []
    assert store.frame(spark).count() == 3


def test_backfill_reads_legacy_as_utc(spark, scratch):
    legacy = spark.createDataFrame(
        [(1, "a", "{}", dt.datetime(2026, 3, 13, 15, 49), dt.datetime(2026, 3, 13, 15, 49))], BRONZE_LEGACY
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = run_timestamp_backfill(spark, legacy, f"{scratch}/legacy").selectExpr(
            "date_format(ingestion_time, 'yyyy-MM-dd HH:mm XXX') AS shown"
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.shown == "2026-03-13 12:49 -03:00"


def test_backfill_with_null_time_writes_nothing(spark, scratch):
    legacy = spark.createDataFrame([(1, "a", "{}", None, dt.datetime(2026, 3, 13, 15, 49))], BRONZE_LEGACY)
    with pytest.raises(Exception):
        run_timestamp_backfill(spark, legacy, f"{scratch}/legacy")
    assert current_version(spark, f"{scratch}/legacy") is None


def test_fetch_lands_every_location(spark):
    # A made-up service: answers every request with the variables it was asked for.
    def service(params):
        return 200, '{"hourly": {"time": [], "asked": "%s"}}' % params["hourly"]

    locs = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "city string, lat double, lon double")
    landed = fetch_payloads(locs, service, run_id=9, run_time=dt.datetime(2026, 4, 1, tzinfo=UTC), concurrency=2).collect()
    assert sorted(r.city for r in landed) == ["a", "b"]
    assert all(r.status_code == 200 and "temperature_2m" in r.body and r.run_id == 9 for r in landed)
