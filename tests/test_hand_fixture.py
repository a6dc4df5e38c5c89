"""Expected results on the hand fixture, worked out from the rules each job states."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pytest

from fixture import hand_bronze, hand_labels, hand_requests
from isohyet.functions import payload_text
from isohyet.operators import analytics, layers, quality, selections
from isohyet.operators.layers import silver_hourly_history


def by_key(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.fixture(scope="module")
def bronze(spark):
    return hand_bronze(spark)


def test_layer_row_counts(bronze):
    assert layers.silver_hourly_history(bronze).count() == 9
    assert layers.silver_hourly_current(bronze).count() == 4
    assert layers.gold_daily_history(bronze).count() == 6
    assert layers.gold_daily_current(bronze).count() == 3


def test_ragged_lists(bronze):
    rows = layers.silver_hourly_history(bronze).where("bronze_record_id = 2").orderBy("record_time").collect()
    assert [r.temperature_2m for r in rows] == [Decimal("10"), None]
    assert [r.precipitation for r in rows] == [None, None]
    assert [r.et0_fao_evapotranspiration for r in rows] == [Decimal("1"), Decimal("1")]


def test_latest_run_per_city_skips_empty_newest_payload(bronze):
    latest = {r.city: r.bronze_record_id for r in layers.latest_run_per_city(layers.ingestion_runs(bronze)).collect()}
    assert latest == {"a": 4, "b": 2}


def test_selection_summaries(spark, bronze):
    views = selections.request_daily_views(layers.gold_daily_history(bronze), hand_labels(spark), hand_requests(spark))
    summary = by_key(selections.city_period_summary(views).collect(), "city")
    assert summary["a"].avg_temp == pytest.approx(19.1667, abs=1e-4)
    assert (summary["a"].max_temp, summary["a"].total_precipitation, summary["a"].total_et0_fao_evapotranspiration) == (22, 3, 11)
    assert (summary["b"].avg_temp, summary["b"].max_temp, summary["b"].total_precipitation, summary["b"].total_et0_fao_evapotranspiration) == (10, 10, 0, 2)

    kpi = selections.overview_kpis(views, hand_requests(spark)).collect()
    assert len(kpi) == 1
    k = kpi[0]
    assert (k.last_day, k.avg_temp_last_day, k.total_precipitation, k.avg_et0_last_day, k.avg_wind_speed_10m) == (
        dt.date(2026, 3, 4), 19.5, 3.0, None, None)
    assert k.cities_selected == 3

    cards = by_key(selections.city_cards(views, hand_requests(spark)).collect(), "request_id", "city")
    assert len(cards) == 3
    a = cards[(1, "a")]
    assert (a.avg_temp, a.avg_temp_change, a.latest_max_temp, a.total_precipitation, a.latest_et0) == (19.5, 2.5, 19.5, 3.0, None)
    b = cards[(1, "b")]
    assert (b.avg_temp, b.avg_temp_change, b.latest_max_temp, b.total_precipitation, b.latest_et0) == (10, None, 10, 0, 2)
    c = cards[(1, "c")]
    assert all(c[f] is None for f in ["latest_day", "avg_temp", "avg_temp_change", "latest_max_temp", "total_precipitation", "latest_et0"])

    ranking = selections.city_ranking(selections.city_period_summary(views), hand_requests(spark)).orderBy("position").collect()
    assert [(r.position, r.city, r.value_label) for r in ranking] == [(1, "a", "19.2°C"), (2, "b", "10.0°C")]


def test_last_ingestion_of_nothing(spark, bronze):
    stamp = analytics.last_ingestion(layers.gold_daily_current(bronze).limit(0)).first()
    assert stamp.last_ingestion_time is None and stamp.last_ingestion == "—"


def test_counts_per_city(bronze):
    assert {r.city: r.rows for r in analytics.bronze_rows_per_city(bronze).collect()} == {"a": 3, "b": 2, "c": 1}
    runs = layers.ingestion_runs(bronze)
    assert {r.city: r.ingestions for r in analytics.ingestions_per_city(runs).collect()} == {"a": 3, "b": 1}


def test_clean_fixture_passes_quality(spark, bronze):
    frames = {
        "silver_hourly_history": layers.silver_hourly_history(bronze),
        "silver_hourly_current": layers.silver_hourly_current(bronze),
        "gold_daily_history": layers.gold_daily_history(bronze),
        "gold_daily_current": layers.gold_daily_current(bronze),
    }
    results = quality.quality_tests(frames).collect()
    assert len(results) == 18 and all(r.passed for r in results)


def test_repeated_hour_fails_both_uniqueness_checks(spark):
    bronze = hand_bronze(
        spark,
        id4={"time": ["2026-03-02T00:00", "2026-03-02T00:00"], "temperature_2m": [17, 18]},
    )
    hist = quality.duplicate_history_hours(bronze).collect()
    cur = quality.duplicate_current_hours(layers.silver_hourly_current(bronze)).collect()
    assert [(r.bronze_record_id, r.total_rows) for r in hist] == [(4, 2)]
    assert [(r.city, r.total_rows) for r in cur] == [("a", 2)]


def test_null_hour_groups_as_null_day(spark):
    bronze = hand_bronze(spark, id4={"time": ["2026-03-02T00:00", None], "temperature_2m": [17, 18]})
    gold = layers.gold_daily_history(bronze).where("bronze_record_id = 4").collect()
    assert sorted((r.day is None, r.avg_temp) for r in gold) == [(False, 17.0), (True, 18.0)]
    frames = {
        "silver_hourly_history": layers.silver_hourly_history(bronze),
        "silver_hourly_current": layers.silver_hourly_current(bronze),
        "gold_daily_history": layers.gold_daily_history(bronze),
        "gold_daily_current": layers.gold_daily_current(bronze),
    }
    failed = {r.test for r in quality.quality_tests(frames).collect() if not r.passed}
    assert failed == {
        "not_null__silver_hourly_history__record_time",
        "not_null__silver_hourly_current__record_time",
        "not_null__gold_daily_history__day",
        "not_null__gold_daily_current__day",
    }


# Deliberately broken hour lists, made up for the test.
@pytest.mark.parametrize(
    "hourly",
    [
        {"time": ["2026-03-02T00:00"], "temperature_2m": ["x"]},
        {"time": 5},
        {"time": ["not a time"]},
    ],
)
def test_bad_payload_fails_the_job(spark, hourly):
    bronze = hand_bronze(spark, id4=hourly)
    with pytest.raises(Exception):
        silver_hourly_history(bronze).write.format("noop").mode("overwrite").save()


def test_payload_series_keeps_text_as_written(spark):
    # A made-up payload whose numbers carry trailing zeros and a numeric string.
    bronze = spark.createDataFrame(
        [(1, "a", '{"hourly": {"time": ["2026-03-02T00:00"], "vapour_pressure_deficit": [0.40, null, "1.50"]}}', None, None)],
        "id bigint, city string, raw_json string, ingestion_time timestamp, created_at timestamp",
    )
    row = layers.payload_series(bronze).first()
    assert row.vapour_pressure_deficit == ["0.40", None, "1.50"]
    assert row.temperature_2m is None and row.time == ["2026-03-02T00:00"]


def test_payload_lists_are_decoded_a_few_at_a_time():
    # Made-up payloads, in one batch of about 6 MB.
    bodies = [json.dumps({"hourly": {"time": [f"{i}"] * 400}}) for i in range(2000)] + [None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(2001)), "body": bodies})
    parts = list(payload_text.decoded_batches(iter([batch]), "body"))
    longest = 2 * payload_text.DECODED_BYTES // len(bodies[0])
    assert len(parts) > 3 and max(p.num_rows for p in parts) < longest
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["id"] for r in rows] == list(range(2001))
    assert all(r["time"] == [str(r["id"])] * 400 for r in rows[:-1]) and rows[-1]["time"] is None


def test_payload_shape_audit(spark):
    bronze = hand_bronze(spark, id4={"time": ["2026-03-02T00:00", "2026-03-02T00:00", None], "temperature_2m": [1, 2, 3, 4]})
    rows = by_key(quality.payload_shape_audit(bronze).collect(), "bronze_record_id")
    r4 = rows[4]
    assert (r4.n_hours, r4.null_hours, r4.repeated_hours, r4.missing_measures, r4.long_measures) == (3, 1, 1, 7, 1)
    r2 = rows[2]
    assert (r2.short_measures, r2.long_measures, r2.missing_measures) == (1, 1, 6)
    assert rows[6].has_hourly is False and rows[6].n_hours == 0
    assert rows[5].has_hourly is True and rows[5].n_hours == 0


def test_results_do_not_depend_on_session_zone(spark, bronze):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        stamp = analytics.last_ingestion(layers.gold_daily_current(bronze)).first().last_ingestion
        days = sorted(r.day for r in layers.gold_daily_history(bronze).select("day").distinct().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stamp == "02/03/2026 00:00"
    assert days == [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 4)]


def test_gold_listing_positions(spark, bronze):
    rows = analytics.gold_listing(layers.gold_daily_current(bronze)).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3]
    assert [(r.city, r.day) for r in rows] == [
        ("a", dt.date(2026, 3, 4)),
        ("a", dt.date(2026, 3, 2)),
        ("b", dt.date(2026, 3, 1)),
    ]


def test_city_card_text(spark, bronze):
    views = selections.request_daily_views(layers.gold_daily_history(bronze), hand_labels(spark), hand_requests(spark))
    cards = by_key(selections.city_card_text(selections.city_cards(views, hand_requests(spark))).collect(), "city")
    assert (cards["a"].avg_temp, cards["a"].avg_temp_change, cards["a"].latest_et0) == ("19.5 °C", "+2.5 °C", "—")
    assert (cards["b"].avg_temp_change, cards["b"].total_precipitation) == ("sem base comparativa", "0.0 mm")
    assert cards["c"].avg_temp == "—" and cards["c"].avg_temp_change == "sem base comparativa"
