"""Jobs over a record that grows: incremental layers, the legacy takeover, change reports and outages."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from isohyet import jobs
from isohyet.operators import irrigation, layers, locations
from isohyet.plans.ingest import BronzeStore, run_legacy_takeover
from isohyet.plans.storage import read_current, replace_table
from isohyet.schemas import BRONZE, BRONZE_LEGACY

DAY = dt.date(2026, 3, 1)


def at(day, hour=3):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def body(days, et0=6):
    """A made-up payload with one hour on each of ``days`` of March 2026."""
    return json.dumps({"hourly": {"time": [f"2026-03-{d:02}T12:00" for d in days], "et0_fao_evapotranspiration": [et0] * len(days)}})


def test_legacy_payloads_enter_once(spark, scratch):
    naive = lambda day: dt.datetime(2026, 2, day, 3)
    legacy = spark.createDataFrame([(1001, "a", body([1, 20]), naive(1), naive(1))], BRONZE_LEGACY)
    raw = spark.createDataFrame([(2001, "a", body([1], et0=1), at(1), at(1))], BRONZE)
    store = BronzeStore(raw, f"{scratch}/loads")
    for _ in range(2):
        rows = run_legacy_takeover(spark, legacy, store, f"{scratch}/layers").orderBy("day").collect()
        assert [(r.day.day, r.bronze_record_id, r.from_legacy) for r in rows] == [(1, 2001, False), (20, 1001, True)]
        assert store.frame(spark).count() == 2
    broken = spark.createDataFrame([(1002, "a", body([2]), None, naive(1))], BRONZE_LEGACY)
    with pytest.raises(Exception, match="legacy row without"):
        run_legacy_takeover(spark, broken, store, f"{scratch}/layers")
    assert store.frame(spark).count() == 2


def test_outages_equal_a_day_by_day_look(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    configs = jobs.read_table(spark, tables, "location_configs")
    documents = [(r.deployment, r.submitted_at, r.config_id, {e.city for e in r.entries}) for r in locations.valid_documents(configs).collect()]
    fetched = {(r.city, r.ingestion_time.date()) for r in jobs.read_bronze(spark, tables).select("city", "ingestion_time").collect()}
    day, last = min(d for _, d in fetched), max(d for _, d in fetched)
    missed = set()
    while day <= last:
        in_force = {}
        for deployment, submitted, number, cities in sorted(documents, key=lambda d: d[1:3]):
            if submitted < dt.datetime.combine(day, dt.time()):
                in_force[deployment] = cities
        missed |= {(c, day) for cities in in_force.values() for c in cities if (c, day) not in fetched}
        day += dt.timedelta(days=1)
    found = jobs.fetch_outages(spark, tables).collect()
    covered = [(r.city, r.first_date + dt.timedelta(days=i)) for r in found for i in range(r.days)]
    assert len(covered) == len(set(covered)) and set(covered) == missed
    for r in found:
        assert r.last_date - r.first_date == dt.timedelta(days=r.days - 1)
        assert not {(r.city, r.first_date - dt.timedelta(days=1)), (r.city, r.last_date + dt.timedelta(days=1))} & missed


def test_nulls_and_missing_days_end_a_spell(spark):
    figures = [(1, 3, 1), (2, 4, 1), (3, None, 0), (4, 2, 1), (6, 5, 0), (7, 2, 2), (8, 9, None)]
    exact = lambda x: None if x is None else Decimal(x)
    rows = [("a", DAY + dt.timedelta(days=d), exact(et0), exact(rain)) for d, et0, rain in figures]
    schema = "city string, day date, total_et0_fao_evapotranspiration decimal(28,6), total_precipitation decimal(28,6)"
    found = irrigation.water_deficit_spells(spark.createDataFrame(rows, schema)).orderBy("first_day").collect()
    assert [((r.first_day - DAY).days, (r.last_day - DAY).days, r.days, int(r.deficit)) for r in found] == [(1, 2, 2, 5), (4, 4, 1, 1), (6, 6, 1, 5)]


def test_extra_variables_of_any_name_are_read(spark):
    # Bodies made up for this test: quoted numbers, nulls, short lists and values that are no lists.
    hourly = {"time": ["2026-03-01T00:00", None, "2026-03-01T00:00"], "rain": ["1.5", None], "x'y.z": [2, 3, 4, 5], "note": "none", "gone": None, "temperature_2m": [1]}
    bodies = [json.dumps({"hourly": hourly, "hourly_units": {"rain": "mm"}}), json.dumps({"hourly": {"rain": [1]}}), "{}", json.dumps({"hourly": None})]
    bronze = spark.createDataFrame([(i, "a", b, at(1), at(1)) for i, b in enumerate(bodies)], BRONZE)
    found = layers.extra_hourly_series(bronze).collect()
    values = {(r.variable, r.unit): [] for r in found}
    for r in found:
        values[r.variable, r.unit].append(None if r.value is None else float(r.value))
    assert values == {("rain", "mm"): [1.5, None, None], ("x'y.z", None): [2.0, 3.0, 4.0]}
    wrong = spark.createDataFrame([(1, "a", json.dumps({"hourly": {"time": ["2026-03-01T00:00"], "rain": ["much"]}}), at(1), at(1))], BRONZE)
    with pytest.raises(Exception):
        layers.extra_hourly_series(wrong).collect()


def test_next_copy_takes_the_place_of_a_leftover(spark, scratch):
    spark.range(9).write.parquet(f"{scratch}/t/_staging")
    replace_table(spark, spark.range(2), f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").count() == 2
    assert not os.path.exists(f"{scratch}/t/_staging")


@pytest.mark.parametrize("job", ["duplicate_history_hours", "hourly_gaps"])
def test_hours_of_a_payload_are_compared_without_a_shuffle(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", ["day_completeness", "forecast_revisions"])
def test_hours_are_summed_up_before_the_shuffle(spark, sf001, job):
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Counting distinct values would group by them first, in a third and a fourth aggregation.
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
