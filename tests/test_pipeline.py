"""The gated daily run and the continuous ingest, including reruns and partial arrivals."""

import datetime as dt
import json

from fixture import hand_bronze, hand_rows
from isohyet.plans.ingest import BronzeStore
from isohyet.plans.pipeline import gated_run
from isohyet.plans.storage import read_loads
from isohyet.schemas import API_RESPONSES, BRONZE
from isohyet.streaming.ingest import start_ingest_stream
from isohyet.streaming.sources import stream_table

UTC = dt.timezone.utc
# Made-up landed responses for two fetch runs of cities a and b.
AT1 = dt.datetime(2026, 3, 6, 3, 0, tzinfo=UTC)
AT2 = dt.datetime(2026, 3, 7, 3, 0, tzinfo=UTC)
BODY = json.dumps({"hourly": {"time": ["2026-03-07T00:00"], "temperature_2m": [25]}})


def landed(spark, rows):
    return spark.createDataFrame(rows, API_RESPONSES)


def test_gated_run_publishes_once_and_reruns_cleanly(spark, scratch):
    responses = landed(spark, [(10, "a", AT1, 0.0, 0.0, 200, BODY, AT1), (10, "b", AT1, 0.0, 0.0, 200, BODY, AT1)])
    store = BronzeStore(hand_bronze(spark), f"{scratch}/loads")
    first = {r.relation: r.row_count for r in gated_run(spark, responses, store, f"{scratch}/work", f"{scratch}/pub").collect()}
    assert first["bronze_forecasts"] == 8
    second = {r.relation: r.row_count for r in gated_run(spark, responses, store, f"{scratch}/work", f"{scratch}/pub").collect()}
    assert second == first
    assert store.frame(spark).count() == 8


def test_failed_check_blocks_publish_but_keeps_ingest(spark, scratch):
    repeated = json.dumps({"hourly": {"time": ["2026-03-07T00:00", "2026-03-07T00:00"], "temperature_2m": [1, 2]}})
    responses = landed(spark, [(11, "a", AT1, 0.0, 0.0, 200, repeated, AT1)])
    store = BronzeStore(hand_bronze(spark), f"{scratch}/loads")
    published = gated_run(spark, responses, store, f"{scratch}/work", f"{scratch}/pub").collect()
    assert published == []
    assert store.frame(spark).count() == 7


def test_ingest_stream_holds_a_run_until_complete(spark, scratch):
    rows = [
        (20, "a", AT1, 0.0, 0.0, 200, BODY, AT1),
        (20, "b", AT1, 0.0, 0.0, 200, BODY, AT1),
        (21, "a", AT2, 0.0, 0.0, 500, "", AT2),
        (21, "b", AT2, 0.0, 0.0, 200, BODY, AT2),
    ]
    expected = landed(spark, rows)
    source = f"{scratch}/landed"
    store = BronzeStore(spark.createDataFrame(hand_rows(), BRONZE), f"{scratch}/loads")

    def run():
        stream = stream_table(spark, source, API_RESPONSES, files_per_batch=1)
        start_ingest_stream(stream, expected, store, f"{scratch}/landing", f"{scratch}/quarantine", f"{scratch}/ckpt").awaitTermination()

    landed(spark, [rows[0], rows[0]]).coalesce(1).write.mode("append").parquet(source)
    run()
    assert read_loads(spark, store.loads, BRONZE).count() == 0
    landed(spark, [rows[1], rows[2]]).coalesce(1).write.mode("append").parquet(source)
    run()
    landed(spark, [rows[3]]).coalesce(1).write.mode("append").parquet(source)
    run()
    run()
    appended = read_loads(spark, store.loads, BRONZE).collect()
    assert sorted(r.city for r in appended) == ["a", "b"]
    assert all(r.ingestion_time == AT1.replace(tzinfo=None) or r.ingestion_time.replace(tzinfo=UTC) == AT1 for r in appended)
    assert all(r.id > 6 for r in appended)
    quarantined = read_loads(spark, f"{scratch}/quarantine", spark.createDataFrame([], "run_id long").schema)
    assert {r.run_id for r in quarantined.select("run_id").collect()} == {21}
