"""Stored layers, publishing with failures, and streams that stop and restart."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from fixture import hand_bronze, hand_rows
from isohyet.functions.frames import with_positions
from isohyet.functions.json_text import is_json, is_json_object
from isohyet.operators import layers
from isohyet.plans.storage import (
    append_load,
    leftover_stagings,
    load_paths,
    read_current,
    recorded_schema,
    replace_table,
    single_machine_folder,
)
from isohyet.schemas import BRONZE, GOLD_COLUMNS, SILVER_COLUMNS
from isohyet.streaming import layers as stream_layers
from isohyet.streaming import merges
from isohyet.streaming.sources import stream_table


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_are_whole_at_any_width_and_plan(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(0, 300_000, 1, 16).select(
            (F.col("id") * 7919 % 300_007).alias("k"),
            F.when(F.col("id") % 40 > 0, F.col("id") % 40).alias("g"),
            F.repeat(F.lit("wide"), 60).alias("text"),
        )
        numbered = with_positions(df, ["g"], [F.col("g").desc_nulls_first()], [F.col("k").asc()])
        got = numbered.select("g", "k", "position").toPandas().sort_values("position")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got.position.tolist() == list(range(1, 300_001))
    expected = got.sort_values(["g", "k"], ascending=[False, True], na_position="first")
    assert expected.position.tolist() == got.position.tolist()


def test_append_refuses_a_copy_of_another_length(spark, scratch):
    with pytest.raises(ValueError):
        append_load(spark, spark.range(3), f"{scratch}/loads", expected_rows=4)
    assert load_paths(spark, f"{scratch}/loads") == []


def test_clusters_need_a_shared_work_folder():
    assert single_machine_folder("local[4]")
    for master in ("yarn", "local-cluster[2,1,1024]", "spark://host:7077"):
        with pytest.raises(ValueError):
            single_machine_folder(master)


def test_whole_text_json_checks(spark):
    # Bodies made up for this test.
    bodies = ['{"a": 1}', ' {"a": 1, "a": 2}\n', '{"a": 1} trailing <html>', '{"a": 1}{"b": 2}', "[1]", '{"a": NaN}', "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = df.select("i", is_json_object("body").alias("object"), is_json("body").alias("json")).orderBy("i").collect()
    assert [r.object for r in got] == [True, True, False, False, False, False, False, False]
    assert [r.json for r in got] == [True, True, False, False, True, False, False, False]


def test_failed_copy_leaves_live_table(spark, scratch):
    table = f"{scratch}/t"
    replace_table(spark, spark.range(3), table)
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(spark, failing, table)
    assert read_current(spark, table).count() == 3
    assert leftover_stagings(spark, table) == []
    replace_table(spark, spark.range(4), table)
    assert read_current(spark, table).count() == 4


def test_non_null_columns_are_enforced(spark, scratch):
    df = spark.createDataFrame([(1,), (None,)], "x long")
    with pytest.raises(ValueError):
        replace_table(spark, df, f"{scratch}/n", ["x"])
    _, rows = replace_table(spark, df.where("x is not null"), f"{scratch}/n", ["x"])
    assert rows == 1
    assert recorded_schema(spark, f"{scratch}/n")["x"].nullable is False


def split_bronze(spark, folder, rows):
    """Append each bronze row to ``folder`` as its own Parquet file, so a stream sees several batches."""
    for row in rows:
        spark.createDataFrame([row], BRONZE).coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_restarts(spark, scratch):
    rows = hand_rows()
    source = f"{scratch}/bronze"
    # arrive out of order: newest payloads first, then the older ones after a restart
    split_bronze(spark, source, [rows[3], rows[4], rows[5]])
    expected_silver = rows_of(layers.silver_hourly_history(hand_bronze(spark)).collect())
    expected_gold = rows_of(layers.gold_daily_history(hand_bronze(spark)).collect())
    expected_current = rows_of(layers.silver_hourly_current(hand_bronze(spark)).collect())

    def run_all():
        stream = lambda: stream_table(spark, source, BRONZE, files_per_batch=1)
        stream_layers.start_silver_history_stream(stream(), f"{scratch}/silver", f"{scratch}/c1").awaitTermination()
        stream_layers.start_gold_history_stream(stream(), f"{scratch}/gold", f"{scratch}/c2").awaitTermination()
        merges.start_latest_daily_merge(stream(), f"{scratch}/daily", f"{scratch}/c3").awaitTermination()
        merges.start_current_hourly_merge(stream(), f"{scratch}/current", f"{scratch}/c4").awaitTermination()

    run_all()
    split_bronze(spark, source, [rows[0], rows[1], rows[2]])
    run_all()
    run_all()  # a restart with nothing new changes nothing

    assert rows_of(stream_layers.read_silver_history(spark, f"{scratch}/silver").collect()) == expected_silver
    assert rows_of(stream_layers.read_gold_history(spark, f"{scratch}/gold").select(*GOLD_COLUMNS).collect()) == expected_gold
    assert rows_of(read_current(spark, f"{scratch}/current").select(*SILVER_COLUMNS).collect()) == expected_current
    daily = {(r.city, str(r.day)): r.bronze_record_id for r in merges.read_latest_daily(spark, f"{scratch}/daily").collect()}
    assert daily == {("a", "2026-03-01"): 1, ("a", "2026-03-02"): 4, ("a", "2026-03-04"): 4, ("b", "2026-03-01"): 2}
