"""Plan shapes that the jobs rely on at scale, checked on the hand fixture."""

import pytest

from fixture import hand_bronze, hand_labels, hand_requests
from isohyet.operators import analytics, layers, selections


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def bronze(spark):
    return hand_bronze(spark)


def test_no_job_funnels_rows_into_one_partition(spark, bronze):
    gold = layers.gold_daily_history(bronze)
    views = selections.request_daily_views(gold, hand_labels(spark), hand_requests(spark))
    frames = [
        layers.silver_hourly_history(bronze),
        layers.gold_daily_current(bronze),
        analytics.gold_listing(layers.gold_daily_current(bronze)),
        analytics.late_arrivals(bronze),
        analytics.city_freshness(bronze),
        selections.city_ranking(selections.city_period_summary(views), hand_requests(spark)),
        selections.city_cards(views, hand_requests(spark)),
    ]
    for df in frames:
        lines = executed_plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # only partial aggregate states (one row per map task) may meet in one task
                assert "HashAggregate" in lines[i + 1], "\n".join(lines)
        assert "NestedLoopJoin" not in "\n".join(lines)


def test_typed_layers_use_no_python(spark, bronze):
    for df in [layers.silver_hourly_history(bronze), layers.gold_daily_history(bronze), analytics.late_arrivals(bronze)]:
        plan = executed_plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
