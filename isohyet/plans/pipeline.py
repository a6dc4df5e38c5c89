"""The daily gated run: ingest, derive, check, and publish only when every check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.quality import quality_tests
from isohyet.plans.build import update_layers
from isohyet.plans.ingest import BronzeStore, run_daily_ingest
from isohyet.plans.publish import publish_snapshot

PUBLISHED = "relation string, row_count bigint"


def gated_run(
    spark: SparkSession,
    responses: DataFrame,
    store: BronzeStore,
    work: str,
    target: str,
) -> DataFrame:
    """Run one day end to end and return what was published (no rows when a check fails).

    1. Append accepted landed runs to bronze (skipping runs already appended).
    2. Bring the four layers up to date; only payloads of new loads are parsed.
    3. Run the eighteen assertions on the stored layers; only their verdicts, eighteen
       rows, reach the driver.
    4. Publish bronze and the layers only if every assertion passed. A failed check
       blocks publishing but keeps the ingested rows.

    Every stage is safe to repeat, so rerunning after a stop at any stage ends in the
    same state without appending a run twice.
    """
    run_daily_ingest(spark, responses, store, f"{work}/quarantine")
    layers = update_layers(spark, store.parts(spark), f"{work}/layers")
    verdicts = quality_tests(layers).collect()
    if not all(row["passed"] for row in verdicts):
        return spark.createDataFrame([], PUBLISHED)
    return publish_snapshot(spark, {"bronze_forecasts": store.frame(spark), **layers}, target)
