"""Jobs write the models and tables behind their results, and these give the same results again."""

import glob
import os

import pytest
from pyspark.ml import PipelineModel
from orchard.plans import cards, shopping


@pytest.fixture
def output(spark, tmp_dir):
    spark.conf.set("spark.orchard.output.dir", tmp_dir)
    yield lambda name: glob.glob(os.path.join(tmp_dir, f"{name}-*"))[0]
    spark.conf.unset("spark.orchard.output.dir")


def test_fraud_threshold(spark, small, output):
    rows = cards.fraud_detection(spark, small).collect()
    threshold = spark.read.parquet(output("fraud-threshold")).first()[0]
    assert all(r.flagged == (r.score >= threshold) for r in rows)
    assert len(PipelineModel.load(output("fraud-model")).stages) == 2


def test_cluster_centres(spark, small, output):
    assigned = cards.card_kmeans(spark, small)
    assert {r.cluster for r in assigned.select("cluster").distinct().collect()} <= {
        r.cluster for r in spark.read.parquet(output("card-centres")).collect()}


def test_behaviour_log_is_kept_by_day(spark, small, output):
    rows = shopping.behavior_log_ingest(spark, small)
    days = {str(r.day) for r in rows.select("day").distinct().collect()}
    assert {n.removeprefix("day=") for n in os.listdir(output("behavior-log")) if n.startswith("day=")} == days
