"""Joins of the book with a table of one row per key, under hot and missing keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskbook.operators.joins import left_join

SPLITTING = {  # small sizes, so that a test's rows count as skewed
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def splitting(spark):
    before = {name: spark.conf.get(name, None) for name in SPLITTING}
    for name, value in SPLITTING.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_hot_key_is_spread_over_tasks(spark, splitting):
    """A third of the lines hold one key, another third none."""
    lines = spark.range(0, 90_000, 1, 12).select(
        F.col("id").alias("line_no"), F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 5000)
        .alias("debtor"))
    features = lines.where("debtor is not null").groupBy("debtor").agg(F.count("*").alias("n"))
    found = left_join(lines, features, "debtor").withColumn("task", F.spark_partition_id()).collect()
    tasks = Counter(r.task for r in found)
    assert len(found) == 90_000
    assert max(tasks.values()) <= 15_000  # the hot key alone has 30,000
    counts = Counter(r.debtor for r in found if r.debtor is not None)
    assert all(r.n == counts.get(r.debtor) for r in found)
