"""Rules cover every line once and name the segment that holds most of their lines."""

import pytest
from pyspark.sql import functions as F

from riskbook.domain import FEATURES
from riskbook.plans import rules
from riskbook.plans import segmentation as sg


def test_rules_find_the_bounds_of_made_up_clusters(spark):
    lines = spark.range(4000).select((F.col("id") % 100).cast("double").alias("a"),
                                     F.floor(F.col("id") / 100).cast("double").alias("b"))
    lines = lines.withColumn("cluster", F.when(F.col("a") > 60, 2).when(F.col("b") > 9, 0).otherwise(1))
    rows = rules.explain_clusters(lines, ("a", "b")).collect()
    found = {(r.cluster, r.feature): (r.desde, r.hasta, r.n_lines, r.n_match) for r in rows}
    assert len(rows) == 6 and all(r.n_lines == r.n_match for r in rows)
    assert sum(r.n_lines for r in rows if r.feature == "a") == 4000
    low, high, *_ = found[2, "a"]
    assert 60 <= low < 61 and high is None
    assert 9 <= found[0, "b"][0] < 10 and 9 <= found[1, "b"][1] < 10


def test_one_cluster_and_no_lines(spark):
    lines = spark.createDataFrame([(0, 1.0), (0, 2.0)], "cluster int, a double")
    assert [tuple(r) for r in rules.explain_clusters(lines, ("a",)).collect()] == [(1, "a", 0, None, None, 2, 2)]
    assert rules.explain_clusters(lines.limit(0), ("a",)).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_segment_rules_keep_their_laws(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = {}
    for r in rules.explain_segments(spark, data).collect():
        found.setdefault((r.regla, r.cluster, r.n_lines, r.n_match), {})[r.feature] = (r.desde, r.hasta)
    medians = {r.feature: r["median"] for r in sg.feature_medians(spark, data).collect()}
    clusters = {r.line_no: r.cluster for r in sg.assign_risk_segments(spark, data).select("line_no", "cluster").collect()}
    lines = [(clusters[r.line_no], {c: medians[c] if r[c] is None else r[c] for c in FEATURES})
             for r in sg.loan_feature_matrix(spark, data).collect()]
    assert len(found) <= 8 and all(set(bounds) == set(FEATURES) for bounds in found.values())
    covered = matched = 0
    for (_, named, n_lines, n_match), bounds in found.items():
        met = [cluster for cluster, line in lines if all(
            (low is None or line[c] > low) and (high is None or line[c] <= high) for c, (low, high) in bounds.items())]
        assert (len(met), met.count(named)) == (n_lines, n_match)
        assert n_match == max(map(met.count, set(met)))
        covered, matched = covered + n_lines, matched + n_match
    assert covered == len(lines) and matched >= 0.99 * len(lines)
    sizes = [cluster for cluster, _ in lines]
    assert {c for c in set(sizes) if sizes.count(c) >= 0.01 * len(lines)} <= {named for _, named, _, _ in found}
