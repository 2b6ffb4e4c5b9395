"""Resampling, weighted fits and the agreement of two labellings against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskbook.operators import kmeans as km
from riskbook.plans import segmentation as sg
from riskbook.plans import stability


def test_a_resample_draws_as_many_lines_and_not_by_partition(spark):
    lines = spark.range(3, 1003).withColumnRenamed("id", "line_no")
    found = [{r.line_no: (r.a, r.b) for r in stability.resampled(lines.repartition(n), {"a": 1, "b": 2}).collect()}
             for n in (1, 6)]
    assert found[0] == found[1] and len(found[0]) == 1000
    for at in (0, 1):
        times = Counter(v[at] for v in found[0].values())
        assert sum(k * n for k, n in times.items()) == 1000
        assert 300 < times[0] < 440  # about one line in e is never drawn
    assert stability.resampled(lines.limit(0), {"a": 1}).count() == 0


def test_each_of_many_draws_is_counted_apart(spark):
    lines = spark.range(200).withColumnRenamed("id", "line_no")
    seeds = {f"d{i}": i for i in range(13)}
    together = {r.line_no: r.asDict() for r in stability.resampled(lines, seeds).collect()}
    for name in ("d0", "d9", "d10", "d12"):
        alone = {r.line_no: r[name] for r in stability.resampled(lines, {name: seeds[name]}).collect()}
        assert {n: r[name] for n, r in together.items()} == alone and sum(alone.values()) == 200


def test_weights_count_like_repeated_rows(spark):
    random = np.random.default_rng(8)
    points = np.concatenate([random.normal(size=(80, 2)), random.normal(size=(50, 2)) + 6])
    times = random.integers(0, 4, len(points))
    once = [(i, *map(float, p), int(w)) for i, (p, w) in enumerate(zip(points, times))]
    repeated = [row[:3] for row in once for _ in range(row[3])]
    weighted = km.fit_weighted(spark.createDataFrame(once, "line_no long, x double, y double, w long"),
                               ["x", "y"], 2, {"w": 5}, n_starts=4)["w"]
    plain = km.fit_kmeans(spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(repeated)],
                                                "line_no long, x double, y double"), ["x", "y"], ks=[2], n_starts=4)[2]
    np.testing.assert_allclose(sorted(weighted.centroids), sorted(plain.centroids), rtol=1e-9)
    assert sorted(weighted.sizes) == sorted(plain.sizes) and weighted.inertia == pytest.approx(plain.inertia)


def test_agreement_equals_counting_all_pairs(spark):
    random = np.random.default_rng(3)
    runs = {1: (random.integers(0, 3, 60), random.integers(0, 4, 60)), 2: (np.zeros(9, int), np.zeros(9, int)),
            3: (np.arange(12) % 3, (np.arange(12) + 1) % 3)}
    rows = [(run, a, b, n) for run, (x, y) in runs.items() for (a, b), n in Counter(zip(x.tolist(), y.tolist())).items()]
    found = stability.adjusted_rand(spark.createDataFrame(rows, "run int, a int, b int, n long"), "run", "a", "b", "n")
    for row in found.collect():
        x, y = runs[row.run]
        pairs = [(x[i] == x[j], y[i] == y[j]) for i, j in combinations(range(len(x)), 2)]
        both, a, b = (sum(map(f, pairs)) for f in (all, lambda p: p[0], lambda p: p[1]))
        chance = a * b / len(pairs)
        spread = (a + b) / 2 - chance
        assert row.adjusted_rand == pytest.approx((both - chance) / spread if spread else 1.0)


def test_refits_label_every_line(spark, small_dir):
    found = stability.segment_stability(spark, small_dir).collect()
    sizes = {r.cluster: r.n_lines for r in sg.segment_sizes(spark, small_dir).collect()}
    assert {r.run for r in found} == set(range(1, 11))
    for run in range(1, 11):
        rows = [r for r in found if r.run == run]
        assert len({r.adjusted_rand for r in rows}) == 1 and -1 <= rows[0].adjusted_rand <= 1
        assert {c: sum(r.n_lines for r in rows if r.cluster == c) for c in sizes} == sizes
