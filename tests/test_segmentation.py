import numpy as np
import pytest

from riskbook.operators import kmeans as km
from riskbook.plans import segmentation as sg

from .helpers import assert_same_rows, duck

FEATURE_QUERIES = [
    (sg.loan_feature_matrix, sg.LOAN_FEATURE_MATRIX_SQL),
    (sg.feature_null_counts, sg.FEATURE_NULL_COUNTS_SQL),
    (sg.feature_medians, sg.FEATURE_MEDIANS_SQL),
    (sg.winsor_bounds, sg.WINSOR_BOUNDS_SQL),
    (sg.robust_scale_stats, sg.ROBUST_SCALE_STATS_SQL),
    (sg.prepared_features, sg.PREPARED_FEATURES_SQL),
    (sg.scaled_feature_means, sg.SCALED_FEATURE_MEANS_SQL),
]


@pytest.mark.parametrize("fn,sql", FEATURE_QUERIES, ids=[f.__name__ for f, _ in FEATURE_QUERIES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_feature_query_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, data_dir), duck(sql, data_dir), rel=1e-9)


def _blobs(spark, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.concatenate([c + rng.normal(scale=0.7, size=(150, 2)) for c in centres])
    # Repeated rows, as the extracts carry them.
    pts = np.concatenate([pts, pts[:20]])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "line_no long, x double, y double"), pts, centres


def test_kmeans_reaches_a_lloyd_fixed_point(spark):
    df, pts, centres = _blobs(spark)
    model = km.fit_kmeans(df, ["x", "y"], ks=[3], n_starts=4, seed=11, max_iter=100)[3]
    cents = np.array(model.centroids)
    d2 = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    labels = d2.argmin(axis=1)
    # Every centroid is the mean of the rows nearest to it.
    for j in range(3):
        np.testing.assert_allclose(cents[j], pts[labels == j].mean(axis=0), atol=1e-9)
    assert model.inertia == pytest.approx(d2.min(axis=1).sum(), rel=1e-9)
    assert sorted(model.sizes) == sorted(np.bincount(labels, minlength=3).tolist())
    # The three blobs are found.
    for c in centres:
        assert np.sqrt(((cents - c) ** 2).sum(axis=1)).min() < 0.5
    got = km.inertia(df, model).first()[0]
    assert got == pytest.approx(model.inertia, rel=1e-9)


def test_kmeans_is_repeatable_across_partitionings(spark):
    df, _, _ = _blobs(spark, seed=8)
    a = km.fit_kmeans(df.repartition(1), ["x", "y"], ks=[2, 3], n_starts=3, seed=3, max_iter=50)
    b = km.fit_kmeans(df.repartition(7), ["x", "y"], ks=[2, 3], n_starts=3, seed=3, max_iter=50)
    for k in (2, 3):
        np.testing.assert_allclose(np.array(a[k].centroids), np.array(b[k].centroids), atol=1e-9)


def _brute_scores(X, labels):
    n = len(X)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2))
    ks = np.unique(labels)
    sil = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, labels == c].mean() for c in ks if c != labels[i])
        sil[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    cents = np.array([X[labels == c].mean(axis=0) for c in ks])
    spread = np.array([np.sqrt(((X[labels == c] - cents[j]) ** 2).sum(axis=1)).mean()
                       for j, c in enumerate(ks)])
    k = len(ks)
    db = np.mean([max((spread[i] + spread[j]) / np.sqrt(((cents[i] - cents[j]) ** 2).sum())
                      for j in range(k) if j != i) for i in range(k)])
    overall = X.mean(axis=0)
    between = sum((labels == c).sum() * ((cents[j] - overall) ** 2).sum() for j, c in enumerate(ks))
    within = sum(((X[labels == c] - cents[j]) ** 2).sum() for j, c in enumerate(ks))
    ch = (between / (k - 1)) / (within / (n - k))
    return sil, db, ch


def test_kmeans_models_identical_under_any_partitioning(spark):
    """Exact fixed-point sums: the same seed gives bit-identical centroids,
    sizes, iteration counts and chosen starts however the rows are split."""
    df, _, _ = _blobs(spark, seed=5)
    fits = [km.fit_kmeans(df.repartition(n, "line_no"), ["x", "y"], ks=[2, 3, 5], n_starts=4,
                          seed=7, max_iter=60)
            for n in (1, 3, 8)]
    for k in (2, 3, 5):
        first = fits[0][k]
        for other in fits[1:]:
            assert other[k].centroids == first.centroids
            assert other[k].sizes == first.sizes
            assert other[k].iterations == first.iterations
            assert other[k].start == first.start


def test_kmeans_takes_values_of_any_size(spark):
    df, _, _ = _blobs(spark, seed=5)
    large = df.selectExpr("line_no", "x * pow(2D, 60) AS x", "y")
    small = df.selectExpr("line_no", "x", "y * pow(2D, -60) AS y")
    a = km.fit_kmeans(large, ["x", "y"], ks=[2], n_starts=2, seed=7, max_iter=60)[2]
    b = km.fit_kmeans(small, ["x", "y"], ks=[2], n_starts=2, seed=7, max_iter=60)[2]
    assert a.sizes == b.sizes
    np.testing.assert_allclose([c[0] / 2.0 ** 60 for c in a.centroids],
                               [c[0] for c in b.centroids], rtol=1e-9)


def test_exact_parts_reconstruct_values():
    X = np.array([[0.0, -0.0, 1.5, -2.75, 1e-13, 123456789.123, -3.3e13, 2.0 ** -41]])
    a, b = km._exact_parts(X)
    back = a / 2.0 ** km.COARSE_BITS + b / 2.0 ** km.FINE_BITS
    assert np.all(np.abs(back - X) <= 2.0 ** -41 + 1e-18 * np.abs(X))
    assert np.all(np.abs(b) < 2 ** 24)


def test_an_emptied_cluster_moves_to_the_farthest_row(spark):
    rows = [(i, float(x)) for i, x in enumerate([0, 1, 2, 50, 50])]
    df = spark.createDataFrame(rows, "line_no long, x double").repartition(3)
    centroids = {0: [[1.0], [900.0]], 1: [[50.0], [900.0]]}
    stats = km._lloyd_pass(df, ["x"], centroids, [0])
    assert [stats[m][1] for m in (0, 1)] == [{0: 5}, {0: 5}]
    assert km._farthest_rows(df, ["x"], centroids) == {0: [50.0], 1: [0.0]}


def test_a_look_at_the_borders_gives_the_sums_of_a_pass_over_all_lines(spark):
    df, pts, centres = _blobs(spark, seed=9)
    before = {0: (centres + 0.4).tolist(), 1: [[1.0, 1.0], [8.0, 3.0]]}
    near = {m: (np.array(C) + [0.05, -0.03]).tolist() for m, C in before.items()}
    features, shifts = ["x", "y"], [0, 0]
    border = km._border(df, features, before, {0: 0.1, 1: 0.1}, km._lloyd_pass(df, features, before, shifts),
                        shifts, "line_no", {})
    assert 0 < border.lines.count() < len(pts) / 4
    everywhere = km._lloyd_pass(df, features, near, shifts)
    found = border.look(near)
    assert {m: r[:2] for m, r in found.items()} == {m: r[:2] for m, r in everywhere.items()}
    # Centroids that went further need all lines again.
    assert list(border.look({0: near[0], 1: [[1.0, 1.0], [8.0, 3.2]]})) == [0]


def test_a_slow_fit_draws_narrower_borders_inside_wide_ones(spark, monkeypatch):
    pts = np.random.default_rng(4).uniform(size=(4000, 2))  # no groups, so centroids creep
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "line_no long, x double, y double").repartition(2).persist()
    monkeypatch.setattr(km, "SUMMARY_CELLS", 60)
    monkeypatch.setattr(km, "FEW_LINES", 50)
    around, drawn, border = [], [], km._border

    def counted(lines, *rest):
        found = border(lines, *rest)
        around.append(lines.count())
        drawn.append(found.lines.count())
        return found

    monkeypatch.setattr(km, "_border", counted)
    model = km.fit_kmeans(df, ["x", "y"], ks=[5], n_starts=1, seed=3)[5]
    inside = [(a, n) for a, n in zip(around, drawn) if a < len(pts)]
    assert inside and all(n < a / 2 for a, n in inside)
    # The fit rests where a pass over all points leaves it.
    label = ((pts[:, None] - np.array(model.centroids)) ** 2).sum(axis=2).argmin(axis=1)
    assert model.converged and model.sizes == np.bincount(label).tolist()
    np.testing.assert_allclose(model.centroids, [pts[label == j].mean(axis=0) for j in range(5)], atol=1e-9)
    df.unpersist()
