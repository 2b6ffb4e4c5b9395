import numpy as np
import pytest

from riskbook.operators import quantiles as qmod


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


CASES = {
    "ties": [0] * 700 + list(range(1, 301)),
    "small": [1, 2, 3, 10],
    "single": [5],
    "with_nulls": [None, 3, None, 1, 2, 8, 8, 8],
    "spread": list(np.random.default_rng(7).normal(size=5000) * 1000),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_quantiles_match_numpy(spark, name):
    values = CASES[name]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = qmod.exact_quantiles(_frame(spark, values), ["x"], probs, accuracy=1000)
    clean = np.array([v for v in values if v is not None], dtype=float)
    for p in probs:
        assert got[("x", p)] == pytest.approx(np.quantile(clean, p), rel=1e-12, abs=1e-12)
    assert got[("x", "count")] == len(clean)
    assert got["rows"] == len(values)


def test_exact_quantiles_empty_column(spark):
    got = qmod.exact_quantiles(_frame(spark, [None, None]), ["x"], [0.5])
    assert got[("x", 0.5)] is None


def test_describe_fixture(spark):
    from riskbook.operators.profiling import describe_measures
    df = _frame(spark, [1, 2, 3, 10])
    r = describe_measures(df, ["x"]).first()
    assert r["mean"] == 4 and r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)
    assert r.coef_variacion == 1.02


def test_box_fixture(spark):
    from riskbook.operators.profiling import box_summary
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 50, 1000])],
                               "line_no long, x double")
    r = box_summary(df, ["x"]).first()
    assert r.n == 6
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1, 5, 1)


def test_histogram_fixture(spark):
    from riskbook.operators.profiling import histogram
    df = _frame(spark, [0, 5, 10])
    rows = sorted(histogram(df, "x", bins=2).collect())
    assert [r.n for r in rows] == [1, 2]
    const = sorted(histogram(_frame(spark, [3, 3]), "x", bins=2).collect())
    assert (const[0].lower, const[-1].upper) == (2.5, 3.5)


def test_correlation_fixture(spark):
    from riskbook.operators.profiling import correlations
    rows = [(1.0, 1.0, 4.0), (2.0, 3.0, 4.0), (3.0, 2.0, 4.0), (None, 9.0, 4.0), (7.0, None, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.var_a, r.var_b): r.corr for r in correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.5) and got[("b", "a")] == pytest.approx(0.5)
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_round_half_even_fixture(spark):
    from riskbook.functions import round_half_even
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01, 0.55]


def test_values_at_ranks_are_exact_whatever_the_sample_holds(spark, monkeypatch):
    from riskbook.operators import quantiles

    df = spark.range(5000).selectExpr("cast(pmod(id * 7919, 5000) as double) AS a",
                                      "if(id % 3 = 0, null, cast(id % 4 as double)) AS b").persist()
    ranks = {"a": {0, 1, 49, 2500, 4998, 4999}, "b": {0, 1666, 3332}}
    for rows in (40, 100_000):
        monkeypatch.setattr(quantiles, "BRACKET_ROWS", rows)
        seen = quantiles.value_ranges(df, ["a", "b"])
        assert (seen.rows, seen.counts) == (5000, {"a": 5000, "b": 3333})
        b = sorted(i % 4 for i in range(5000) if i % 3)
        assert quantiles.values_at_ranks(df, seen, ranks) == {
            **{("a", r): float(r) for r in ranks["a"]}, **{("b", r): float(b[r]) for r in ranks["b"]}}
        # A sample that leads nowhere near the values only costs a second look.
        seen.sample["a"] = seen.sample["a"] * 0 + 17.5
        assert quantiles.values_at_ranks(df, seen, {"a": {2500}}) == {("a", 2500): 2500.0}
    df.unpersist()
