"""Segment reports on small hand-made lines with known answers."""

import pytest

from riskbook.operators import segments as seg


@pytest.fixture(scope="module")
def statuses(spark):
    # Segment 0 ties ACT with CAS, 1 has only an unknown status, 2 has none at all.
    rows = [(0, "ACT"), (0, "ACT"), (0, "CAS"), (0, "CAS"), (0, "OTR"), (0, None), (1, "OTR"), (2, None)]
    return spark.createDataFrame(rows, "cluster int, Estado_Credito string")


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_sizes(statuses):
    assert _rows(seg.segment_sizes(statuses)) == {(0, 6), (1, 1), (2, 1)}


def test_status_crosstab_counts_lines_with_a_status(statuses):
    assert _rows(seg.status_crosstab(statuses)) == {
        (0, "ACT", 2, 5, 40.0), (0, "CAS", 2, 5, 40.0), (0, "OTR", 1, 5, None), (1, "OTR", 1, 1, None)}


def test_purity_ties_go_to_the_first_status(statuses):
    assert _rows(seg.segment_purity(seg.status_crosstab(statuses))) == {(0, "ACT", 40.0), (1, None, None)}


def test_wide_crosstab_keeps_spellings_apart(spark):
    lines = spark.createDataFrame([(0, "ACT"), (0, "act"), (0, "ACT")], "cluster int, Estado_Credito string")
    wide = seg.status_crosstab_wide(seg.status_crosstab(lines))
    assert wide.columns == ["cluster", "ACT", "act_2", "TOTAL", "pct_ACT"]
    assert tuple(wide.first()) == (0, 2, 1, 3, 66.7)


def test_profile_and_its_normalised_form(spark):
    lines = spark.createDataFrame([(0, 1.0, 5.0), (0, 2.0, 5.0), (1, 4.0, 5.0)], "cluster int, a double, b double")
    profile = seg.segment_profile(lines, ["a", "b"])
    assert _rows(profile) == {(0, 1.5, 5.0, 2, 66.7), (1, 4.0, 5.0, 1, 33.3)}
    # b is the same in all segments and keeps its mean.
    assert _rows(seg.normalize_profile(profile, ["a", "b"])) == {
        ("a", 0, 0.0), ("a", 1, 1.0), ("b", 0, 5.0), ("b", 1, 5.0)}


def test_label_crosstab_counts_missing_labels(spark):
    lines = spark.createDataFrame([(0, "NORMAL"), (0, None), (1, None)], "cluster int, label string")
    assert _rows(seg.label_crosstab(lines)) == {(0, "NORMAL", 1, 50.0), (0, None, 1, 50.0), (1, None, 1, 100.0)}


def test_bureau_profile(spark):
    lines = spark.createDataFrame([(0, 10.0, 1), (0, 0.0, 0), (0, 20.0, 2), (0, -6.0, 1)],
                                  "cluster int, Saldo_Rcc_Total double, N_Entidades long")
    assert _rows(seg.bureau_profile(lines)) == {(0, 4, 6.0, 1.0, 2, 50.0)}


def test_customer_spread_lists_customers_in_several_segments(spark):
    lines = spark.createDataFrame([(7, 0), (7, 1), (7, 1), (8, 0), (8, 0), (None, 0), (None, 1)],
                                  "Cliente_id long, cluster int")
    assert _rows(seg.customer_spread(lines)) == {(7, 2, 3)}


def test_labels_follow_risk_whatever_the_numbers(spark):
    # (lines in arrears, written off, in litigation) of 10; made up.
    kinds = {1: (0, 0, 0), 2: (9, 8, 1), 3: (9, 2, 7), 0: (6, 2, 1)}
    for order in ([1, 2, 3, 0], [0, 3, 1, 2]):
        rows = [(j, *[i < n for n in kinds[label]]) for j, label in enumerate(order) for i in range(10)]
        shares = seg.risk_shares(spark.createDataFrame(
            rows, "cluster int, arrears boolean, written_off boolean, litigation boolean")).collect()
        assert seg.match_labels(shares) == dict(enumerate(order))
        assert {r.cluster: r.pct_arrears for r in shares}[order.index(0)] == 60.0
