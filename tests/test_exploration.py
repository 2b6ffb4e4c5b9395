"""Exploratory and bureau reports against their SQL statements, on the small
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from riskbook.operators.profiling import quality_report
from riskbook.plans import exploration as ex
from tests.helpers import assert_same_rows, duck

CASES = [
    (ex.extract_shapes, ex.EXTRACT_SHAPES_SQL),
    (ex.loan_quality_report, ex.LOAN_QUALITY_REPORT_SQL),
    (ex.bureau_quality_report, ex.BUREAU_QUALITY_REPORT_SQL),
    (ex.describe_loan_measures, ex.DESCRIBE_LOAN_MEASURES_SQL),
    (ex.rating_distribution, ex.RATING_DISTRIBUTION_SQL),
    (ex.status_distribution, ex.STATUS_DISTRIBUTION_SQL),
    (ex.mora_histogram, ex.MORA_HISTOGRAM_SQL),
    (ex.mora_histogram_capped, ex.MORA_HISTOGRAM_CAPPED_SQL),
    (ex.amount_box_summary, ex.AMOUNT_BOX_SUMMARY_SQL),
    (ex.amount_outliers, ex.AMOUNT_OUTLIERS_SQL),
    (ex.measure_correlations, ex.MEASURE_CORRELATIONS_SQL),
    (ex.risk_headline, ex.RISK_HEADLINE_SQL),
    (ex.rating_label_map, ex.RATING_LABEL_MAP_SQL),
    (ex.status_encoding, ex.STATUS_ENCODING_SQL),
    (ex.unparseable_values, ex.UNPARSEABLE_VALUES_SQL),
    (ex.repeated_extract_lines, ex.REPEATED_EXTRACT_LINES_SQL),
    (ex.balance_by_credit_type, ex.BALANCE_BY_CREDIT_TYPE_SQL),
    (ex.top_credit_types, ex.TOP_CREDIT_TYPES_SQL),
    (ex.lender_exposure, ex.LENDER_EXPOSURE_SQL),
    (ex.bureau_features, ex.BUREAU_FEATURES_SQL),
    (ex.top_bureau_debtors, ex.TOP_BUREAU_DEBTORS_SQL),
    (ex.late_bureau_lines, ex.LATE_BUREAU_LINES_SQL),
    (ex.enrich_loans_with_bureau, ex.ENRICH_LOANS_WITH_BUREAU_SQL),
    (ex.bureau_coverage, ex.BUREAU_COVERAGE_SQL),
    (ex.first_loan_per_customer, ex.FIRST_LOAN_PER_CUSTOMER_SQL),
    (ex.customer_bureau_bridge, ex.CUSTOMER_BUREAU_BRIDGE_SQL),
    (ex.join_key_disagreement, ex.JOIN_KEY_DISAGREEMENT_SQL),
    (ex.bureau_id_conflicts, ex.BUREAU_ID_CONFLICTS_SQL),
    (ex.loans_per_customer, ex.LOANS_PER_CUSTOMER_SQL),
    (ex.customer_exposure, ex.CUSTOMER_EXPOSURE_SQL),
    (ex.rating_alignment, ex.RATING_ALIGNMENT_SQL),
    (ex.underrated_customers, ex.UNDERRATED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(sql, odd_dir))


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql_on_small_tables(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(sql, small_dir))


def test_approx_loan_quantiles_rank_bound(spark, odd_dir):
    import numpy as np
    from riskbook.sources.extracts import TYPED_LOANS_SQL
    got = ex.approx_loan_quantiles(spark, odd_dir).collect()
    typed = duck(TYPED_LOANS_SQL, odd_dir)
    for r in got:
        vals = np.sort(typed[r.variable].dropna().to_numpy())
        n = len(vals)
        assert r["count"] == n
        lo = np.searchsorted(vals, r.value, side="left")
        hi = np.searchsorted(vals, r.value, side="right")
        target = r.q * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r, lo, hi, target)


def test_approx_lenders_within_bounds(spark, odd_dir):
    approx = {r.Sbs_id: r for r in ex.approx_lenders_per_debtor(spark, odd_dir).collect()}
    exact = {r.Sbs_id: r for r in ex.bureau_features(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    close = 0
    for k, e in exact.items():
        a = approx[k].n_lenders
        if e.N_Entidades <= 1:
            assert a == e.N_Entidades
        assert abs(a - e.N_Entidades) <= 0.15 * e.N_Entidades
        close += abs(a - e.N_Entidades) <= 0.05 * e.N_Entidades
    assert close >= 0.95 * len(exact)


def test_frequent_debtors_guarantees(spark, odd_dir):
    from riskbook.sources.extracts import TYPED_BUREAU_SQL
    typed = duck(TYPED_BUREAU_SQL, odd_dir)
    counts = typed["Sbs_id"].dropna().value_counts()
    n = counts.sum()
    got = {r.Sbs_id: r.n_lines_est for r in ex.frequent_bureau_debtors_approx(spark, odd_dir).collect()}
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= 0.0005 * n


def test_approx_quality_distinct_within_five_percent(spark, odd_dir):
    approx = {r.columna: r for r in ex.approx_quality_distinct(spark, odd_dir).collect()}
    exact = {r.columna: r for r in ex.loan_quality_report(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    for c, e in exact.items():
        assert approx[c].nulos == e.nulos
        assert abs(approx[c].unicos_approx - e.unicos) <= 0.05 * e.unicos


def test_estimates_for_wide_tables_do_not_aggregate_every_column(spark):
    wide = spark.range(3000).select(*[(F.col("id") % (70 * i + 1)).alias(f"c{i}") for i in range(40)],
                                    F.lit(None).cast("string").alias("none"))
    report = quality_report(wide, approx=True)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("approx_count_distinct(") <= 3  # one for each kind of value
    found = {r.columna: (r.nulos, r.unicos_approx) for r in report.collect()}
    assert found.pop("none") == (3000, 0)
    assert len(found) == 40
    for i in range(40):
        nulls, estimate = found[f"c{i}"]
        assert nulls == 0 and abs(estimate - (70 * i + 1)) <= 0.05 * (70 * i + 1)
