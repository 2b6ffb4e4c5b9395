"""The exploratory stage: its reports equal the queries of the same name, and a
delivery without some columns gives everything else."""

import pytest

from riskbook.plans import exploration as ex
from riskbook.plans import stage
from riskbook.session import fresh_work_dir, latest_version
from riskbook.sources.extracts import read_bureau, read_loans
from tests.helpers import assert_same_rows, duck


def keyed(rows):
    return {(r.report, r.item, r.medida): r.valor for r in rows}


@pytest.fixture(scope="module")
def explored(spark, odd_dir):
    written = stage.explore_portfolio(spark, odd_dir)
    return {r.report: r.n_rows for r in written.collect()}, latest_version(spark, "explore", odd_dir)


def test_every_report_equals_its_query(spark, odd_dir, explored):
    counts, out = explored
    assert set(counts) == set(stage.REPORTS)
    for name, n_rows in counts.items():
        report = spark.read.parquet(f"{out}/{name}")
        assert_same_rows(report, duck(getattr(ex, f"{name.upper()}_SQL"), odd_dir))
        assert report.count() == n_rows
    assert spark.read.parquet(f"{out}/{stage.SKIPPED}").count() == 0


def test_figures_left_by_a_partial_delivery(spark, odd_dir, explored):
    gone = {"Calificacion_Sbs", "Capital_Judicial", "Abono_Mes6", "Tipo_Credito"}
    out = fresh_work_dir(spark, "partial-test")
    found = stage.delivery_figures(read_loans(spark, odd_dir).drop(*gone), read_bureau(spark, odd_dir).drop(*gone), out)
    got = found.collect()
    assert len(keyed(got)) == len(got)
    whole = keyed(stage.figures(spark, explored[1], list(explored[0])).collect())
    dropped = {"rating_distribution", "balance_by_credit_type", "top_credit_types"}
    expected = {k: v for k, v in whole.items() if k[0] not in dropped and not gone & set(k[1].split("|"))
                and k[2] not in ("n_high_risk", "pct_high_risk", "n_judicial", "pct_judicial")}
    expected["extract_shapes", "loan_extract", "n_columns"] = 32.0
    expected["extract_shapes", "bureau_extract", "n_columns"] = 8.0
    assert keyed(got) == pytest.approx(expected, rel=1e-12, nan_ok=True)
    skipped = {r.report: r.columna for r in spark.read.parquet(f"{out}/{stage.SKIPPED}").collect()}
    assert skipped == {"rating_distribution": "Calificacion_Sbs", "balance_by_credit_type": "Tipo_Credito",
                       "top_credit_types": "Tipo_Credito"}


def test_a_delivery_of_line_numbers_alone(spark, odd_dir):
    out = fresh_work_dir(spark, "bare-test")
    written = stage.explore(read_loans(spark, odd_dir).select("line_no"),
                            read_bureau(spark, odd_dir).select("line_no"), out)
    assert {r.report: r.n_rows for r in written.collect()} == {
        "extract_shapes": 2, "loan_quality_report": 1, "bureau_quality_report": 1, "risk_headline": 1}
    assert len(spark.read.parquet(f"{out}/{stage.SKIPPED}").collect()) == 9
