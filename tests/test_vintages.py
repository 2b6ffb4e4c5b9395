import datetime as dt

from riskbook.plans.vintages import opening_date, vintage_report


def test_opening_dates_in_three_forms(spark):
    texts = ["31/12/2023", "2023-12-31", "20231231", "30/02/2023", "1/2/2023", "", None, "2023-13-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in rows.select(opening_date(rows.text)).collect()]
    assert found == [dt.date(2023, 12, 31)] * 3 + [None] * 5


def test_vintages_cover_every_line(spark, small_dir):
    months = vintage_report(spark, small_dir).collect()
    lines = spark.read.parquet(f"{small_dir}/loan_extract.parquet").count()
    assert sum(r.n_lines for r in months) == lines
    assert len({r.mes_apertura for r in months}) == len(months) > 12
