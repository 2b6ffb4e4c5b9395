"""Contradictory lines and second spellings, on made-up lines and against SQL."""

import pytest

from riskbook.domain import LOAN_COLUMNS
from riskbook.plans import validation
from riskbook.session import fresh_work_dir, latest_version
from tests.helpers import assert_same_rows, duck

GOOD = {"Cuotas_Pagadas": "3", "Cuotas_Por_Pagar": "9", "Numero_Cuotas": "12", "Dias_Mora": "0",
        "Cuotas_Vencidas": "0", "Capital_Judicial": "0", "Estado_Credito": " ACT ", "Numero_Dias": "30",
        "Fecha_Apertura": "31/10/2024", "Abono_Promedio": "10.02", **{f"Abono_Mes{m}": "10" for m in range(1, 7)}}


def extract(spark, *changes):
    rows = [tuple({**GOOD, "line_no": n, **change}.get(c) for c in LOAN_COLUMNS) for n, change in enumerate(changes)]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'long' if c == 'line_no' else 'string'}" for c in LOAN_COLUMNS))


def test_each_rule_finds_its_line(spark):
    raw = extract(spark, {}, {"Numero_Cuotas": "12.0", "Fecha_Apertura": "20241031"}, {"Numero_Cuotas": "13"},
                  {"Dias_Mora": "5"}, {"Capital_Judicial": "1", "Estado_Credito": "jud"},
                  {"Abono_Promedio": "10.03", "Numero_Dias": "31"}, {"Numero_Dias": None, "Dias_Mora": "x"})
    out = fresh_work_dir(spark, "checked-test")
    counts = {r.regla: (r.n_checked, r.n_broken) for r in validation.write_checked_extract(raw, out).collect()}
    assert counts == {"cuotas": (7, 1), "mora": (6, 1), "judicial": (7, 1), "abonos": (7, 1), "apertura": (6, 1)}
    aside = {r.line_no: r.reglas for r in spark.read.parquet(f"{out}/contradictory_lines").collect()}
    assert aside == {2: ["cuotas"], 3: ["mora"], 4: ["judicial"], 5: ["abonos", "apertura"]}
    kept = spark.read.parquet(f"{out}/loan_extract.parquet")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == [
        tuple(r) for r in raw.collect() if r.line_no not in aside]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_counts_equal_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    counts = validation.validate_loan_extract(spark, data)
    assert_same_rows(counts, duck(validation.VALIDATE_LOAN_EXTRACT_SQL, data))
    out = latest_version(spark, "checked-extract", data)
    total = sum(spark.read.parquet(f"{out}/{t}").count() for t in ("loan_extract.parquet", "contradictory_lines"))
    assert total == spark.read.parquet(f"{data}/loan_extract.parquet").count()


def test_an_empty_extract_has_all_rules(spark):
    counts = validation.write_checked_extract(extract(spark, {}).limit(0), fresh_work_dir(spark, "checked-test"))
    assert sorted(map(tuple, counts.collect())) == [
        (name, 0, 0) for name in ("abonos", "apertura", "cuotas", "judicial", "mora")]


def test_spellings_prefer_the_frequent_then_the_first(spark):
    values = ["Lima", "LIMA", " LIMA", "lima  norte", "Lima Norte", "Líma", "Cusco", "Cusco", None, ""]
    table = spark.createDataFrame([(v,) for v in values], "Desc_Lugar_Emision string")
    rows = sorted(tuple(r)[2:] for r in validation.spellings({"loan_extract": table}).collect())
    assert rows == [("LIMA", "LIMA", 2), ("Lima", "LIMA", 1), ("Lima Norte", "Lima Norte", 1),
                    ("lima  norte", "Lima Norte", 1)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_spellings_equal_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(validation.category_spellings(spark, data), duck(validation.CATEGORY_SPELLINGS_SQL, data))
