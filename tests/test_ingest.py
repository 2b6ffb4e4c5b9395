import pytest

from riskbook.sources import extracts
from riskbook.sources.extracts import (
    TYPED_BUREAU_SQL,
    TYPED_LOANS_SQL,
    typed_bureau,
    typed_loans,
)
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_typed_loans_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(typed_loans(spark, d), duck(TYPED_LOANS_SQL, d), rel=0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_typed_bureau_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(typed_bureau(spark, d), duck(TYPED_BUREAU_SQL, d), rel=0)


def test_parsing_edge_cases(spark):
    from pyspark.sql import functions as F

    from riskbook.functions import canonical_id, clean_text, parse_number
    raw = [" ACT\t", " 12 ", "1e3", "1,5", "1d", "NaN", "-", "NA", " NA ", "0012.0",
           "00000000", "123.9", "", None, "Pérdida"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = df.select(clean_text("v").alias("t"), parse_number("v").alias("n"),
                    canonical_id("v").alias("i")).collect()
    texts = [r.t for r in got]
    nums = [r.n for r in got]
    ids = [r.i for r in got]
    assert texts == ["ACT", "12", "1e3", "1,5", "1d", None, "-", None, "NA", "0012.0",
                     "00000000", "123.9", None, None, "Pérdida"]
    assert nums == [None, 12.0, 1000.0, None, None, None, None, None, None, 12.0, 0.0,
                    123.9, None, None, None]
    assert ids == [None, 12, 1000, None, None, None, None, None, None, 12, 0, 123, None,
                   None, None]
    assert df.select(F.count("*")).first()[0] == len(raw)


def test_number_reader_agrees_with_pattern(spark):
    """The character-check-and-cast reader equals a whole-value match of the
    number pattern followed by a float conversion, on malformed and
    whitespace-wrapped values as well as plain numbers."""
    import re

    from riskbook.functions.parsing import NUMBER_PATTERN, WS_CHARS, clean_text, parse_number
    from riskbook.domain import NA_TOKENS
    raw = ["1", "+1", "-1", "1.", ".5", "+.5", "-.5e-2", "1.e5", ".e5", "e5", "1e", "1e+",
           "1e5.5", "1.2.3", "--1", "+-1", "1-", ".", "+", "e", "E", "1E5", "1e-05",
           "00012", "0x10", "1f", "1D", "Infinity", "-inf", "nan", "1 000", " 12　",
           "\t-3.25 ", "12​", "١٢", "１２", "1e400", "-0", "0.0000001",
           "9" * 40, " 1.5 ", "NA", "", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [r.n for r in df.select(parse_number("v").alias("n")).collect()]
    texts = [r.t for r in df.select(clean_text("v").alias("t")).collect()]
    pattern = re.compile(NUMBER_PATTERN)
    for v, n, t in zip(raw, got, texts):
        stripped = None if v is None or v in NA_TOKENS else v.strip(WS_CHARS)
        assert t == (stripped or None), (v, t)
        want = float(stripped) if stripped and pattern.match(stripped) else None
        assert n == want, (v, n, want)


def test_columns_that_a_delivery_lacks_are_left_out(spark, small_dir):
    loans, report = extracts.read_loans(spark, small_dir), extracts.read_bureau(spark, small_dir)
    whole = extracts.type_loans(loans)
    part = extracts.type_loans(loans.drop("Abono_Mes6", "Codigo_Cliente_Sbs"))
    assert part.columns == [c for c in whole.columns
                            if c not in ("Abono_Mes6", "Codigo_Cliente_Sbs", "Sbs_id")]
    assert "Tipo_Credito" not in extracts.type_bureau(report.drop("Tipo_Credito")).columns
