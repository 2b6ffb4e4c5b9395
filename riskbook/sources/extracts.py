"""Readers for the loan extract and the bureau report, and their typed forms.

The extracts arrive with every business field as raw text. ``type_loans`` and
``type_bureau`` turn them into typed tables with one row per extract line:
numbers become doubles (or null when unreadable), text is stripped of
surrounding Unicode whitespace, and ids get a canonical numeric form so that
``0012``, ``12`` and ``12.0`` name the same customer. Typing is a single
projection, so Catalyst prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import (
    BUREAU_NUMERIC_COLUMNS,
    BUREAU_TEXT_COLUMNS,
    LOAN_CATEGORY_COLUMNS,
    LOAN_NUMERIC_COLUMNS,
    LOAN_TEXT_COLUMNS,
)
from riskbook.functions.parsing import clean_text, read_id, read_number

LOAN_TABLE = "loan_extract"
BUREAU_TABLE = "bureau_extract"
SEGMENT_LABEL_TABLE = "segment_label"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_TABLE)


def read_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUREAU_TABLE)


def read_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEGMENT_LABEL_TABLE)


def _present(raw: DataFrame, names) -> list[str]:
    """Those of ``names`` that ``raw`` has; Spark ignores case in column names."""
    held = {c.lower() for c in raw.columns}
    return [c for c in names if c.lower() in held]


def type_loans(raw: DataFrame, as_delivered: tuple[str, ...] = ()) -> DataFrame:
    """Typed loan table: one row per extract line, repeated lines kept.

    Columns that the delivery lacks are left out. Those in ``as_delivered`` also
    come untouched, under their name and ``_delivered``. Two projections: the first
    cleans every text value, the second reads numbers and ids from the cleaned
    text, so each value is cleaned once.
    """
    text_cols = _present(raw, LOAN_TEXT_COLUMNS + LOAN_NUMERIC_COLUMNS + LOAN_CATEGORY_COLUMNS)
    cleaned = raw.select(F.col("line_no").cast("bigint").alias("line_no"),
                         *[clean_text(c).alias(c) for c in text_cols],
                         *[F.col(c).alias(f"{c}_delivered") for c in _present(raw, as_delivered)])
    ids = {"Cliente": "Cliente_id", "Codigo_Cliente_Sbs": "Sbs_id"}
    cols = [F.col("line_no")]
    for c in text_cols:
        cols.append(read_number(F.col(c)).alias(c) if c in LOAN_NUMERIC_COLUMNS else F.col(c))
        if c in ids:
            cols.append(read_id(F.col(c)).alias(ids[c]))
    return cleaned.select(*cols, *[c for c in cleaned.columns if c.endswith("_delivered")])


def type_bureau(raw: DataFrame) -> DataFrame:
    """Typed bureau table: one row per report line, late and repeated lines kept.

    Columns that the delivery lacks are left out. Report times may be text."""
    reported = F.col("Fecha_Reporte")
    if dict(raw.dtypes).get("Fecha_Reporte") == "string":
        reported = clean_text(reported).try_cast("timestamp")
    text_cols = _present(raw, BUREAU_TEXT_COLUMNS + BUREAU_NUMERIC_COLUMNS + ("Periodo",))
    cleaned = raw.select(F.col("line_no").cast("bigint").alias("line_no"),
                         *[clean_text(c).alias(c) for c in text_cols],
                         *[reported.alias(c) for c in _present(raw, ["Fecha_Reporte"])])
    cols = []
    for c in cleaned.columns:
        cols.append(read_number(F.col(c)).alias(c) if c in BUREAU_NUMERIC_COLUMNS else F.col(c))
        if c == "Codigo_Cliente_Sbs":
            cols.append(read_id(F.col(c)).alias("Sbs_id"))
    return cleaned.select(*cols)


def typed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_loans(read_loans(spark, data_dir))


def typed_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_bureau(read_bureau(spark, data_dir))


# ---------------------------------------------------------------------------
# The same typing stated in DuckDB SQL, as common table expressions over the
# raw tables. Query statements in the operator modules build on these.

def _typed_loans_sql() -> str:
    from riskbook.functions.parsing import sql_canonical_id, sql_clean_text, sql_parse_number
    cols = ["CAST(line_no AS BIGINT) AS line_no",
            f"{sql_clean_text('Cliente')} AS Cliente",
            f"{sql_canonical_id('Cliente')} AS Cliente_id",
            f"{sql_clean_text('Codigo_Cliente_Sbs')} AS Codigo_Cliente_Sbs",
            f"{sql_canonical_id('Codigo_Cliente_Sbs')} AS Sbs_id"]
    cols += [f"{sql_clean_text(c)} AS {c}" for c in LOAN_TEXT_COLUMNS[2:]]
    cols += [f"{sql_parse_number(c)} AS {c}" for c in LOAN_NUMERIC_COLUMNS]
    cols += [f"{sql_clean_text(c)} AS {c}" for c in LOAN_CATEGORY_COLUMNS]
    return "loans AS (SELECT " + ", ".join(cols) + " FROM loan_extract)"


def _typed_bureau_sql() -> str:
    from riskbook.functions.parsing import sql_canonical_id, sql_clean_text, sql_parse_number
    cols = ["CAST(line_no AS BIGINT) AS line_no",
            f"{sql_clean_text('Codigo_Cliente_Sbs')} AS Codigo_Cliente_Sbs",
            f"{sql_canonical_id('Codigo_Cliente_Sbs')} AS Sbs_id",
            f"{sql_clean_text('Entidad_Financiera')} AS Entidad_Financiera",
            f"{sql_clean_text('Tipo_Credito')} AS Tipo_Credito"]
    cols += [f"{sql_parse_number(c)} AS {c}" for c in BUREAU_NUMERIC_COLUMNS]
    cols += [f"{sql_clean_text('Periodo')} AS Periodo", "Fecha_Reporte"]
    return "bureau AS (SELECT " + ", ".join(cols) + " FROM bureau_extract)"


# CTE ``loans``: the typed loan extract.
TYPED_LOANS_CTE = _typed_loans_sql()
# CTE ``bureau``: the typed bureau report.
TYPED_BUREAU_CTE = _typed_bureau_sql()
# Typed loan extract, as a full statement.
TYPED_LOANS_SQL = f"WITH {TYPED_LOANS_CTE} SELECT * FROM loans"
# Typed bureau report, as a full statement.
TYPED_BUREAU_SQL = f"WITH {TYPED_BUREAU_CTE} SELECT * FROM bureau"
