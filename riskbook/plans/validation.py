"""Checks of the loan extract: figures of a line that contradict one another, and
category values that differ only in case or blanks.

Both would pass through typing unnoticed. A contradictory line shapes the segments
with a wrong figure, and a second spelling splits a lender or product in every report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.parsing import WS_CHARS, clean_text, sql_clean_text
from riskbook.plans.vintages import opening_date
from riskbook.session import complete_version, new_version, stored
from riskbook.sources.extracts import TYPED_LOANS_CTE, read_bureau, read_loans, type_loans

#: Day on which the book was taken.
SNAPSHOT = date(2024, 11, 30)
#: How far the stated mean payment may lie from the mean of the monthly ones, and
#: room for rounding in that comparison.
MEAN_TOLERANCE = 0.02
ROUNDING = 1e-9


def contradictions(snapshot: date = SNAPSHOT) -> dict[str, Column]:
    """By rule, whether a typed loan line breaks it; null where a value is absent."""
    payments = [F.col(f"Abono_Mes{month}") for month in range(1, 7)]
    return {
        "cuotas": F.col("Cuotas_Pagadas") + F.col("Cuotas_Por_Pagar") != F.col("Numero_Cuotas"),
        "mora": (F.col("Dias_Mora") > 0) != (F.col("Cuotas_Vencidas") > 0),
        "judicial": (F.col("Capital_Judicial") > 0) != (F.col("Estado_Credito") == "JUD"),
        "abonos": F.abs(F.col("Abono_Promedio") - sum(payments[1:], payments[0]) / 6) > MEAN_TOLERANCE + ROUNDING,
        "apertura": F.col("Numero_Dias") != F.datediff(F.lit(snapshot), opening_date(F.col("Fecha_Apertura"))),
    }


def write_checked_extract(raw: DataFrame, out: str, snapshot: date = SNAPSHOT) -> DataFrame:
    """Sort the lines of a loan extract into two tables under ``out``, as delivered.

    ``loan_extract.parquet`` holds the lines that break no rule, so ``out`` can serve as
    the extract's folder from here on; ``contradictory_lines`` holds the others with the
    names of the rules in ``reglas``. Returns (regla, n_checked, n_broken) for every rule.
    """
    rules = contradictions(snapshot)
    typed = type_loans(raw, as_delivered=tuple(raw.columns))
    lines = stored(typed.select(*[F.col(f"{c}_delivered").alias(c) for c in raw.columns],
                                *[broken.alias(f"_{name}") for name, broken in rules.items()]), "checked-lines")
    names = F.array_compact(F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in rules]))
    contradictory = F.size(names) > 0
    lines.where(~contradictory).select(*raw.columns).write.parquet(f"{out}/loan_extract.parquet")
    lines.where(contradictory).select(*raw.columns, names.alias("reglas")).write.parquet(f"{out}/contradictory_lines")
    counts = lines.agg(*[F.struct(F.lit(name).alias("regla"), F.count(f"_{name}").alias("n_checked"),
                                  F.count_if(F.col(f"_{name}")).alias("n_broken")).alias(name) for name in rules])
    return counts.select(F.inline(F.array(*rules)))


def validate_loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, the loan lines checked and those that break it. The sorted lines
    become the job's newest version for this source folder."""
    version = new_version(spark, "checked-extract", data_dir)
    counts = write_checked_extract(read_loans(spark, data_dir), version)
    complete_version(spark, version)
    return counts


_SQL_DATE = """COALESCE(
  CASE WHEN regexp_full_match(Fecha_Apertura, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN TRY_STRPTIME(Fecha_Apertura, '%d/%m/%Y') END,
  CASE WHEN regexp_full_match(Fecha_Apertura, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_STRPTIME(Fecha_Apertura, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(Fecha_Apertura, '[0-9]{8}')
       THEN TRY_STRPTIME(Fecha_Apertura, '%Y%m%d') END)"""
VALIDATE_LOAN_EXTRACT_SQL = f"""
WITH {TYPED_LOANS_CTE},
checked AS (
  SELECT unnest([
    {{'regla': 'cuotas', 'broken': Cuotas_Pagadas + Cuotas_Por_Pagar <> Numero_Cuotas}},
    {{'regla': 'mora', 'broken': (Dias_Mora > 0) <> (Cuotas_Vencidas > 0)}},
    {{'regla': 'judicial', 'broken': (Capital_Judicial > 0) <> (Estado_Credito = 'JUD')}},
    {{'regla': 'abonos', 'broken': abs(Abono_Promedio - (Abono_Mes1 + Abono_Mes2 + Abono_Mes3
        + Abono_Mes4 + Abono_Mes5 + Abono_Mes6) / 6) > {MEAN_TOLERANCE + ROUNDING!r}}},
    {{'regla': 'apertura', 'broken':
        Numero_Dias <> date_diff('day', CAST({_SQL_DATE} AS DATE), DATE '{SNAPSHOT}')}}]) AS r
  FROM loans)
SELECT r.regla AS regla, count(r.broken) AS n_checked, count_if(r.broken) AS n_broken
FROM checked GROUP BY r.regla
"""

# ---------------------------------------------------------------------------
# Spellings

CATEGORIES = {
    "loan_extract": ("Tipo_Prestamo", "Sexo", "Desc_Unidad_Ejecutora", "Desc_Lugar_Emision",
                     "Calificacion_Sbs", "Estado_Credito"),
    "bureau_extract": ("Entidad_Financiera", "Tipo_Credito"),
}


def spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, columna, valor, preferido and n_lines of every value that has another
    spelling in its column: one equal to it in upper case with each run of white space
    as one blank. The preferred spelling is the most frequent, then the first in order.

    Lines are counted by value before anything else, so later steps handle distinct
    values only. Columns that a table lacks are left out.
    """
    counted = None
    for name, table in tables.items():
        held = [c for c in CATEGORIES[name] if c in table.columns]
        values = table.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("columna"), clean_text(c).alias("valor")) for c in held])).alias("v"))
        counts = values.where("v.valor is not null").groupBy(
            F.lit(name).alias("table_name"), "v.columna", "v.valor").agg(F.count(F.lit(1)).alias("n_lines"))
        counted = counts if counted is None else counted.unionByName(counts)
    category = F.upper(F.regexp_replace("valor", f"[{WS_CHARS}]+", " "))
    counted = stored(counted.withColumn("categoria", category), "spellings")
    keys = ["table_name", "columna", "categoria"]
    preferred = counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min_by("valor", F.struct(-F.col("n_lines"), "valor")).alias("preferido"))
    return counted.join(preferred.where("n > 1"), keys).select(
        "table_name", "columna", "valor", "preferido", "n_lines")


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of either extract that differ from another only in case or blanks."""
    return spellings({"loan_extract": read_loans(spark, data_dir), "bureau_extract": read_bureau(spark, data_dir)})


_SQL_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS columna, {sql_clean_text(column)} AS valor FROM {table}"
    for table, columns in CATEGORIES.items() for column in columns)
CATEGORY_SPELLINGS_SQL = f"""
WITH counted AS (
  SELECT table_name, columna, valor, count(*) AS n_lines,
         upper(regexp_replace(valor, '[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS categoria
  FROM ({_SQL_VALUES}) WHERE valor IS NOT NULL GROUP BY ALL)
SELECT table_name, columna, valor,
       first_value(valor) OVER (PARTITION BY table_name, columna, categoria ORDER BY n_lines DESC, valor) AS preferido,
       n_lines
FROM counted
QUALIFY count(*) OVER (PARTITION BY table_name, columna, categoria) > 1
"""
