"""Lending by the month in which loans were opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.sources.extracts import typed_loans


def opening_date(text: Column) -> Column:
    """A date written dd/mm/yyyy, yyyy-mm-dd or yyyymmdd; null for anything else."""
    # Form, and where its year, month and day begin.
    forms = ((r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", 7, 4, 1), (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", 1, 6, 9),
             (r"^[0-9]{8}$", 1, 5, 7))
    return F.coalesce(*[F.when(text.rlike(form), F.concat_ws(
        "-", F.substring(text, year, 4), F.substring(text, month, 2), F.substring(text, day, 2)))
        for form, year, month, day in forms]).try_cast("date")


def vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of opening: loans, amount disbursed, and how much of it is now in
    arrears, litigation or written off. Lines without a readable date share a row."""
    amount, status = F.col("Saldo_Desembolsado"), F.col("Estado_Credito")
    groups = {"mora": F.col("Dias_Mora") > 0, "judicial": status == "JUD", "castigado": status == "CAS"}
    month = F.trunc(opening_date(F.col("Fecha_Apertura").cast("string")), "month")
    months = typed_loans(spark, data_dir).groupBy(month.alias("mes_apertura")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("desembolsado"),
        *[F.coalesce(F.sum(F.when(held, amount)), F.lit(0.0)).alias(f"desembolsado_{name}")
          for name, held in groups.items()])
    whole = F.col("desembolsado")
    return months.select("mes_apertura", "n_lines", "desembolsado", *[
        c for name in groups for c in (F.col(f"desembolsado_{name}"), F.when(
            whole != 0, 100 * F.col(f"desembolsado_{name}") / whole).alias(f"pct_{name}"))])
