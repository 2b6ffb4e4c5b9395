"""Bureau lines that arrive after the segment table was published.

A late delivery touches few debtors. Their worst rating is taken again from all their
lines, so the table ends as if the whole report had been there from the start, and
applying a delivery twice changes nothing. Segments stay as published.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.bureau import first_per_customer, worst_rating_by_debtor
from riskbook.operators.joins import left_join
from riskbook.plans import segmentation as sg
from riskbook.plans.publishing import build_segment_mart, replace_table
from riskbook.session import stored
from riskbook.sources.extracts import TYPED_BUREAU_CTE, TYPED_LOANS_CTE

#: Bureau lines reported from this time on came after the table was published.
REPORT_CLOSE = datetime(2024, 12, 1, tzinfo=timezone.utc)
RATED_TABLE = "segment_mart_refreshed"


def changed_ratings(published: DataFrame, loans: DataFrame, bureau: DataFrame, late: DataFrame) -> DataFrame:
    """Customers whose published worst rating differs from the one that the report now
    gives: Cliente, calificacion_antes, calificacion_despues and n_lines, their rows.

    ``bureau`` is the whole report, ``late`` the lines of it that arrived since. Only
    the debtors in ``late`` are looked at; customers who share a debtor id all are.
    """
    touched = stored(late.where("Sbs_id is not null").select("Sbs_id").distinct(), "late-debtors")
    worst = stored(worst_rating_by_debtor(bureau.join(touched, "Sbs_id", "left_semi")), "late-ratings")
    customers = first_per_customer(loans.select("line_no", "Cliente_id", "Sbs_id"), carry=("Sbs_id",))
    now = stored(customers.join(worst, "Sbs_id").select(
        F.col("Cliente_id").alias("Cliente"), F.coalesce("worst", F.lit(0)).alias("calificacion_despues")),
        "late-customers")
    # Reduced to a row per customer before the join, so that no customer's lines meet in it.
    before = published.where("Cliente is not null").groupBy("Cliente").agg(
        F.first("Peor_Calificacion_Rcc").alias("calificacion_antes"), F.count(F.lit(1)).alias("n_lines"))
    return before.join(now, "Cliente").where("calificacion_antes != calificacion_despues").select(
        "Cliente", "calificacion_antes", "calificacion_despues", "n_lines")


def apply_late_lines(table: str, loans: DataFrame, bureau: DataFrame, late: DataFrame) -> DataFrame:
    """Bring the worst ratings of a published segment table up to date and return the
    changed customers, as ``changed_ratings`` does."""
    published = loans.sparkSession.table(table)
    changed = stored(changed_ratings(published, loans, bureau, late), "changed-ratings")
    if not changed.isEmpty():
        rows = left_join(published, changed.select("Cliente", F.col("calificacion_despues").alias("_now")),
                         "Cliente", spread_by="Saldo_Desembolsado")
        replace_table(rows.withColumn("Peor_Calificacion_Rcc", F.coalesce("_now", "Peor_Calificacion_Rcc"))
                          .select(*published.columns), table)
    return changed


def refresh_mart_ratings(spark: SparkSession, data_dir: str, table: str = RATED_TABLE) -> DataFrame:
    """Publish the segment table from the bureau lines reported in time, apply the late
    ones, and list the customers whose worst rating changed."""
    replace_table(build_segment_mart(spark, data_dir, reported_before=REPORT_CLOSE), table)
    lines = sg.prepare_features(spark, data_dir, REPORT_CLOSE).matrix
    ratings = sg.debtor_ratings(spark, data_dir, REPORT_CLOSE)
    return apply_late_lines(table, lines, ratings, ratings.where("late"))


# Customers whose worst rating differs between the lines reported in time and all lines.
REFRESH_MART_RATINGS_SQL = f"""
WITH {TYPED_LOANS_CTE}, {TYPED_BUREAU_CTE},
firsts AS (
  SELECT Cliente_id, arg_min(coalesce(CAST(Sbs_id AS VARCHAR), ''), line_no) AS code, count(*) AS n_lines
  FROM loans WHERE Cliente_id IS NOT NULL GROUP BY Cliente_id),
worst AS (
  SELECT CAST(Sbs_id AS VARCHAR) AS code, CAST(trunc(max(Calificacion_Entidad)) AS BIGINT) AS later,
         CAST(trunc(max(Calificacion_Entidad) FILTER (Fecha_Reporte < TIMESTAMPTZ '2024-12-01 00:00:00+00'))
              AS BIGINT) AS earlier
  FROM bureau WHERE Sbs_id IS NOT NULL GROUP BY Sbs_id)
SELECT Cliente_id AS Cliente, coalesce(earlier, 0) AS calificacion_antes,
       coalesce(later, 0) AS calificacion_despues, n_lines
FROM firsts JOIN worst USING (code) WHERE coalesce(earlier, 0) <> coalesce(later, 0)
"""
