"""Bureau report aggregates and the joins that carry them onto loans.

The bureau report is always aggregated to one row per key before it meets
the loan book, so each join is many-to-one and keeps the book's row count.
Aggregations are hash aggregations with map-side partial results: the
placeholder debtor 0, which can hold a large share of all report lines, is
reduced to one partial row per task before any shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.parsing import percent
from riskbook.functions.ratings import rating_code
from riskbook.operators.joins import left_join
from riskbook.session import stored

# ---------------------------------------------------------------------------
# Bureau-only reports


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Per canonical debtor id: worst rating, total balance (0 if none) and
    the number of distinct lenders.

    Features of columns that ``bureau`` lacks, as ``worst_ratings`` does, are left out."""
    features = {"Calificacion_Entidad": lambda c: F.max(c).alias("Peor_Calificacion_Rcc"),
                "Saldo": lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias("Saldo_Rcc_Total"),
                "Entidad_Financiera": lambda c: F.count_distinct(c).alias("N_Entidades")}
    return (bureau.where(F.col("Sbs_id").isNotNull())
                  .groupBy("Sbs_id").agg(*[of(c) for c, of in features.items() if c in bureau.columns]))


def worst_ratings(bureau: DataFrame, *by) -> DataFrame:
    """The report reduced to the worst rating of each debtor, or of each debtor and value
    of ``by``: Sbs_id, Calificacion_Entidad and ``by``.

    It takes the report's place wherever only worst ratings count, so the text of the
    report is read once for all such steps."""
    return (bureau.where(F.col("Sbs_id").isNotNull())
                  .groupBy("Sbs_id", *by).agg(F.max("Calificacion_Entidad").alias("Calificacion_Entidad")))


def worst_rating_by_debtor(bureau: DataFrame) -> DataFrame:
    """Per canonical debtor id: the largest lender rating, truncated to an integer."""
    return (bureau.where(F.col("Sbs_id").isNotNull())
                  .groupBy("Sbs_id")
                  .agg(F.max("Calificacion_Entidad").try_cast("bigint").alias("worst")))


def balance_by_credit_type(bureau: DataFrame) -> DataFrame:
    """Per credit type: reported balances, their total (0 if none) and mean."""
    return (bureau.where(F.col("Tipo_Credito").isNotNull())
                  .groupBy("Tipo_Credito")
                  .agg(F.count("Saldo").alias("n_registros"),
                       F.coalesce(F.sum("Saldo"), F.lit(0.0)).alias("saldo_total"),
                       F.avg("Saldo").alias("saldo_promedio")))


def top_rows(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with a consecutive ``rank`` column.

    Planned as a bounded top-k (each task keeps n rows), so it never sorts the
    whole input.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_credit_types(bureau: DataFrame, n: int = 10) -> DataFrame:
    return top_rows(balance_by_credit_type(bureau), n,
                    [F.desc("saldo_total"), F.asc("Tipo_Credito")])


def lender_exposure(bureau: DataFrame) -> DataFrame:
    """Per reporting lender: lines, distinct debtors, balance, share and worst rating."""
    per = (bureau.groupBy("Entidad_Financiera")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.count_distinct("Sbs_id").alias("n_debtors"),
                      F.coalesce(F.sum("Saldo"), F.lit(0.0)).alias("saldo_total"),
                      F.max("Calificacion_Entidad").alias("worst_rating")))
    # The window spans one row per lender, not the report.
    total = F.sum("saldo_total").over(Window.partitionBy())
    return per.select("Entidad_Financiera", "n_lines", "n_debtors", "saldo_total",
                      F.when(total != 0, percent("saldo_total", total)).alias("pct_saldo"),
                      "worst_rating")


def top_bureau_debtors(bureau: DataFrame, n: int = 20) -> DataFrame:
    """Identified debtors (placeholder 0 left out) with the largest balances."""
    feats = bureau_features(bureau).where(F.col("Sbs_id") != 0)
    top = top_rows(feats, n, [F.desc("Saldo_Rcc_Total"), F.asc("Sbs_id")])
    return top.select("rank", "Sbs_id", "Saldo_Rcc_Total", "Peor_Calificacion_Rcc", "N_Entidades")


def lenders_per_debtor_approx(bureau: DataFrame) -> DataFrame:
    """Per debtor: distinct lenders and line count.

    Lenders are few, so lines collapse to one row for each debtor and lender
    before the shuffle; a sketch for each debtor would be larger than that, and
    this count has no error.
    """
    pairs = (bureau.where(F.col("Sbs_id").isNotNull())
                   .groupBy("Sbs_id", "Entidad_Financiera").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("Sbs_id").agg(F.count("Entidad_Financiera").alias("n_lenders"),
                                       F.sum("n").alias("n_lines"))


def _fewer_counters(ids: np.ndarray, counts: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Counters of equal ids added up, and at most ``keep`` of them: the largest one too
    many is taken off all, so each loses as much as ``keep`` others do."""
    ids, at = np.unique(ids, return_inverse=True)
    counts = np.bincount(at, counts, minlength=len(ids)).astype(np.int64)
    if len(ids) > keep:
        counts = counts - np.partition(counts, len(counts) - keep - 1)[len(counts) - keep - 1]
    return ids[counts > 0], counts[counts > 0]


def frequent_debtors(bureau: DataFrame, share: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Debtor ids holding at least ``share`` of the identified lines.

    One pass over the report: every task keeps ``4 / slack`` counters, however many
    debtors there are, and the counters of all tasks add up. An estimate is at most
    ``slack / 4`` of all lines too low and never too high. Ids are kept from the
    midpoint between ``share - slack`` and ``share``, so every id at or above
    ``share`` is listed and none below ``share - slack``.
    """
    keep = math.ceil(4 / slack)

    def count(batches):
        ids, counts, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            new = batch["Sbs_id"].to_numpy(zero_copy_only=False)
            seen += len(new)
            ids, counts = _fewer_counters(np.concatenate([ids, new]), np.concatenate([counts, np.ones(len(new))]), keep)
        yield pa.RecordBatch.from_arrays([pa.array([*ids.tolist(), None], pa.int64()),
                                          pa.array([*counts.tolist(), seen], pa.int64())], ["Sbs_id", "n"])

    counters = stored(bureau.select("Sbs_id").where(F.col("Sbs_id").isNotNull()).mapInArrow(
        count, "Sbs_id long, n long"), "frequent")
    total = counters.where("Sbs_id is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counters.where("Sbs_id is not null").groupBy("Sbs_id").agg(F.sum("n").alias("n_lines_est")).where(
        F.col("n_lines_est") >= F.lit((share - slack / 2.0) * total))


def late_lines(bureau: DataFrame) -> DataFrame:
    """Per lender and report month: lines, lines reported after the month closed,
    and the largest lateness in hours."""
    p = F.col("Periodo")
    valid = p.rlike(r"^[0-9]{6}$") & (F.substring(p, 5, 2).try_cast("int").between(1, 12))
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 5, 2).try_cast("int")
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    close = F.when(valid, F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0),
                                           F.lit(0), F.lit("UTC")))
    late_us = F.unix_micros("Fecha_Reporte") - F.unix_micros(close)
    is_late = F.coalesce(late_us >= 0, F.lit(False))
    return (bureau.groupBy("Entidad_Financiera", "Periodo")
                  .agg(F.count(F.lit(1)).alias("n_lines"),
                       F.count_if(is_late).alias("n_late"),
                       F.max(F.when(is_late, late_us / F.lit(3.6e9))).alias("max_hours_late")))


# ---------------------------------------------------------------------------
# Loans joined with bureau features

ENRICH_COLUMNS = ("Peor_Calificacion_Rcc", "Saldo_Rcc_Total", "N_Entidades")


def enrich_with_bureau(loans: DataFrame, features: DataFrame, key: str = "Cliente_id") -> DataFrame:
    """Attach bureau features to every loan line by ``key``, zero when unmatched.

    The segmentation stage matches the customer id (``Cliente_id``) against
    the bureau debtor id; pass ``key='Sbs_id'`` to match the loan's own bureau
    code instead. ``features`` may hold only some of the bureau features.
    """
    joined = left_join(loans, features, key, "Sbs_id")
    filled = {
        "Peor_Calificacion_Rcc": F.coalesce("Peor_Calificacion_Rcc", F.lit(0.0)),
        "Saldo_Rcc_Total": F.coalesce("Saldo_Rcc_Total", F.lit(0.0)),
        "N_Entidades": F.coalesce("N_Entidades", F.lit(0)).cast("bigint"),
    }
    return joined.withColumns({name: value for name, value in filled.items() if name in features.columns})


def bureau_coverage(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Bureau debtors, loan lines, and lines that found bureau debt."""
    feats = bureau_features(bureau)
    enriched = enrich_with_bureau(loans.select("line_no", "Cliente_id"), feats)
    n_debtors = feats.agg(F.count(F.lit(1)))
    lines = enriched.agg(F.count(F.lit(1)).alias("n_lines"),
                         F.count_if(F.col("Saldo_Rcc_Total") > 0).alias("n_lines_with_debt"))
    return lines.select(n_debtors.scalar().alias("n_bureau_debtors"), "n_lines",
                        "n_lines_with_debt",
                        percent("n_lines_with_debt", "n_lines").alias("pct_with_debt"))


def first_per_customer(loans: DataFrame, key: str = "Cliente_id", order: str = "line_no",
                       carry=("Codigo_Cliente_Sbs", "Sbs_id")) -> DataFrame:
    """Each customer's first line in file order, with the customer's line count.

    A hash aggregation with ``min_by``: customers with many lines are reduced
    map-side, and no window sorts a customer's lines.
    """
    first = F.min_by(F.struct(F.col(order).alias(order), *[F.col(c) for c in carry]), F.col(order))
    return (loans.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(first.alias("f"), F.count(F.lit(1)).alias("n_lines"))
                 .select(key, *[F.col(f"f.{c}").alias(c) for c in (order,) + tuple(carry)],
                         "n_lines"))


def customer_bureau_bridge(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Per customer: the bureau code of the first line and its worst rating.

    Customers whose first line has no bureau code are left out, even when a
    later line has one; an unmatched code gets 0.
    """
    first = (first_per_customer(loans.select("line_no", "Cliente_id", "Sbs_id"), carry=("Sbs_id",))
             .where(F.col("Sbs_id").isNotNull()))
    worst = worst_rating_by_debtor(bureau)
    return (first.join(worst, "Sbs_id", "left")
                 .select("Cliente_id", "Sbs_id",
                         F.coalesce("worst", F.lit(0)).cast("bigint").alias("Peor_Calificacion_Rcc")))


def join_key_disagreement(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Lines whose worst rating differs between matching by customer id and
    matching by the customer's first bureau code."""
    lines = loans.select("line_no", "Cliente_id")
    a = enrich_with_bureau(lines, bureau_features(bureau)).select(
        "line_no", "Cliente_id", F.col("Peor_Calificacion_Rcc").try_cast("bigint").alias("a"))
    bridge = customer_bureau_bridge(loans, bureau).select(
        "Cliente_id", F.col("Peor_Calificacion_Rcc").alias("b"))
    both = left_join(a, bridge, "Cliente_id")
    b = F.coalesce("b", F.lit(0))
    return both.agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_if(~F.col("a").eqNullSafe(b)).alias("n_differ"))


def bureau_id_conflicts(loans: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more distinct canonical bureau ids."""
    return (loans.where(F.col("Cliente_id").isNotNull())
                 .groupBy("Cliente_id")
                 .agg(F.count_distinct("Sbs_id").alias("n_ids"),
                      F.count(F.lit(1)).alias("n_lines"),
                      F.count_if(F.col("Sbs_id").isNull()).alias("n_null_ids"))
                 .where(F.col("n_ids") >= 2))


def loans_per_customer(loans: DataFrame) -> DataFrame:
    """How many customers hold each number of lines."""
    per = (loans.where(F.col("Cliente_id").isNotNull())
                .groupBy("Cliente_id").agg(F.count(F.lit(1)).alias("n_loans")))
    return per.groupBy("n_loans").agg(F.count(F.lit(1)).alias("n_customers"))


def customer_exposure(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Per customer: lines, balances, worst arrears and worst bureau rating.

    One aggregation of the book gives both the sums and the first line's
    bureau code; one join with the bureau's per-debtor worst rating follows.
    """
    per = (loans.where(F.col("Cliente_id").isNotNull())
                .groupBy("Cliente_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.coalesce(F.sum("Saldo_Vigente"), F.lit(0.0)).alias("saldo_vigente_total"),
                     F.coalesce(F.sum("Capital_Vencido"), F.lit(0.0)).alias("capital_vencido_total"),
                     F.max("Dias_Mora").alias("max_dias_mora"),
                     F.min_by("Sbs_id", "line_no").alias("Sbs_id")))
    worst = worst_rating_by_debtor(bureau)
    joined = left_join(per, worst, "Sbs_id", spread_by="Cliente_id")
    return joined.select("Cliente_id", "n_lines", "saldo_vigente_total", "capital_vencido_total",
                         "max_dias_mora", "Sbs_id",
                         F.when(F.col("Sbs_id").isNotNull(), F.coalesce("worst", F.lit(0)))
                          .otherwise(F.lit(0)).cast("bigint").alias("Peor_Calificacion_Rcc"))


def underrated_customers(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Customers whom another lender rates worse than this one does, with the debt
    and the number of lenders behind the worse ratings.

    Own rating codes run from 1 to 5 and bureau ratings from 0 to 4. Customers are
    matched by the bureau code of their first line; without one, or with the
    placeholder 0, they are left out. Report lines are summed up by debtor, lender
    and rating before they meet the customers.
    """
    own = (loans.where(F.col("Cliente_id").isNotNull())
                .groupBy("Cliente_id")
                .agg(F.min_by("Sbs_id", "line_no").alias("Sbs_id"),
                     F.coalesce(F.sum("Saldo_Vigente"), F.lit(0.0)).alias("saldo_vigente_total"),
                     F.max(rating_code("Calificacion_Sbs")).alias("calificacion_cod"))
                .where(F.col("Sbs_id") != 0))
    rated = (bureau.where(F.col("Sbs_id") != 0)
                   .groupBy("Sbs_id", "Entidad_Financiera", "Calificacion_Entidad")
                   .agg(F.sum("Saldo").alias("saldo")))
    worse = F.col("Calificacion_Entidad") + 1 > F.col("calificacion_cod")
    return (own.join(rated, "Sbs_id")
               .groupBy("Cliente_id", "Sbs_id", "saldo_vigente_total", "calificacion_cod")
               .agg(F.max("Calificacion_Entidad").try_cast("bigint").alias("Peor_Calificacion_Rcc"),
                    F.coalesce(F.sum(F.when(worse, F.col("saldo"))), F.lit(0.0)).alias("saldo_peor"),
                    F.count_distinct(F.when(worse, F.col("Entidad_Financiera")))
                     .alias("n_entidades_peor"))
               .where(F.col("Peor_Calificacion_Rcc") + 1 > F.col("calificacion_cod")))


def customer_worst_rating(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Per customer, the worst rating published for all the customer's lines
    (first line's bureau code; 0 when absent or unmatched)."""
    return customer_bureau_bridge(loans, bureau).select("Cliente_id", "Peor_Calificacion_Rcc")


def rating_alignment(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Lines and customers per (own rating code, worst bureau rating) pair."""
    lines = loans.select("line_no", "Cliente_id", rating_code("Calificacion_Sbs").alias("code"))
    joined = left_join(lines, customer_worst_rating(loans, bureau), "Cliente_id")
    return (joined.groupBy("code", F.coalesce("Peor_Calificacion_Rcc", F.lit(0)).cast("bigint")
                           .alias("peor_rcc"))
                  .agg(F.count(F.lit(1)).alias("n_lines"),
                       F.count_distinct("Cliente_id").alias("n_customers")))
