"""Segment profiling and validation: sizes, feature profiles, crosstabs
against held-out status and rating, purity, and customer spread.

Inputs are per-line DataFrames that already carry a ``cluster`` column. All
reports are grouped aggregations; windows only ever span the aggregated
(segments x categories) rows, never the book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.domain import KNOWN_STATUSES
from riskbook.functions.parsing import percent, round_half_even


def segment_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_lines"))


def risk_shares(lines: DataFrame) -> DataFrame:
    """Per segment: lines, and the percentages of them that are in arrears, written
    off and in litigation. ``lines`` carries a boolean for each; null counts as no."""
    n = F.count(F.lit(1))
    return lines.groupBy("cluster").agg(
        n.alias("n_lines"), *[percent(F.count_if(flag), n).alias(f"pct_{flag}")
                              for flag in ("arrears", "written_off", "litigation")])


def match_labels(shares) -> dict:
    """{segment: label number} from the rows of ``risk_shares``.

    Label 1 (current) goes to the segment with the least arrears, 2 (written off)
    and 3 (litigation) to those with the largest such share among the segments
    left, 0 (at risk) to the last; ties to the smaller segment number. Segments
    beyond the four are numbered on from 4.
    """
    left = sorted(shares, key=lambda r: r.cluster)
    labels = {}
    for label, fit in ((1, lambda r: -r.pct_arrears), (2, lambda r: r.pct_written_off),
                       (3, lambda r: r.pct_litigation), (0, lambda r: 0)):
        if left:
            best = max(left, key=fit)
            left.remove(best)
            labels[best.cluster] = label
    return labels | {r.cluster: 4 + i for i, r in enumerate(left)}


def segment_profile(unscaled: DataFrame, features) -> DataFrame:
    """Per segment: rounded (2 dp) means of the unscaled features, line count
    and share of the book (1 dp)."""
    per = unscaled.groupBy("cluster").agg(
        *[round_half_even(F.avg(f), 2).alias(f) for f in features],
        F.count(F.lit(1)).alias("n_clientes"))
    total = F.sum("n_clientes").over(Window.partitionBy())
    return per.select("cluster", *features, "n_clientes",
                      round_half_even(percent("n_clientes", total), 1).alias("pct_cartera"))


def normalize_profile(profile: DataFrame, features) -> DataFrame:
    """Min-max scale each feature's segment means across segments, in long form;
    a feature constant across segments keeps its mean."""
    long = profile.unpivot("cluster", list(features), "feature", "mean")
    w = Window.partitionBy("feature")
    lo, hi = F.min("mean").over(w), F.max("mean").over(w)
    return long.select("feature", "cluster",
                       F.when(hi == lo, F.col("mean"))
                        .otherwise((F.col("mean") - lo) / (hi - lo)).alias("value"))


def status_crosstab(lines: DataFrame, status: str = "Estado_Credito") -> DataFrame:
    """Per segment and non-null status: lines, the segment's statused total, and
    the row share (1 dp) for the known statuses."""
    counts = (lines.where(F.col(status).isNotNull())
                   .groupBy("cluster", F.col(status).alias("estado"))
                   .agg(F.count(F.lit(1)).alias("n_lines")))
    total = F.sum("n_lines").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "estado", "n_lines", total.alias("total"),
                         F.when(F.col("estado").isin(*KNOWN_STATUSES),
                                round_half_even(percent("n_lines", total), 1)).alias("pct"))


def _column_names(values) -> list[str]:
    """Column names for ``values`` that stay distinct when Spark compares
    names without regard to case: a later value whose name clashes with an
    earlier one gets a numbered suffix."""
    taken, names = set(), []
    for v in values:
        name, n = v, 2
        while name.lower() in taken or name.upper() == "TOTAL" or name == "cluster":
            name, n = f"{v}_{n}", n + 1
        taken.add(name.lower())
        names.append(name)
    return names


def status_crosstab_wide(crosstab: DataFrame) -> DataFrame:
    """The crosstab as one row per segment: a count column per status seen,
    TOTAL, then pct_<status> for the known statuses.

    Status spellings that differ only in case (``ACT`` and ``act``) get
    distinct column names. The column list is the set of distinct status
    values of the already aggregated crosstab (segments x statuses rows), so
    fetching it never touches the book; all counts come from one grouped
    aggregation over those rows.
    """
    values = sorted(r[0] for r in crosstab.select("estado").distinct().collect())
    names = _column_names(values)
    wide = crosstab.groupBy("cluster").agg(
        *[F.coalesce(F.sum(F.when(F.col("estado") == F.lit(v), F.col("n_lines"))),
                     F.lit(0).cast("bigint")).alias(n) for v, n in zip(values, names)],
        F.first("total").alias("TOTAL"))
    def quoted(name):
        return F.col("`" + name.replace("`", "``") + "`")
    known = [s for s in KNOWN_STATUSES if s in values]
    return wide.select("cluster", *[quoted(n) for n in names], "TOTAL",
                       *[round_half_even(percent(quoted(names[values.index(s)]), "TOTAL"), 1)
                         .alias(f"pct_{s}") for s in known])


def segment_purity(crosstab: DataFrame) -> DataFrame:
    """Per segment: the most frequent known status (ties to the first of
    ACT, CAS, JUD, REF) and its share of the segment's statused lines."""
    order = F.array_position(F.array(*[F.lit(s) for s in KNOWN_STATUSES]), F.col("estado"))
    known = crosstab.where(F.col("estado").isin(*KNOWN_STATUSES)).select(
        "cluster", "estado", "n_lines", "total", order.alias("o"))
    best = known.groupBy("cluster").agg(
        F.min_by(F.struct("estado", "n_lines", "total"),
                 F.struct(-F.col("n_lines"), F.col("o"))).alias("b"))
    segments = crosstab.select("cluster").distinct()
    return (segments.join(best, "cluster", "left")
                    .select("cluster", F.col("b.estado").alias("dominant"),
                            round_half_even(percent("b.n_lines", "b.total"), 1)
                            .alias("pct_dominant")))


def label_crosstab(lines: DataFrame, label: str = "label") -> DataFrame:
    """Per segment and label: lines and share (1 dp) of the segment."""
    counts = lines.groupBy("cluster", F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    total = F.sum("n_lines").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "label", "n_lines",
                         round_half_even(percent("n_lines", total), 1).alias("pct"))


def bureau_profile(lines: DataFrame) -> DataFrame:
    """Per segment: mean bureau balance and lender count, and lines with bureau debt."""
    return (lines.groupBy("cluster")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.avg("Saldo_Rcc_Total").alias("mean_saldo_rcc"),
                      F.avg("N_Entidades").alias("mean_n_entidades"),
                      F.count_if(F.col("Saldo_Rcc_Total") > 0).alias("n_with_bureau"))
                 .withColumn("pct_with_bureau", percent("n_with_bureau", "n_lines")))


def customer_spread(lines: DataFrame, key: str = "Cliente_id") -> DataFrame:
    """Customers whose lines fall in two or more segments."""
    return (lines.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.count_distinct("cluster").alias("n_segments"),
                      F.count(F.lit(1)).alias("n_lines"))
                 .where(F.col("n_segments") >= 2))
