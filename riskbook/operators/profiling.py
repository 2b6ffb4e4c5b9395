"""Exploratory reports over the typed extracts.

Each report is one lazy plan, batched so that all columns share a scan and
one aggregation; partial aggregation runs map-side, so a value or key that
holds a large share of the lines (most loans are current, with zero arrears)
never piles up in a single task. Exact quantiles use ``exact_quantiles``;
nothing is collected to the driver except bounded statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.domain import BOX_VARS, EDA_VARS, HIGH_RISK_RATINGS, NA_TOKENS
from riskbook.functions.parsing import (
    clean_text,
    is_unreadable_number,
    na_to_null,
    parse_number,
    percent,
    round_half_even,
)
from riskbook.operators.quantiles import exact_quantiles

DESCRIBE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95)


def extract_shapes(tables: dict, widths: dict | None = None) -> DataFrame:
    """Row and column counts of each named raw table.

    ``widths`` gives the column counts where a table stands for a raw one of the
    same rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("table_name"), "n_rows",
                       F.lit((widths or {}).get(name, len(df.columns))).cast("int").alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(typed: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: type, null count, null share (2 dp) and distinct non-null values.

    Exact counts come from ``_exact_column_counts``, and with ``approx`` estimates
    within ``rsd`` (relative standard deviation) from ``_estimated_column_counts``.
    """
    cols = typed.columns
    types = dict(typed.dtypes)
    per_column = _estimated_column_counts(typed, rsd) if approx else _exact_column_counts(typed)
    names = typed.sparkSession.createDataFrame(
        [(i, c, types[c]) for i, c in enumerate(cols)], "idx int, columna string, tipo string")
    unicos = "unicos_approx" if approx else "unicos"
    # A left join keeps every column when the table has no rows.
    nulos = F.coalesce(F.col("nulos"), F.lit(0)).cast("bigint")
    return (names.join(F.broadcast(per_column), "idx", "left")
                 .orderBy("idx")
                 .select("columna", "tipo", nulos.alias("nulos"),
                         round_half_even(percent(nulos, "__n"), 2).alias("pct_nulos"),
                         F.coalesce(F.col("unicos"), F.lit(0)).cast("bigint").alias(unicos)))


def _estimated_column_counts(typed: DataFrame, rsd: float) -> DataFrame:
    """(idx, nulos, unicos, __n) per column of ``typed``, in one pass.

    Each value becomes one narrow (column index, value) row, and each task keeps one
    small set of sketches for every column. With aggregates for every column of a wide
    row instead, Spark would update tens of thousands of buffer fields in one go.
    """
    of_kind = {"double": "d", "bigint": "w"}
    entries = [F.struct(F.lit(i).alias("idx"), *[
        (F.col(c) if of_kind.get(kind, "t") == name else F.lit(None)).cast(to).alias(name)
        for name, to in (("t", "string"), ("d", "double"), ("w", "bigint"))])
        for i, (c, kind) in enumerate(typed.dtypes)]
    return typed.select(F.inline(F.array(*entries))).groupBy("idx").agg(
        F.count_if(F.col("t").isNull() & F.col("d").isNull() & F.col("w").isNull()).alias("nulos"),
        F.greatest(*[F.approx_count_distinct(v, rsd) for v in "tdw"]).alias("unicos"),
        F.count(F.lit(1)).alias("__n"))


def _exact_column_counts(typed: DataFrame) -> DataFrame:
    """(idx, nulos, unicos, __n) per column of ``typed``, in one pass.

    Each row becomes one narrow (column index, value) entry per column; a
    first grouping by (index, value) collapses repeats map-side, so a value
    held by a third of all rows costs one row per task; a second grouping
    per column counts the distinct values and reads the null count off the
    null group. Strings and integers travel as text, floating-point values as
    doubles, so distinctness follows Spark's grouping of each type.
    """
    cols = typed.columns
    types = dict(typed.dtypes)
    entries = []
    for i, c in enumerate(cols):
        x = F.col(c)
        if types[c] in ("double", "float"):
            text, num = F.lit(None).cast("string"), x.cast("double")
        else:
            text, num = x.cast("string"), F.lit(None).cast("double")
        entries.append(F.struct(F.lit(i).alias("idx"), text.alias("t"), num.alias("d")))
    values = (typed.select(F.inline(F.array(*entries)))
                   .groupBy("idx", "t", "d").agg(F.count(F.lit(1)).alias("n")))
    is_null = F.col("t").isNull() & F.col("d").isNull()
    return values.groupBy("idx").agg(
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).alias("nulos"),
        F.count_if(~is_null).alias("unicos"),
        F.sum("n").alias("__n"))


def describe_measures(typed: DataFrame, cols=EDA_VARS) -> DataFrame:
    """count, mean, sample std, min, p25/p50/p75/p90/p95, max and CV per measure."""
    cols = list(cols)
    df = typed.select(*cols)
    q = exact_quantiles(df, cols, DESCRIBE_PROBS)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"),
                 F.stddev_samp(c).alias(f"s{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        mean, std = F.col(f"m{i}"), F.col(f"s{i}")
        cv = F.when((mean != 0) & std.isNotNull(), round_half_even(std / mean, 2))
        rows.append(F.struct(
            F.lit(c).alias("variable"), F.col(f"n{i}").alias("count"), mean.alias("mean"),
            std.alias("std"), F.col(f"lo{i}").alias("min"),
            *[F.lit(q[(c, p)]).cast("double").alias(name)
              for p, name in zip(DESCRIBE_PROBS, ("p25", "p50", "p75", "p90", "p95"))],
            F.col(f"hi{i}").alias("max"), cv.alias("coef_variacion")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rating_distribution(typed: DataFrame) -> DataFrame:
    """Lines per cleaned rating (null kept as a group) and their share, 1 dp."""
    counts = typed.groupBy(F.col("Calificacion_Sbs").alias("calificacion")).agg(
        F.count(F.lit(1)).alias("cantidad"))
    total = F.sum("cantidad").over(Window.partitionBy())
    return counts.select("calificacion", "cantidad",
                         round_half_even(percent("cantidad", total), 1).alias("pct"))


def status_distribution(raw: DataFrame) -> DataFrame:
    """Lines per loan status exactly as stored; nulls and missing spellings left out."""
    s = F.col("Estado_Credito")
    return (raw.where(s.isNotNull() & ~s.isin(*NA_TOKENS))
               .groupBy(s.alias("estado")).agg(F.count(F.lit(1)).alias("cantidad")))


def histogram(typed: DataFrame, col: str, bins: int = 60, upper: float | None = None) -> DataFrame:
    """Equal-width histogram over the column's own range, empty bins kept.

    With ``upper``, only values at most ``upper`` are counted and the range is
    recomputed over them. A constant column spans value +/- 0.5; the last bin
    is closed. Returns (bin, lower, upper, n).
    """
    x = F.col(col)
    vals = typed.select(x.alias("x")).where(F.col("x").isNotNull())
    if upper is not None:
        vals = vals.where(F.col("x") <= F.lit(float(upper)))
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if rng.lo is None:
        return typed.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(rng.lo), float(rng.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # The quotient may round across an edge, so the published edges decide.
    near = F.floor((F.col("x") - F.lit(lo)) / F.lit(width))
    edge = lambda k: F.lit(lo) + k * F.lit(width)
    b = F.when(F.col("x") >= edge(near + 1), near + 1).when(F.col("x") < edge(near), near - 1).otherwise(near)
    b = F.greatest(F.least(b, F.lit(bins - 1)), F.lit(0)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = typed.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
                 .select("bin",
                         (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                         (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_statistics(typed: DataFrame, cols=BOX_VARS, trim_q: float = 0.99) -> dict:
    """Per column, after dropping values above the ``trim_q`` quantile:
    n, quartiles, whiskers (furthest kept values within 1.5 IQR, never inside
    the box) and the outlier count. Returns a small dict keyed by column."""
    cols = list(cols)
    df = typed.select(*cols)
    cut = exact_quantiles(df, cols, [trim_q])
    kept = df.select(*[F.when(F.col(c) <= F.lit(cut[(c, trim_q)]), F.col(c)).alias(c)
                       for c in cols])
    quart = exact_quantiles(kept, cols, [0.25, 0.5, 0.75])
    aggs = []
    stats = {}
    for i, c in enumerate(cols):
        q1, med, q3 = quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)]
        stats[c] = {"q1": q1, "median": med, "q3": q3, "cut": cut[(c, trim_q)]}
        if q1 is None:
            aggs += [F.lit(None).alias(f"wl{i}"), F.lit(None).alias(f"wh{i}")]
            continue
        iqr = q3 - q1
        x = F.col(c)
        aggs += [F.min(F.when(x >= F.lit(q1 - 1.5 * iqr), x)).alias(f"wl{i}"),
                 F.max(F.when(x <= F.lit(q3 + 1.5 * iqr), x)).alias(f"wh{i}")]
    aggs += [F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]
    row = kept.agg(*aggs).first()
    for i, c in enumerate(cols):
        s = stats[c]
        s["n"] = row[f"n{i}"]
        if s["q1"] is None:
            s["whisker_low"] = s["whisker_high"] = None
            continue
        s["whisker_low"] = min(row[f"wl{i}"], s["q1"]) if row[f"wl{i}"] is not None else s["q1"]
        s["whisker_high"] = max(row[f"wh{i}"], s["q3"]) if row[f"wh{i}"] is not None else s["q3"]
    return stats


def _outlier_flag(c: str, s: dict):
    x = F.col(c)
    if s["q1"] is None:
        return F.lit(False)
    return ((x <= F.lit(s["cut"])) & ((x < F.lit(s["whisker_low"])) | (x > F.lit(s["whisker_high"]))))


def box_summary(typed: DataFrame, cols=BOX_VARS, trim_q: float = 0.99) -> DataFrame:
    """Box-plot figures per amount after trimming values above ``trim_q``."""
    cols = list(cols)
    stats = box_statistics(typed, cols, trim_q)
    counts = typed.agg(*[F.count_if(_outlier_flag(c, stats[c])).alias(f"o{i}")
                         for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("variable"), F.lit(stats[c]["n"]).cast("bigint").alias("n"),
                     *[F.lit(stats[c][k]).cast("double").alias(k)
                       for k in ("q1", "median", "q3", "whisker_low", "whisker_high")],
                     F.col(f"o{i}").cast("bigint").alias("n_outliers"))
            for i, c in enumerate(cols)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def amount_outliers(typed: DataFrame, cols=BOX_VARS, trim_q: float = 0.99) -> DataFrame:
    """The lines the box summary counts as outliers: (variable, line_no, value)."""
    cols = list(cols)
    stats = box_statistics(typed, cols, trim_q)
    items = [F.when(_outlier_flag(c, stats[c]),
                    F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")))
             for c in cols]
    return (typed.select("line_no", F.explode(F.filter(F.array(*items), lambda s: s.isNotNull()))
                         .alias("r"))
                 .select("r.variable", "line_no", "r.value"))


def correlations(typed: DataFrame, cols=EDA_VARS) -> DataFrame:
    """Pearson correlation of every ordered pair, over lines where both are present.

    Null with fewer than two such lines or a constant side; the matrix is
    symmetric with 1 on a non-degenerate diagonal. One aggregation computes
    every pair's co-moments.
    """
    cols = list(cols)
    if len(cols) < 2:
        raise ValueError("correlations need at least two columns")
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]), F.col(cols[j])
        aggs += [F.regr_count(b, a).alias(f"n{i}_{j}"), F.regr_sxx(b, a).alias(f"xx{i}_{j}"),
                 F.regr_syy(b, a).alias(f"yy{i}_{j}"), F.regr_sxy(b, a).alias(f"xy{i}_{j}")]
    wide = typed.select(*cols).agg(*aggs)
    rows = []
    for i, j in pairs:
        n, xx, yy, xy = (F.col(f"{p}{i}_{j}") for p in ("n", "xx", "yy", "xy"))
        ok = (n >= 2) & (xx > 0) & (yy > 0)
        r = F.lit(1.0) if i == j else F.try_divide(xy, F.sqrt(xx * yy))
        corr = F.when(ok, r)
        rows.append(F.struct(F.lit(cols[i]).alias("var_a"), F.lit(cols[j]).alias("var_b"),
                             corr.alias("corr")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("var_a"), F.lit(cols[i]).alias("var_b"),
                                 corr.alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def risk_headline(typed: DataFrame) -> DataFrame:
    """Counts and shares of high-risk, in-arrears and in-litigation lines.

    Figures whose column the table lacks are left out."""
    counted = {"high_risk": ("Calificacion_Sbs", lambda x: x.isin(*HIGH_RISK_RATINGS)),
               "in_arrears": ("Dias_Mora", lambda x: x > 0),
               "judicial": ("Capital_Judicial", lambda x: x > 0)}
    held = {name: test(F.col(c)) for name, (c, test) in counted.items() if c in typed.columns}
    agg = typed.agg(F.count(F.lit(1)).alias("n_lines"),
                    *[F.count_if(test).alias(f"n_{name}") for name, test in held.items()])
    return agg.select("n_lines", *[
        column for name in held
        for column in (F.col(f"n_{name}"), percent(f"n_{name}", "n_lines").alias(f"pct_{name}"))])


def unparseable_counts(raw: DataFrame, table_name: str, cols) -> DataFrame:
    """Per numeric column: stored nulls, missing spellings, unreadable and valid values."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count_if(x.isNull()).alias(f"z{i}"),
                 F.count_if(x.isin(*NA_TOKENS)).alias(f"t{i}"),
                 F.count(parse_number(c)).alias(f"v{i}")]
    # What is neither missing nor a number is unreadable, so each value is read once.
    wide = raw.agg(F.count(F.lit(1)).alias("n"), *aggs).withColumns({
        f"u{i}": F.col("n") - F.col(f"z{i}") - F.col(f"t{i}") - F.col(f"v{i}") for i in range(len(cols))})
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("columna"),
                     F.col(f"z{i}").alias("n_null"), F.col(f"t{i}").alias("n_na_token"),
                     F.col(f"u{i}").alias("n_unreadable"), F.col(f"v{i}").alias("n_valid"))
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unreadable_lines(raw: DataFrame, table_name: str, cols) -> DataFrame:
    """Lines holding a present value that does not read as a number, with the
    names of those columns: (table_name, line_no, columns)."""
    names = F.filter(F.array(*[F.when(is_unreadable_number(c), F.lit(c)) for c in cols]),
                     lambda s: s.isNotNull())
    return (raw.select(F.lit(table_name).alias("table_name"), "line_no", names.alias("columns"))
               .where(F.size("columns") > 0))


def repeated_lines(raw: DataFrame, table_name: str, key: str = "line_no") -> DataFrame:
    """Lines repeating another line word for word apart from ``key``."""
    content = [c for c in raw.columns if c != key]
    groups = raw.groupBy(*content).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("c") > 1).alias("n_groups"),
    ).select(F.lit(table_name).alias("table_name"), "n_lines", "n_distinct",
             (F.col("n_lines") - F.col("n_distinct")).alias("n_extra"), "n_groups")


def raw_value_map(raw: DataFrame, col: str, derive) -> DataFrame:
    """One row per distinct stored value (null included) with its line count and
    the columns ``derive(cleaned)`` returns, computed on the few distinct values."""
    counts = raw.groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n_lines"))
    cleaned = clean_text(F.col("raw"))
    return counts.select("raw", "n_lines", *derive(cleaned))


__all__ = [
    "amount_outliers", "box_statistics", "box_summary", "correlations", "describe_measures",
    "extract_shapes", "histogram", "na_to_null", "quality_report", "rating_distribution",
    "raw_value_map", "repeated_lines", "risk_headline", "status_distribution",
    "unparseable_counts", "unreadable_lines",
]
