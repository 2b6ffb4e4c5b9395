"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a column
in one buffer and merges them all in a single task, which cannot hold a
portfolio of billions of distinct amounts. ``exact_quantiles`` instead:

1. makes one pass computing, for every column at once, the non-null count and
   a Greenwald-Khanna sketch (``percentile_approx``) at a little below and a
   little above each wanted probability. The sketch's rank error bound makes
   these two values bracket the exact order statistics.
2. makes a second pass that keeps, per wanted quantile, only the values inside
   its bracket (grouped by value, so ties collapse map-side) plus one running
   count of the values below it. These are range-partitioned in value order and
   stored; the partitions' totals tell which partition holds a wanted rank, and
   a running sum inside that partition alone picks it.

Both passes batch every column and probability into one job. Quantiles use
linear interpolation between order statistics: for sorted values
v0..v(n-1), quantile q sits at position q*(n-1).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.session import fresh_work_dir

DEFAULT_ACCURACY = 10_000


def _bracket_probs(p: float, accuracy: int) -> tuple[float, float]:
    margin = 3.0 / accuracy
    return max(0.0, p - margin), min(1.0, p + margin)


def exact_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY,
                    extra_aggs: dict | None = None) -> dict:
    """Exact linear-interpolation quantiles of several columns.

    Returns ``{(column, p): value}`` plus ``{(column, 'count'): n}`` and
    ``{'rows': total rows}``; a column without values gives None for every p.
    ``extra_aggs`` (name -> aggregate Column) ride along in the first pass and
    come back under their names. The result is small (columns x
    probabilities) and is meant to feed later expressions as literals.
    """
    columns = list(columns)
    probs = [float(p) for p in probs]
    extra_aggs = extra_aggs or {}
    sketch_probs = sorted({b for p in probs for b in _bracket_probs(p, accuracy)})
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [agg.alias(f"__x_{name}") for name, agg in extra_aggs.items()]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, sketch_probs, accuracy).alias(f"s{i}")]
    first = df.agg(*aggs).first()

    result: dict = {"rows": first["__rows"]}
    for name in extra_aggs:
        result[name] = first[f"__x_{name}"]
    targets = []  # (target id, column index, lower rank, upper rank, bracket lo, bracket hi)
    for i, c in enumerate(columns):
        n = first[f"n{i}"]
        result[(c, "count")] = n
        if not n:
            for p in probs:
                result[(c, p)] = None
            continue
        sketch = dict(zip(sketch_probs, first[f"s{i}"]))
        for p in probs:
            pos = p * (n - 1)
            lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
            bp_lo, bp_hi = _bracket_probs(p, accuracy)
            b_lo = first[f"lo{i}"] if bp_lo == 0.0 else sketch[bp_lo]
            b_hi = first[f"hi{i}"] if bp_hi == 1.0 else sketch[bp_hi]
            targets.append([len(targets), i, p, lo_rank, hi_rank, pos, b_lo, b_hi])

    if targets:
        picked = _pick_ranks(df, columns, targets)
        failed = [t for t in targets if t[0] not in picked]
        if failed:
            # The sketch bound did not hold for these (possible only for tiny
            # inputs); widen their brackets to the full range and pick again.
            for t in failed:
                t[6], t[7] = first[f"lo{t[1]}"], first[f"hi{t[1]}"]
            picked.update(_pick_ranks(df, columns, failed))
        for t in targets:
            tid, i, p, lo_rank, hi_rank, pos = t[:6]
            v_lo, v_hi = picked[tid]
            frac = pos - lo_rank
            result[(columns[i], p)] = v_lo if frac == 0 else v_lo + (v_hi - v_lo) * frac
    return result


#: Rows of the sample that brackets are taken from, about; the driver holds them.
BRACKET_ROWS = 200_000


@dataclass
class ValueRanges:
    """What brackets for ranks are made from, for several columns."""

    rows: int
    counts: dict             # values present in each column
    smallest: dict
    largest: dict
    sample: dict             # a sorted sample of each column's values


def value_ranges(df: DataFrame, columns) -> ValueRanges:
    """Counts, extremes and a bounded sample of ``columns``, which should be persisted."""
    xs = [F.col(c).cast("double").alias(c) for c in columns]
    df = df.select(*xs)
    seen = df.agg(F.count(F.lit(1)), *[f(c) for c in columns for f in (F.count, F.min, F.max)]).first()
    share = BRACKET_ROWS / max(seen[0], 1)
    drawn = (df if share >= 1 else df.sample(share, 42)).toPandas()
    by = lambda at: dict(zip(columns, seen[at::3]))
    return ValueRanges(seen[0], by(1), by(2), by(3), {c: np.sort(drawn[c].dropna().to_numpy(float)) for c in columns})


def values_at_ranks(df: DataFrame, seen: ValueRanges, ranks: dict) -> dict:
    """{(column, rank): value} for the wanted ``ranks`` of each column's sorted values,
    counted from 0 without nulls.

    The sample only tells between which values a rank must be looked for. The values
    there are counted exactly, and a rank outside its bracket is looked for in the whole
    column, so the result does not depend on the sample."""
    columns, targets = list(ranks), []
    for i, c in enumerate(columns):
        drawn, n = seen.sample[c], seen.counts[c]
        for rank in sorted(ranks[c]):
            p = rank / max(n - 1, 1)
            slack = 6 * math.sqrt(p * (1 - p) * len(drawn)) + 12
            low, high = math.floor(p * len(drawn) - slack), math.ceil(p * len(drawn) + slack)
            targets.append([len(targets), i, p, rank, rank, rank,
                            float(drawn[low]) if low >= 0 else seen.smallest[c],
                            float(drawn[high]) if high < len(drawn) else seen.largest[c]])
    picked = _pick_ranks(df, columns, targets) if targets else {}
    if missed := [t for t in targets if t[0] not in picked]:
        for t in missed:
            t[6], t[7] = seen.smallest[columns[t[1]]], seen.largest[columns[t[1]]]
        picked |= _pick_ranks(df, columns, missed)
    return {(columns[t[1]], t[3]): picked[t[0]][0] for t in targets}


def around(p: float, n: int) -> tuple[int, int]:
    """The ranks between which quantile ``p`` of ``n`` values lies."""
    return math.floor(p * (n - 1)), math.ceil(p * (n - 1))


def interpolated(p: float, n: int, value) -> float | None:
    """Quantile ``p`` of ``n`` values, given the value at each rank; None without values."""
    if not n:
        return None
    low, high = (value(rank) for rank in around(p, n))
    part = p * (n - 1) - math.floor(p * (n - 1))
    return low if part == 0 else low + (high - low) * part


def _bracket_counts(df: DataFrame, columns, targets) -> DataFrame:
    """(t, v, c): per target, counts of each value inside its bracket, and one
    row with v null counting the values below it. Ties collapse map-side.

    The brackets travel as a small broadcast table (one row per target)
    rather than as literals, so the generated code is the same on every call
    and is compiled once.
    """
    long = (df.select(F.explode(F.array(*[
                F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x"))
                for i, c in enumerate(columns)])).alias("s"))
              .select("s.i", "s.x").where(F.col("x").isNotNull()))
    brackets = df.sparkSession.createDataFrame(
        [(t[0], t[1], float(t[6]), float(t[7])) for t in targets],
        "t int, i int, lo double, hi double")
    kept = (long.join(F.broadcast(brackets), "i")
                .where(F.col("x") <= F.col("hi"))
                .select("t", F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("v")))
    return kept.groupBy("t", "v").agg(F.count(F.lit(1)).alias("c"))


def _pick_ranks(df: DataFrame, columns, targets) -> dict:
    """For each target, the values at its lower and upper rank, if bracketed."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_work_dir(spark, "quantile-brackets")
    (_bracket_counts(df, columns, targets)
        .repartitionByRange(parts, F.col("t"), F.col("v").asc_nulls_first())
        .withColumn("part", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.schema("t int, v double, c long, part int").parquet(path)
    # At most one row for each target and partition.
    totals = sorted(tuple(r) for r in counts.groupBy("t", "part").agg(F.sum("c")).collect())
    wanted, before = [], {}
    ranks = {t[0]: (t[3], t[4]) for t in targets}
    for t, part, n in totals:
        start = before.get(t, 0)
        before[t] = start + n
        wanted += [(t, part, start, rank) for rank in sorted(set(ranks[t])) if start <= rank < start + n]
    if not wanted:
        return {}
    w = Window.partitionBy("t", "part", "rank").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    places = F.broadcast(spark.createDataFrame(wanted, "t int, part int, start long, rank long"))
    hits = (counts.join(places, ["t", "part"]).withColumn("stop", F.col("start") + F.sum("c").over(w))
                  .where((F.col("rank") < F.col("stop")) & (F.col("rank") >= F.col("stop") - F.col("c")))
                  .select("t", "rank", "v").collect())
    value = {(r.t, r.rank): r.v for r in hits if r.v is not None}
    return {t: (value[t, lo], value[t, hi]) for t, (lo, hi) in ranks.items()
            if (t, lo) in value and (t, hi) in value}


def approx_quantiles(df: DataFrame, columns, probs, rank_error: float = 0.001) -> DataFrame:
    """One-pass approximate quantiles whose rank lies within ``rank_error * n``.

    Returns a long DataFrame (variable, q, value, count); ``value`` is an actual
    value of the column, ``count`` the exact number of non-null values.
    """
    accuracy = int(math.ceil(2.0 / rank_error))
    probs = [float(p) for p in probs]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, probs, accuracy).alias(f"s{i}"), F.count(x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.lit(p).alias("q"),
                 F.col(f"s{i}")[j].alias("value"), F.col(f"n{i}").alias("count"))
        for i, c in enumerate(columns) for j, p in enumerate(probs)]))
    return wide.select(stack.alias("r")).select("r.variable", "r.q", "r.value", "r.count")
