"""How stable the risk segments are: refits on resampled books against the final ones.

A resample draws as many lines as the book has, with replacement. It is kept as the
number of times each line was drawn, so all refits share the book's own rows and the
passes over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.domain import FEATURES
from riskbook.operators import kmeans as km
from riskbook.operators.numbering import numbered
from riskbook.plans import segmentation as sg
from riskbook.session import stored

RUNS = 10
#: A draw takes a line once on average, and as often as this many bits can tell with a
#: chance below 1e-80.
COUNT_BITS = 6
DRAWS_PER_WORD = 10


def resampled(lines: DataFrame, seeds: dict[str, int], key: str = "line_no") -> DataFrame:
    """``lines`` with a column for each of ``seeds``: how often that draw took the line.

    Every draw takes as many lines as there are, each picked by a hash of the seed and
    its turn, so it is the same under any partitioning. ``lines`` should be stored.
    """
    total = lines.count()
    if not total:
        return lines.select("*", *[F.lit(0).cast("long").alias(name) for name in seeds])
    names = list(seeds)
    # The counts of several draws share a whole number, so that little is shuffled.
    word = lambda run: f"_w{run // DRAWS_PER_WORD}"
    shift = lambda run: COUNT_BITS * (run % DRAWS_PER_WORD)
    words = sorted({word(run) for run in range(len(names))})
    picks = F.array(*[F.struct(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)).alias("_place"), *[
        F.lit(1 << shift(run) if w == word(run) else 0).cast("long").alias(w) for w in words])
                      for run, seed in enumerate(seeds.values())])
    drawn = lines.sparkSession.range(total).select(F.inline(picks)).groupBy("_place").agg(
        *[F.sum(w).alias(w) for w in words]).select("_place", *[
            F.shiftright(word(run), shift(run)).bitwiseAND(F.lit((1 << COUNT_BITS) - 1)).alias(name)
            for run, name in enumerate(names)])
    placed = numbered(lines, [key], "_place")
    return placed.join(drawn, "_place", "left").drop("_place").fillna(0, names)


def adjusted_rand(shared: DataFrame, run: str, left: str, right: str, n: str) -> DataFrame:
    """``shared`` with column ``adjusted_rand``: how far two labellings agree, corrected
    for chance, from the lines ``n`` that each pair of labels shares. 1 means that they
    agree fully, and stands where only one outcome is possible."""
    pairs = lambda x: x.cast("double") * (x - 1) / 2
    by = lambda *columns: F.sum(n).over(Window.partitionBy(run, *columns))
    whole = Window.partitionBy(run)
    totals = shared.withColumns({"_a": by(left), "_b": by(right), "_all": by()})
    # Each total counts once: its pairs are spread over its rows by their share of lines.
    part = lambda total: F.sum(pairs(F.col(total)) * F.col(n) / F.col(total)).over(whole)
    both, a, b = F.sum(pairs(F.col(n))).over(whole), part("_a"), part("_b")
    chance = F.try_divide(a * b, pairs(F.col("_all")))
    return totals.withColumn("adjusted_rand", F.coalesce(
        F.try_divide(both - chance, (a + b) / 2 - chance), F.lit(1.0))).drop("_a", "_b", "_all")


def refit_agreement(prepared: DataFrame, final: km.KMeansModel, features, seeds: dict[int, int],
                    n_starts: int, max_iter: int) -> DataFrame:
    """(run, cluster, refit_cluster, n_lines, adjusted_rand) for every run of ``seeds``.

    Each run fits as many centroids as ``final`` has to its own resample and labels
    every line, drawn or not."""
    columns = {f"drawn_{run}": seed for run, seed in seeds.items()}
    book = stored(resampled(prepared.select("line_no", *features), columns), "resampled")
    models = km.fit_weighted(book, features, final.k, columns, n_starts, max_iter)
    shared = km.shared_lines(book, final, {run: models[name] for run, name in zip(seeds, columns)})
    return adjusted_rand(shared, "run", "cluster", "refit_cluster", "n_lines")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten refits on resampled books, compared with the final segments."""
    fit = sg.fit_segmentation(spark, data_dir)
    return refit_agreement(fit.prepared, fit.model, FEATURES, {run: sg.SEED + run for run in range(1, RUNS + 1)},
                           sg.FINAL_STARTS, sg.FINAL_MAX_ITER)
