"""Seeded, multi-start k-means on DataFrames, deterministic under any partitioning.

Why not ``pyspark.ml.clustering.KMeans``: its seeding draws per partition
(the random stream depends on the partition index), so the same seed gives
different centroids when the input is split differently, and it fits one
start per job. Here every random choice is a hash of (seed, start, step, cell),
and all starts of all requested k advance together:

* All starts run first on a summary of the lines: a grid whose step is the finest
  that leaves at most ``SUMMARY_CELLS`` occupied cells, each with its lines' mean and
  number. Every start is a task of its own there, seeded by k-means++ (exact draws
  with probability proportional to weight times squared distance, taken as the cell
  minimising ``-ln(u) / (w d^2)``) and iterated until it rests.
* Starts that came to rest in the same place go on as one, and those that end well
  above the best of their k are given up. Full passes over all lines finish the
  others, which is a matter of a few iterations.
* Lloyd iterations label each line with its nearest centre under every
  active model at once. Each task reduces its rows to one partial row per
  (model, cluster) (count, coordinate sums, squared distances), and Spark
  sums the partial rows, so the shuffle carries a few rows per model and
  cluster per task however the lines are skewed. Only the centroids (models
  x k x features numbers) reach the driver.
* The per-row distance work runs in an Arrow-batched ``mapInPandas`` kernel
  with the centroids passed as data. Written as SQL expressions, the
  centroids would be literals: dozens of models times k distance terms
  overflow the generated-code size limit, and every iteration's new
  literals would force a fresh compilation.
* An emptied cluster is moved to the line farthest from its centre.
* A model stops when no centroid coordinate moves by more than ``tol``
  relative, or after ``max_iter`` iterations. Among starts of the same k the
  lowest inertia wins, ties to the lower start number.

Persist the input (or checkpoint it) before fitting; every iteration scans it.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.session import stored

_TWO53 = float(2 ** 53)


@dataclass
class KMeansModel:
    """Fitted centroids of one k-means model."""

    features: list
    centroids: list          # k lists of coordinates
    sizes: list              # lines nearest to each centroid at the last pass
    inertia: float
    iterations: int
    start: int
    seed: int
    converged: bool

    @property
    def k(self) -> int:
        return len(self.centroids)

    def reordered(self, order) -> "KMeansModel":
        """The same model with its clusters numbered in the given order."""
        return replace(self, centroids=[self.centroids[j] for j in order],
                       sizes=[self.sizes[j] for j in order])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "KMeansModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1) \
             .write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        return cls.from_json(spark.read.text(path).first()[0])


def squared_distance(features, centre) -> Column:
    """Squared Euclidean distance from the feature columns to a literal point."""
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
             for f, c in zip(features, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(features, centroids) -> Column:
    """struct(d2, j): squared distance to, and number of, the nearest centroid;
    exact ties go to the smaller number."""
    return F.least(*[F.struct(squared_distance(features, c).alias("d2"), F.lit(j).alias("j"))
                     for j, c in enumerate(centroids)]) if len(centroids) > 1 else \
        F.struct(squared_distance(features, centroids[0]).alias("d2"), F.lit(0).alias("j"))


def assign(df: DataFrame, model: KMeansModel, keep=("line_no",)) -> DataFrame:
    """Label each row with its nearest centroid: (keep..., cluster, distance)."""
    best = nearest(model.features, model.centroids)
    return df.select(*keep, best.alias("__b")).select(
        *keep, F.col("__b.j").cast("int").alias("cluster"),
        F.sqrt(F.col("__b.d2")).alias("distance"))


_MASK64 = (1 << 64) - 1


def _mix(x):
    """splitmix64 finaliser on uint64 arrays: a well-spread deterministic hash."""
    import numpy as np
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform_draws(seed: int, start: int, step: int, ids):
    """Uniform numbers in (0, 1), one per id, fixed by (seed, start, step, id)."""
    import numpy as np
    with np.errstate(over="ignore"):
        base = _mix(np.uint64((seed * 1_000_003 + start * 10_007 + step) & _MASK64)
                    + np.uint64(0x9E3779B97F4A7C15))
        h = _mix(ids.astype(np.uint64) ^ base)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / _TWO53


#: Cells of the summary at most, give or take the estimate's error; a start's task and
#: the driver hold as much.
SUMMARY_CELLS = 1 << 15
#: Grid steps tried, as halvings of the largest absolute value.
SUMMARY_LEVELS = range(2, 18)
#: Starts that rest this far above the best inertia of their k are given up.
HOPELESS = 1.05
#: Sums of a cell are taken in whole multiples of the largest value over this.
CELL_SCALE = 1 << 30


def gridded(df: DataFrame, features, largest: float, keep=()) -> DataFrame:
    """``keep``, the features as whole numbers (c0, c1, ...) and the grid cell that each
    row is in (g0, g1, ...), in the finest grid of at most ``SUMMARY_CELLS`` filled cells.

    A whole number counts steps of ``largest`` over ``CELL_SCALE``."""
    names = [f"c{i}" for i in range(len(features))]
    whole = df.select(*keep, *[
        F.rint(F.col(f) * F.lit(CELL_SCALE / (largest or 1.0))).cast("long").alias(n)
        for f, n in zip(features, names)])
    cells = lambda level: [F.shiftright(n, CELL_SCALE.bit_length() - 1 - level) for n in names]

    def fitting(levels) -> list:
        filled = whole.agg(*[F.approx_count_distinct(F.xxhash64(*cells(level)), 0.05) for level in levels]).first()
        return [level for level, n in zip(levels, filled) if n <= 0.9 * SUMMARY_CELLS]

    # Finer steps fill more cells: every fourth step first, then those up to the next.
    finest = max(fitting(SUMMARY_LEVELS[3::4]), default=SUMMARY_LEVELS[0] - 1)
    if finest < SUMMARY_LEVELS[-1]:
        finest = max(fitting(range(finest + 1, finest + 4)), default=max(finest, SUMMARY_LEVELS[0]))
    return whole.select("*", *[c.alias(f"g{i}") for i, c in enumerate(cells(finest))])


def summarise(df: DataFrame, features, largest: float, weights=()) -> tuple[np.ndarray, np.ndarray]:
    """Mean and line count of every occupied grid cell, in the order of the cells.

    With ``weights``, names of whole-number columns, each gives a column of counts of
    its own. Whole-number sums make both the same under any partitioning."""
    d = len(features)
    counts = [F.sum(w).cast("long") for w in weights] or [F.count("*")]
    rows = gridded(df, features, largest, weights).groupBy(*[f"g{i}" for i in range(d)]).agg(
        F.count("*").alias("n"), F.array(*counts).alias("w"), F.array(*[F.sum(f"c{i}") for i in range(d)]).alias("s"))
    found = sorted(tuple(r) for r in rows.collect())
    step = (largest or 1.0) / CELL_SCALE
    means = np.array([[v / r[d] * step for v in r[d + 2]] for r in found], np.float64)
    return means.reshape(-1, d), np.array([r[d + 1] for r in found], np.float64).reshape(len(found), -1)


def _rested(points, weights, k: int, seed: int, start: int, max_iter: int) -> tuple[float, np.ndarray]:
    """Inertia and centroids of one start on weighted points, seeded by k-means++."""
    ids, centres, d2 = np.arange(len(points)), [], np.ones(len(points))
    for step in range(k):
        with np.errstate(divide="ignore"):
            key = -np.log(uniform_draws(seed, start, step, ids)) / (weights * d2)
        i = int(np.argmin(key))
        # With fewer distinct points than centres the last one is repeated.
        centres.append(points[i] if np.isfinite(key[i]) else centres[-1])
        d2 = np.minimum(d2 if step else np.inf, ((points - centres[-1]) ** 2).sum(axis=1))
    C, cols = np.array(centres), _columns(points)
    for _ in range(max_iter):
        labels, d2 = _nearest(cols, C)
        total = np.bincount(labels, weights, minlength=k)
        sums = np.stack([np.bincount(labels, weights * x, minlength=k) for x in cols], axis=1)
        moved = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], points[np.argmax(d2 * (weights > 0))])
        still, C = np.allclose(moved, C, rtol=1e-9, atol=1e-12), moved
        if still:
            break
    return float(weights @ _nearest(cols, C)[1]), C


@dataclass
class _Start:
    """One start of one model on its way to a fit."""

    k: int
    number: int
    seed: int
    book: int                # which column of weights it is fitted to
    centroids: list
    iterations: int = 0
    converged: bool = False
    sizes: list | None = None
    inertia: float | None = None
    looked: list | None = None   # the centroids before the last update
    moved: float = 0.0           # how far that update moved one of them at most
    left: int = 0                # how many borders it has moved out of
    border: _Border | None = None  # the narrowest one that it is in

    def ahead(self) -> float:
        """How far its centroids may still move, judging by their last step."""
        return REACH * 4 ** self.left * self.moved


def _starts_from_summary(df, features, plans, largest, weights, max_iter) -> list[_Start]:
    """The starts worth finishing, for plans (k, start, seed, book)."""
    means, counts = summarise(df, features, largest, weights)
    if not len(means):
        raise ValueError("no rows to fit")

    def run(batches):
        for batch in batches:
            for at in batch["id"]:
                k, start, seed, book = plans[at]
                inertia, C = _rested(means, counts[:, book], k, seed, start, max_iter)
                yield pd.DataFrame([(at, inertia, C.ravel().tolist())], columns=["at", "inertia", "c"])

    spark = df.sparkSession
    tasks = min(len(plans), max(1, spark.sparkContext.defaultParallelism))
    found = {r["at"]: r for r in spark.range(0, len(plans), 1, tasks).mapInPandas(
        run, "at long, inertia double, c array<double>").collect()}
    kept, places = [], set()
    for at, (k, start, seed, book) in enumerate(plans):
        best = min(found[i].inertia for i, plan in enumerate(plans) if plan[0] == k and plan[3] == book)
        C = np.array(found[at].c).reshape(k, -1)
        place = (k, book, *np.round(np.sort(C.ravel()) / (largest or 1.0), 7).tolist())
        if found[at].inertia <= best * HOPELESS and place not in places:
            places.add(place)
            kept.append(_Start(k, start, seed, book, C.tolist()))
    return kept


def fit_kmeans(df: DataFrame, features, ks=(4,), n_starts: int = 15, seed: int = 42,
               max_iter: int = 300, tol: float = 1e-10, row_id: str = "line_no") -> dict:
    """Fit k-means for every k in ``ks`` with ``n_starts`` starts each.

    Returns {k: best KMeansModel}. All models share each data pass.
    """
    plans = [(k, s, seed, 0) for k in sorted({int(k) for k in ks}) for s in range(n_starts)]
    return {k: model for (k, _book), model in _fit(df, list(features), plans, (), max_iter, tol, row_id).items()}


def fit_weighted(df: DataFrame, features, k: int, weights: dict[str, int], n_starts: int = 15,
                 max_iter: int = 300, tol: float = 1e-10, row_id: str = "line_no") -> dict:
    """Fit ``k`` centroids once for each column of ``weights``, which holds how often
    each line counts (up to 255), with that column's seed. Returns {column: best
    KMeansModel}; all fits share each data pass."""
    names = list(weights)
    plans = [(k, s, weights[name], book) for book, name in enumerate(names) for s in range(n_starts)]
    found = _fit(df, list(features), plans, names, max_iter, tol, row_id)
    return {names[book]: model for (_k, book), model in found.items()}


def _fit(df, features, plans, weights, max_iter, tol, row_id) -> dict:
    """{(k, book): best KMeansModel} for plans (k, start, seed, book)."""
    df = df.select(row_id, *features, *weights)
    largest = _largest_values(df, features)
    shifts = _magnitude_shifts(largest)
    starts = dict(enumerate(_starts_from_summary(df, features, plans, max(largest), weights, max_iter)))

    def counted(active) -> dict:
        return {m: weights[starts[m].book] for m in active} if weights else {}

    def look(active) -> dict:
        stats = _lloyd_pass(df, features, {m: starts[m].centroids for m in active}, shifts, row_id, counted(active))
        for m in active:
            _sums, counts, starts[m].inertia = stats[m]
            starts[m].sizes = [counts.get(j, 0) for j in range(starts[m].k)]
        return stats

    def draw(lines, slow, stats) -> _Border:
        border = _border(lines, features, {m: starts[m].looked for m in slow}, {m: starts[m].ahead() for m in slow},
                         stats, shifts, row_id, counted(slow))
        for m in slow:
            starts[m].border = border
        return border

    borders: list[_Border] = []
    unsized: set = set()
    while active := [m for m, st in starts.items() if not st.converged and st.iterations < max_iter]:
        stats, within = {}, {}
        for border in borders:
            found = border.look({m: starts[m].centroids for m in active if m not in stats})
            stats |= found
            within |= dict.fromkeys(found, border)
        for m in active:
            if starts[m].border is not within.get(m):
                starts[m].border, starts[m].left = within.get(m), starts[m].left + 1
        if everywhere := [m for m in active if m not in stats]:
            stats |= look(everywhere)
        emptied = {m: starts[m].centroids for m in active if len(stats[m][1]) < starts[m].k}
        farthest = _farthest_rows(df, features, emptied, row_id) if emptied else {}
        for m in active:
            st, (sums, counts, _inertia) = starts[m], stats[m]
            new = [[math.ldexp(v / (counts[j] * SUM_SCALE), e) for v, e in zip(sums[j], shifts)]
                   if counts.get(j) else farthest.get(m, old) for j, old in enumerate(st.centroids)]
            st.converged = not any(abs(a - b) > tol * max(1.0, abs(b))
                                   for c, old in zip(new, st.centroids) for a, b in zip(c, old))
            st.moved = _farthest_move(new, st.centroids)
            st.looked, st.centroids = st.centroids, new
            st.iterations += 1
        going = [m for m in active if not starts[m].converged and starts[m].iterations < max_iter]
        # Borders are as wide as the moves that were ahead. Once those are much smaller,
        # a narrower border inside leaves fewer lines to look at.
        for border in list(borders):
            inside = [m for m in going if within.get(m) is border]
            slowed = [m for m in inside if starts[m].ahead() <= border.room(m, starts[m].looked)]
            if slowed and 2 * len(slowed) >= len(inside) and border.size > FEW_LINES:
                borders.insert(0, draw(border.lines, slowed, stats))
        # Starts that need more than two passes go on with the lines at their borders.
        if slow := [m for m in going if m in everywhere and m not in emptied and starts[m].iterations > 1]:
            borders.insert(0, draw(df, slow, stats))
        unsized |= set(active) - set(everywhere)
        unsized -= set(everywhere)
    # Models stopped by max_iter hold centroids one update ahead of their sizes and
    # inertia, and a look at the borders gives neither: one more pass for those.
    if stale := [m for m, st in starts.items() if not st.converged or m in unsized]:
        look(stale)
    best = {}
    for st in starts.values():
        cur = best.get((st.k, st.book))
        # Inertia is a floating-point sum whose last bits depend on how rows
        # are split into tasks; starts within that noise count as tied, and
        # the lower start wins.
        if cur is None or st.inertia < cur.inertia - 1e-9 * max(1.0, abs(cur.inertia)):
            best[st.k, st.book] = KMeansModel(
                features=features, centroids=st.centroids, sizes=st.sizes, inertia=st.inertia,
                iterations=st.iterations, start=st.number, seed=st.seed, converged=st.converged)
    return best


# Coordinate sums are exact, so the sums, and the centroids divided from them,
# do not depend on how rows are split into tasks or on summation order. Each
# coordinate x is rounded once to a multiple of 2**-40 (off by at most 2**-41)
# and held as two integers: a coarse part a = round(x * 2**16) and the
# remainder b = round((x - a / 2**16) * 2**40), which is below 2**23. Both are
# summed as integers; the sum in 2**-40 units is (sum a) * 2**24 + sum b.
FINE_BITS = 40
COARSE_BITS = 16
SUM_SCALE = 2 ** FINE_BITS
# A coordinate below 2**45 has a coarse part that fits in 61 bits. A feature with
# larger values is halved as often as it takes, which costs no precision.
MAGNITUDE_BITS = 45
# The coarse part is summed as a high part (a >> 31, below 2**30) and a low part
# (a & LOW31, below 2**31). Over a block of rows their sums stay below 2**53, so a
# matrix product in doubles gives them exactly.
LOW_BITS = 31
LOW31 = (1 << LOW_BITS) - 1
BLOCK_ROWS = 1 << 14
# A task's total travels as three integers of 40 bits each (the first one signed),
# which add up in 64 bits over up to 2**23 tasks.
PIECE_BITS = 40
PIECE = (1 << PIECE_BITS) - 1


def _largest_values(df, features) -> list[float]:
    largest = df.agg(*[F.max(F.abs(f)).alias(f) for f in features]).first()
    if any(v is not None and math.isinf(v) for v in largest):
        raise ValueError("features must be finite")
    return [v or 0.0 for v in largest]


def _magnitude_shifts(largest: list[float]) -> list[int]:
    """How often each feature must be halved for its sums to be exact."""
    return [max(0, math.frexp(v)[1] - MAGNITUDE_BITS) for v in largest]


def _exact_parts(X):
    """(a, b) integer arrays with x = a / 2**16 + b / 2**40 up to 2**-41."""
    a = np.rint(X * float(2 ** COARSE_BITS))
    b = np.rint((X - a / float(2 ** COARSE_BITS)) * float(SUM_SCALE))
    return a.astype(np.int64), b.astype(np.int64)


def _nearest(cols, C):
    """(number of, squared distance to) each row's nearest centroid, ties to the
    smaller number, from one array for each feature.

    Adds the squared terms feature by feature, in the same order as
    ``squared_distance``, with whole columns at a time for one centroid after another.
    """
    labels = np.zeros(len(cols[0]), np.int64)
    best = np.full(len(cols[0]), np.inf)
    diff = np.empty_like(best)
    for j, centre in enumerate(C):
        d2 = np.square(cols[0] - centre[0])
        for x, c in zip(cols[1:], centre[1:]):
            np.subtract(x, c, out=diff)
            np.add(d2, np.square(diff, out=diff), out=d2)
        labels[d2 < best] = j
        np.minimum(best, d2, out=best)
    return labels, best


def _blocks(batches, features, row_id):
    """(ids, features, whole block) of at most BLOCK_ROWS rows each."""
    for b in batches:
        for at in range(0, len(b), BLOCK_ROWS):
            block = b.iloc[at:at + BLOCK_ROWS]
            yield block[row_id].to_numpy(dtype=np.int64), block[list(features)].to_numpy(dtype=np.float64), block


def _columns(X):
    return [np.ascontiguousarray(x) for x in X.T]


def _lloyd_pass(df, features, centroids_by_model: dict, shifts: list[int],
                row_id: str = "line_no", weights: dict | None = None) -> dict:
    """One pass over the data for every model at once.

    Each task labels its rows under every model (nearest centroid, ties to the
    smaller number) and emits, per (model, cluster), the count, the summed squared
    distance and the exact fixed-point coordinate sums. Spark adds these partial
    rows up. Returns {model: (sums, counts, inertia)}, sums in SUM_SCALE units of
    the features halved ``shifts`` times. A model with a column in ``weights`` counts
    each row as often as that says.
    """
    d = len(features)
    cents = {m: np.asarray(c, dtype=np.float64) for m, c in centroids_by_model.items()}
    pieces = [f"{p}{i}" for i in range(d) for p in ("high", "mid", "low")]
    names = ["m", "j", "n", "d2", *pieces]

    def partial(batches):
        counts = {m: np.zeros(len(C), np.int64) for m, C in cents.items()}
        spread = {m: np.zeros(len(C)) for m, C in cents.items()}
        parts = {m: np.zeros((len(C), 3 * d), np.int64) for m, C in cents.items()}
        for _ids, X, block in _blocks(batches, features, row_id):
            A, B = _exact_parts(np.ldexp(X, -np.array(shifts)))
            P = np.concatenate([A >> LOW_BITS, A & LOW31, B], axis=1).astype(np.float64)
            cols = _columns(X)
            for m, C in cents.items():
                lab, d2 = _nearest(cols, C)
                member = (lab == np.arange(len(C))[:, None]).astype(np.float64)
                if weights:
                    member *= block[weights[m]].to_numpy(dtype=np.float64)
                counts[m] += member.sum(axis=1).astype(np.int64)
                spread[m] += member @ d2
                parts[m] += (member @ P).astype(np.int64)
        rows = []
        for m in cents:
            for j in np.flatnonzero(counts[m]).tolist():
                t = parts[m][j].tolist()
                sums = [(((t[i] << LOW_BITS) + t[d + i]) << (FINE_BITS - COARSE_BITS)) + t[2 * d + i]
                        for i in range(d)]
                rows.append((m, j, int(counts[m][j]), float(spread[m][j]), *[
                    p for s in sums
                    for p in (s >> 2 * PIECE_BITS, (s >> PIECE_BITS) & PIECE, s & PIECE)]))
        if rows:
            yield pd.DataFrame(rows, columns=names)

    parts = df.mapInPandas(partial, "m int, j int, n long, d2 double, "
                           + ", ".join(f"{p} long" for p in pieces))
    per = parts.groupBy("m", "j").agg(*[F.sum(c).alias(c) for c in names[2:]]).collect()
    out = {m: ({}, {}, 0.0) for m in centroids_by_model}
    for r in sorted(per, key=lambda r: (r.m, r.j)):
        sums, counts, inertia = out[r.m]
        t = r[4:]
        sums[r.j] = [(t[i] << 2 * PIECE_BITS) + (t[i + 1] << PIECE_BITS) + t[i + 2]
                     for i in range(0, 3 * d, 3)]
        counts[r.j] = r.n
        out[r.m] = (sums, counts, inertia + r.d2)
    return out


#: Borders are drawn for centroids that move on by up to this many times their last step,
#: and for four times as many whenever that was too near.
REACH = 16
#: A narrower border is drawn where it would be at most this part of the one around it.
NARROWER = 0.25
#: A pass over fewer lines than this takes no less time.
FEW_LINES = 1 << 18


def _farthest_move(new, old) -> float:
    return float(np.sqrt(np.square(np.subtract(new, old)).sum(axis=1)).max())


@dataclass
class _Border:
    """Lines that may change sides while centroids stay within reach of where they were.

    A line much nearer to its centroid than to any other keeps it as long as no centroid
    moves far. Such lines enter as sums, taken once; the others are looked at each time.
    The sums are exact, so they are those of a pass over all lines."""

    lines: DataFrame
    size: int                # how many lines those are; draws, where lines have weights
    centroids: dict          # of each model, when the border was drawn
    reach: dict
    inner: dict              # (sums, counts) of each model's lines away from the border
    features: list
    shifts: list
    row_id: str
    weights: dict

    def room(self, m, centroids) -> float:
        """How far a border around ``centroids`` may reach to lie inside this one and be
        much narrower."""
        return min(NARROWER * self.reach[m], self.reach[m] - _farthest_move(centroids, self.centroids[m]))

    def look(self, centroids_by_model: dict) -> dict:
        """{model: (sums, counts, None)} of the models still within reach."""
        near = {m: C for m, C in centroids_by_model.items()
                if m in self.inner and _farthest_move(C, self.centroids[m]) <= self.reach[m]}
        if not near:
            return {}
        found = _lloyd_pass(self.lines, self.features, near, self.shifts, self.row_id, self.weights)
        return {m: (*_added(self.inner[m], found[m], 1), None) for m in near}


def _added(whole, part, sign: int) -> tuple[dict, dict]:
    """Sums and counts of ``whole`` with those of ``part`` added or taken off."""
    sums, counts = dict(whole[0]), dict(whole[1])
    for j, n in part[1].items():
        counts[j] = counts.get(j, 0) + sign * n
        sums[j] = [a + sign * b for a, b in zip(sums.get(j, [0] * len(part[0][j])), part[0][j])]
    return {j: sums[j] for j, n in counts.items() if n}, {j: n for j, n in counts.items() if n}


def _border(df, features, centroids: dict, reach: dict, stats: dict, shifts, row_id, weights) -> _Border:
    """The border of models for which all lines gave ``stats``. ``df`` holds all lines, or
    those of a border around this one."""
    cents = {m: np.asarray(C, dtype=np.float64) for m, C in centroids.items()}

    def undecided(batches):
        for _ids, X, block in _blocks(batches, features, row_id):
            cols, kept = _columns(X), np.zeros(len(X), bool)
            for m, C in cents.items():
                best, second = np.full(len(X), np.inf), np.full(len(X), np.inf)
                for centre in C:
                    d = np.sqrt(sum(np.square(x - c) for x, c in zip(cols, centre)))
                    second = np.minimum(second, np.maximum(best, d))
                    best = np.minimum(best, d)
                # A little more than twice the reach, for rounding.
                kept |= second - best <= 2.001 * reach[m] + 1e-12 * best
            yield block[kept]

    lines = stored(df.mapInPandas(undecided, df.schema), "border-lines")
    outer = _lloyd_pass(lines, features, centroids, shifts, row_id, weights)
    size = max(sum(counts.values()) for _sums, counts, _inertia in outer.values())
    return _Border(lines, size, centroids, reach, {m: _added(stats[m], outer[m], -1) for m in cents},
                   features, shifts, row_id, weights)


def _farthest_rows(df, features, centroids_by_model: dict, row_id: str = "line_no") -> dict:
    """{model: coordinates of the row farthest from its nearest centroid}, ties to
    the smaller row id."""
    cents = {m: np.asarray(c, dtype=np.float64) for m, c in centroids_by_model.items()}

    def partial(batches):
        best = {}
        for ids, X, _block in _blocks(batches, features, row_id):
            cols = _columns(X)
            for m, C in cents.items():
                _lab, d2 = _nearest(cols, C)
                i = np.lexsort((ids, -d2))[0]
                found = (float(d2[i]), -int(ids[i]), X[i].tolist())
                best[m] = max(best.get(m, found), found)
        if best:
            yield pd.DataFrame([(m, *found) for m, found in best.items()],
                               columns=["m", "d2", "order", "x"])

    rows = df.mapInPandas(partial, "m int, d2 double, order long, x array<double>")
    return {r.m: list(r.x) for r in
            rows.groupBy("m").agg(F.max_by("x", F.struct("d2", "order")).alias("x")).collect()}


def shared_lines(df: DataFrame, model: KMeansModel, others: dict, row_id: str = "line_no") -> DataFrame:
    """(run, cluster, refit_cluster, n_lines): how many rows have each pair of labels,
    from ``model`` and from each of ``others`` (run: KMeansModel). Each task counts its
    rows, so a few numbers for each run are shuffled."""
    own, features = np.asarray(model.centroids, np.float64), list(model.features)
    refits = {run: np.asarray(m.centroids, np.float64) for run, m in others.items()}

    def count(batches):
        seen = {run: np.zeros(len(own) * len(C), np.int64) for run, C in refits.items()}
        for _ids, X, _block in _blocks(batches, features, row_id):
            cols = _columns(X)
            cluster = _nearest(cols, own)[0]
            for run, C in refits.items():
                seen[run] += np.bincount(cluster * len(C) + _nearest(cols, C)[0], minlength=len(seen[run]))
        yield pd.DataFrame([(run, *divmod(at, len(refits[run])), int(n[at])) for run, n in seen.items()
                            for at in np.flatnonzero(n).tolist()], columns=["run", "cluster", "refit_cluster", "n"])

    return df.select(row_id, *features).mapInPandas(count, "run int, cluster int, refit_cluster int, n long").groupBy(
        "run", "cluster", "refit_cluster").agg(F.sum("n").alias("n_lines"))


def inertia(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Sum of squared distances of every row to its nearest centroid."""
    best = nearest(model.features, model.centroids)
    return df.agg(F.coalesce(F.sum(best.getField("d2")), F.lit(0.0)).alias("inertia"))
