"""Near-duplicate embeddings by an exact, PCA-ordered, tiled comparison.

Vectors are turned so that their leading coordinates carry the most variance;
turning changes no cosine. Close vectors are close in every coordinate, so a
grid over the first two leaves only neighbouring cells to compare. Cells are
cut into tiles, and a task compares two tiles at a time: leading dimensions are
multiplied first, the rest of each product is bounded by the norms of what is
left of both vectors, and a pair is dropped once it cannot reach the threshold.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.graph import component_labels, star_links, stored
from riskbook.llm.tables import read_table

#: Rows of a tile.
TILE_ROWS = 2_048
#: Coordinates that span the grid.
GRID = 2
#: Dimensions multiplied between two looks at the bound.
STEP = 16
#: Room for rounding in bounds; the final decision has none.
SLACK = 1e-9


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components and a norm that is neither
    zero nor beyond double precision."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    return F.coalesce(finite & (square > 0) & (square < float("inf")), F.lit(False))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all rows with a product of ``threshold`` or more. Rows are
    unit vectors, leading dimensions first."""
    dims = left.shape[1]
    first = min(STEP, dims)
    rest = [np.sqrt(np.maximum(1 - (v[:, :first] ** 2).sum(axis=1), 0)) for v in (left, right)]
    partial = left[:, :first] @ right[:, :first].T
    i, j = np.nonzero(partial + np.multiply.outer(*rest) >= threshold - SLACK)
    total = partial[i, j]
    for at in range(first, dims, STEP):
        part = slice(at, at + STEP)
        total = total + np.einsum("nd,nd->n", left[i, part], right[j, part])
        tails = [np.sqrt((v[:, at + STEP:] ** 2).sum(axis=1)) for v in (left, right)]
        open_pairs = total + tails[0][i] * tails[1][j] >= threshold - SLACK
        i, j, total = i[open_pairs], j[open_pairs], total[open_pairs]
    return i, j


def _principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthogonal axes, by falling variance, of column ``embedding``."""
    if vectors.limit(2).count() < 2:
        return np.eye(dims)
    fitted = PCA(k=dims, inputCol="features").fit(
        vectors.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features")))
    axes, _ = np.linalg.qr(fitted.pc.toArray())
    return axes


def _links_of_size(vectors: DataFrame, dims: int, threshold: float) -> DataFrame:
    """For distinct vectors (vec_id, copies, embedding) of one size: vec_id, the
    smallest vec_id that a tile connects it to, and the rows it links with there."""
    axes = _principal_axes(vectors, dims)
    reach = sqrt(2 - 2 * threshold) + SLACK  # farthest that a coordinate of close vectors differs
    grid = min(GRID, dims)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    turned = [F.aggregate(F.zip_with("embedding", F.array(*map(F.lit, axes[:, k].tolist())),
                                     lambda x, a: x.cast("double") * a), F.lit(0.0), lambda s, x: s + x)
              for k in range(grid)]
    width = 2 * int(2 / reach + 2)
    steps = [F.floor(t / norm / reach).cast("int") + width // 2 for t in turned]
    cell = sum(step * (width ** k) for k, step in enumerate(steps))
    placed = stored(vectors.withColumn("cell", cell.cast("long")), "cells")

    # At most width ** GRID cells, however many vectors there are.
    tiles = {r["cell"]: -(-r["count"] // TILE_ROWS) for r in placed.groupBy("cell").count().collect()}
    moves = [(a, b) for a in (-1, 0, 1) for b in ((-1, 0, 1) if grid > 1 else (0,))]
    partners = [(cell, tiles[cell], other, tiles[other]) for cell in tiles
                for other in sorted({cell + a + b * width for a, b in moves}) if other in tiles]
    nearby = vectors.sparkSession.createDataFrame(
        partners or [(0, 1, 0, 1)], "cell long, tiles int, other long, other_tiles int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    dealt = placed.join(F.broadcast(nearby), "cell").select(
        "vec_id", "copies", "embedding", (F.col("cell") * (1 << 32) + own).alias("own"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("other_tiles") - 1),
                              lambda t: F.col("other") * (1 << 32) + t)).alias("partner"))
    paired = dealt.select("vec_id", "copies", "embedding", "own", F.least("own", "partner").alias("a"),
                          F.greatest("own", "partner").alias("b"))

    def compare(key, table):
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        units = flat.astype(np.float64).reshape(len(ids), dims)
        units /= np.sqrt((units ** 2).sum(axis=1))[:, None]
        first = table["own"].to_numpy() == key[0].as_py()
        same = key[0].as_py() == key[1].as_py()
        one = np.flatnonzero(first)
        two = one if same else np.flatnonzero(~first)
        leading = units @ axes
        n = np.zeros(len(ids), np.int64)
        links = [], []
        for at in range(0, len(one), 512):
            rows = one[at:at + 512]
            i, j = close_pairs(leading[rows], leading[two], threshold - SLACK)
            i, j = rows[i], two[j]
            if same:
                i, j = i[i < j], j[i < j]
            exact = np.einsum("nd,nd->n", units[i], units[j]) >= threshold
            i, j = i[exact], j[exact]
            np.add.at(n, i, copies[j])
            np.add.at(n, j, copies[i])
            for side, values in zip(links, star_links(i, j, ids)):
                side.append(values)
        node, low = map(np.concatenate, links) if links[0] else (ids[:0], ids[:0])
        linked = np.flatnonzero(n)
        return pa.table({
            "vec_id": np.concatenate([ids[linked], node]),
            "low": np.concatenate([ids[linked], low]),
            "n": np.concatenate([n[linked], np.zeros(len(node), np.int64)])})

    return paired.groupBy("a", "b").applyInArrow(compare, "vec_id long, low long, n long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links and component_id for every row of vec_id and embedding.

    Rows link at a cosine of ``threshold`` or more. Equal vectors are compared
    once and all count. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing and form their own component, as do rows
    without a vec_id, vectors too short or too long for double precision, and vectors
    of different sizes between each other. Repeated rows are returned as
    often as they come, each linked with the others.
    """
    usable = vectors.select("vec_id", "embedding").withColumn(
        "usable", F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    distinct = stored(usable.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    found = None
    for row in distinct.select(F.size("embedding").alias("dims")).distinct().collect():
        links = _links_of_size(distinct.where(F.size("embedding") == row.dims), row.dims, threshold)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"))
    found = stored(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    labels = component_labels(found.select(F.col("vec_id").alias("src"), F.col("low").alias("dst")))
    named = distinct.join(counts, "vec_id", "left").join(
        labels.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    alone = usable.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.where("usable").join(named, "embedding").select(
        "vec_id", "n_links", "component_id").unionByName(alone)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's direct links and near-duplicate group; one row of each
    group, the one with the smallest id, is marked as kept."""
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
