"""Connected components of a link table, by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: its lineage
    ends there, and no later step computes it again."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_links(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of positions in ``ids``: each linked id with the smallest id
    that the pairs connect it to. Connects what the pairs connect, in fewer rows."""
    nodes, at = np.unique(ids[np.concatenate([i, j])], return_inverse=True)
    i, j = at[:len(i)], at[len(i):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        if (low == label[i]).all() and (low == label[j]).all():
            break
        # Hook the roots, not only the ends, so that long chains fold quickly.
        for end in (label[i], label[j], i, j):
            np.minimum.at(label, end, low)
        label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has long columns src and dst, in any direction, repeats and
    self-links allowed. In turns, every node hands its larger and then its
    smaller neighbours to its smallest one, until each component is a star
    around its smallest node. Minima combine before the shuffle, and the joins
    are plain equality joins whose hot nodes adaptive execution splits.
    """
    edges = stored(_tidy(links), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller node."""
    return links.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))
    return _tidy(both.join(lowest, "src").where("dst > src").select(
        F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    handed = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return _tidy(handed.unionByName(lowest.select("src", F.col("low").alias("dst"))))
