"""The risk segments in words: a few bounds on loan measures that tell them apart.

A shallow decision tree learns each line's segment from the measures as people know
them, neither clipped nor scaled. Its leaves are the rules: they cover every line once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import inf

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.domain import FEATURES
from riskbook.operators import kmeans as km
from riskbook.plans import segmentation as sg
from riskbook.session import stored

#: A tree of this depth has at most eight leaves.
DEPTH = 3
#: Candidate bounds for each measure.
BINS = 1024


@dataclass(frozen=True)
class Rule:
    """Met by lines whose measures are each above a lower and at most an upper bound."""

    above: dict[str, float] = field(default_factory=dict)
    at_most: dict[str, float] = field(default_factory=dict)

    def split(self, measure: str, at: float) -> tuple[Rule, Rule]:
        """The part of the rule up to a value of a measure, and the part beyond it."""
        return (Rule(self.above, {**self.at_most, measure: min(at, self.at_most.get(measure, inf))}),
                Rule({**self.above, measure: max(at, self.above.get(measure, -inf))}, self.at_most))

    def met(self) -> Column:
        bounds = [F.col(m) > F.lit(v) for m, v in self.above.items()]
        bounds += [F.col(m) <= F.lit(v) for m, v in self.at_most.items()]
        return reduce(lambda a, b: a & b, bounds, F.lit(True))


def learn_rules(lines: DataFrame, measures: tuple[str, ...], depth: int = DEPTH) -> list[Rule]:
    """At most 2**depth rules that tell the clusters of ``lines`` apart. Every line meets
    exactly one. ``lines`` holds ``cluster`` and the measures, without nulls."""
    if lines.isEmpty():
        return []
    vectors = VectorAssembler(inputCols=list(measures), outputCol="measures").transform(lines)
    tree = DecisionTreeClassifier(featuresCol="measures", labelCol="cluster", maxDepth=depth, maxBins=BINS,
                                  seed=sg.SEED).fit(vectors)

    def leaves(node, rule: Rule) -> list[Rule]:
        if node.subtreeDepth() == 0:
            return [rule]
        low, high = rule.split(measures[node.split().featureIndex()], node.split().threshold())
        return leaves(node.leftChild(), low) + leaves(node.rightChild(), high)

    return leaves(tree._java_obj.rootNode(), Rule())


def explain_clusters(lines: DataFrame, measures: tuple[str, ...], depth: int = DEPTH) -> DataFrame:
    """One row per rule and measure: regla (from 1), feature, cluster, the bounds desde
    (exclusive) and hasta (inclusive), n_lines and n_match.

    A rule names the cluster that most of its lines belong to, the smaller of equals;
    n_match counts those lines. Null bounds don't restrict.
    """
    rules = learn_rules(lines, measures, depth)
    number = F.coalesce(*[F.when(rule.met(), F.lit(n)) for n, rule in enumerate(rules, 1)], F.lit(None).cast("int"))
    # At most one row for each rule and cluster.
    counts = lines.groupBy(number.alias("regla"), "cluster").count().collect()
    rows = []
    for n, rule in enumerate(rules, 1):
        held = {r["cluster"]: r["count"] for r in counts if r["regla"] == n}
        if held:
            named = min(held, key=lambda c: (-held[c], c))
            rows += [(n, m, int(named), rule.above.get(m), rule.at_most.get(m), sum(held.values()), held[named])
                     for m in measures]
    return lines.sparkSession.createDataFrame(
        rows, "regla int, feature string, cluster int, desde double, hasta double, n_lines bigint, n_match bigint")


def explain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over the seven loan measures that describe the fitted risk segments."""
    fit = sg.fit_segmentation(spark, data_dir)
    kept = {f"m_{c}": F.coalesce(c, F.lit(fit.prep.medians[c]), F.lit(0.0)) for c in FEATURES}
    lines = km.assign(fit.prep.transform(fit.matrix.withColumns(kept), keep=tuple(kept)), fit.model, keep=tuple(kept))
    measures = lines.select("cluster", *[F.col(f"m_{c}").alias(c) for c in FEATURES])
    return explain_clusters(stored(measures, "segment-measures"), FEATURES)
