"""Document quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root
becomes a conjunctive rule ("few distinct words and much punctuation"); a
logistic regression with an L1 penalty keeps the rules that matter. What is
left is a short list of conditions and weights, compiled into one Spark column
expression that scores any number of documents without a model object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.graph import stored
from riskbook.llm.tables import read_documents, read_table

#: Statistics of a whole text, in this order.
STATISTICS = (
    "log_chars", "log_words", "mean_word", "long_word_share", "distinct_word_share",
    "top_word_share", "repeat_share", "upper_share", "digit_share", "punctuation_share",
    "symbol_share", "space_share", "line_share", "distinct_line_share", "pipe_share",
    "symbol_word_share", "upper_word_share",
)
#: Most labelled documents that the rules are fitted on. Beyond it, those with
#: the smallest hashes of doc_id are taken; scoring always covers every document.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.3


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8)).astype(np.float64)


_UPPER = _byte_class(bytes(range(65, 91)))
_DIGIT = _byte_class(b"0123456789")
_PUNCTUATION = _byte_class(b".,;:!?'\"-()")
_SYMBOL = _byte_class(b"#$%&*+/<=>@[\\]^_`{|}~!")
_SPACE = _byte_class(b" \t\r\n\x0b\x0c")
_STARTS = 1.0 - _byte_class(bytes(range(0x80, 0xC0)))  # all but continuation bytes


def text_statistics(text: str | None) -> list[float]:
    """The STATISTICS of one text; a null text counts as empty, all zero."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = float(counts @ _STARTS)
    words = raw.split()
    n = len(words) or 1
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    marks = (b"!", b"*", b"%", b"&", b"#", b"$", b"|")
    top = max(seen.values(), default=0)
    return [
        float(np.log1p(chars)), float(np.log1p(len(words))), float(lengths.sum()) / n,
        float((lengths > 20).sum()) / n, len(seen) / n, top / n,
        sum(c for c in seen.values() if c > 3) / n,
        float(counts @ _UPPER) / chars, float(counts @ _DIGIT) / chars,
        float(counts @ _PUNCTUATION) / chars, float(counts @ _SYMBOL) / chars,
        float(counts @ _SPACE) / chars, len(lines) / n,
        len(set(lines)) / (len(lines) or 1), float(counts[124]) / n,
        sum(c for w, c in seen.items() if w.endswith(marks)) / n,
        sum(c for w, c in seen.items() if w.isupper() and len(w) > 1) / n,
    ]


def statistics(text: Column | str) -> Column:
    """array<double> of STATISTICS for a text column."""

    def statistics_batch(texts: pa.Array) -> pa.Array:
        found = np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    return F.arrow_udf(statistics_batch, "array<double>", F.ArrowUDFType.SCALAR)(text)


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that hold together: (statistic, is an upper bound, value)."""

    bounds: tuple[tuple[int, bool, float], ...]

    def column(self, values: Column) -> Column:
        holds = F.lit(True)
        for at, upper, value in self.bounds:
            holds = holds & ((values[at] <= value) if upper else (values[at] > value))
        return holds.cast("double")

    def holds(self, values: np.ndarray) -> np.ndarray:
        """The same for rows of statistics."""
        return np.all([values[:, at] <= value if upper else values[:, at] > value
                       for at, upper, value in self.bounds], axis=0)

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[at]} {'<=' if upper else '>'} {value:.4g}"
                            for at, upper, value in self.bounds)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, values: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.column(values) * weight
        return 1.0 / (1.0 + F.exp(-total))


def tree_rules(root) -> list[Rule]:
    """Every path from the root of a fitted tree to another node, as a rule."""
    found, open_nodes = [], [(root, ())]
    while open_nodes:
        node, bounds = open_nodes.pop()
        if bounds:
            found.append(Rule(_merged(bounds)))
        if node.subtreeDepth() > 0:
            at, value = node.split().featureIndex(), node.split().threshold()
            open_nodes.append((node.leftChild(), (*bounds, (at, True, value))))
            open_nodes.append((node.rightChild(), (*bounds, (at, False, value))))
    return found


def _merged(bounds: tuple) -> tuple:
    """The tightest bound of each kind for each statistic, in one order."""
    tightest: dict[tuple[int, bool], float] = {}
    for at, upper, value in bounds:
        known = tightest.get((at, upper), value)
        tightest[at, upper] = min(known, value) if upper else max(known, value)
    return tuple((at, upper, value) for (at, upper), value in sorted(tightest.items()))


def lasso_logistic(held: np.ndarray, label: np.ndarray, penalty: float, steps: int = 3_000,
                   precision: float = 1e-6) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise the mean logistic loss plus ``penalty``
    times the weights' absolute sum, by accelerated proximal descent.

    ``held`` tells which rules hold in each row. Rows in which the same rules hold
    are summed up first; they are far fewer than the rows.
    """
    _, first, which = np.unique(np.packbits(held.astype(bool), axis=1), axis=0,
                                return_index=True, return_inverse=True)
    rows, ones = np.bincount(which.ravel()), np.bincount(which.ravel(), weights=label)
    design = np.column_stack([held[first], np.ones(len(first))]).astype(np.float64)
    step = 4 * len(held) / np.linalg.eigvalsh(design.T @ (design * rows[:, None]))[-1]
    shrink = np.append(np.full(held.shape[1], penalty * step), 0.0)
    weights, ahead, pace = np.zeros(len(shrink)), np.zeros(len(shrink)), 1.0
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(design @ ahead, -500, 500)))
        free = ahead - step * (design.T @ (rows * likely - ones)) / len(held)
        new = np.sign(free) * np.maximum(np.abs(free) - shrink, 0)
        change = new - weights
        if (ahead - new) @ change > 0:
            pace = 1.0  # the momentum points uphill
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        weights, ahead, pace = new, new + (pace - 1) / faster * change, faster
        if np.abs(change).max() < precision:
            break
    return float(weights[-1]), weights[:-1]


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> RuleModel:
    """Fit rules to columns ``statistics`` and ``label`` (0.0 or 1.0).

    The rows must be a bounded sample: trees grow in the cluster, but the rules'
    weights are fitted in one place, where a pass takes milliseconds.
    With a single label, or no row at all, the model is a constant: the label's
    smoothed share.
    """
    rows = stored(labelled.select("statistics", "label"), "quality-training")
    known = rows.toPandas()
    label = known["label"].to_numpy(np.float64)
    if len(set(label)) < 2:
        share = (label.sum() + 0.5) / (len(label) + 1)
        return RuleModel(float(np.log(share / (1 - share))), ())
    vectors = rows.select(array_to_vector("statistics").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7,
                                    maxBins=64).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees
                               for rule in tree_rules(tree._call_java("rootNode"))))
    if not rules:  # no statistic tells the labels apart
        return RuleModel(float(np.log(label.mean() / (1 - label.mean()))), ())
    values = np.stack(known["statistics"].to_numpy())
    held = np.column_stack([rule.holds(values) for rule in rules])
    intercept, weights = lasso_logistic(held, label, penalty)
    return RuleModel(intercept, tuple((rule, float(w)) for rule, w in zip(rules, weights) if w))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with column ``statistics``, replacing one of that name."""
    return docs.withColumn("statistics", statistics("text"))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn from documents (doc_id, text) that have a non-null quality label.

    Documents labelled more than once take their lowest label; of rows that share
    a doc_id one is learnt from, so there are never more than ``rows``.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    # A hash bound that a few more than ``rows`` pass, so that the cut to exactly
    # ``rows`` never gathers more than about that many.
    total = known.count()
    share = min(1.0, 1.1 * rows / max(total, 1) + 1e-4)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) if total > rows else chosen
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(with_statistics(texts).groupBy("doc_id").agg(
        F.min("statistics").alias("statistics"), F.min("label").alias("label")))


def score_documents(docs: DataFrame, model: RuleModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with columns ``score`` (0 to 1) and ``predicted`` (1 from
    ``keep_from`` on), replacing columns of those names.

    Null and empty texts are scored as texts without a word.
    """
    measured = docs.withColumn("score", model.score(statistics("text")))
    return measured.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def training_part(doc_id: Column | str) -> Column:
    """False for the fifth of the documents that is held out for measurement."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0 if isinstance(doc_id, str) else \
        F.crc32(doc_id.cast("string")) % 5 != 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels."""
    docs, labels = read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where(training_part("doc_id")))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", (~training_part("doc_id")).alias("held_out"), "score", "predicted")
