"""Language identification by error-correcting output codes.

Each language gets a codeword; for every bit of it one binary classifier learns,
from letter n-grams, which half of the languages a text belongs to. A text's
margins are then compared with all codewords, each bit weighted by how well its
classifier did in training, and the language of least loss wins. Classifiers
that err singly are outvoted. A close race is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.tables import read_documents

BUCKETS = 1 << 15
#: Most documents of one language that the classifiers are trained on. Beyond
#: it, those with the smallest hashes of doc_id are taken.
TRAINING_ROWS = 1_500
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def codewords(classes: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 for each class, rows far apart.

    Up to five classes get every way to halve them; more get the most distant
    of many random codes. No column is constant.
    """
    if classes <= 5:
        columns = [[1 if k == 0 or not bits >> (k - 1) & 1 else -1 for k in range(classes)]
                   for bits in range(1, 1 << max(classes - 1, 0))]
        return np.array(columns, np.float64).reshape(len(columns), classes).T
    random, best, apart = np.random.default_rng(seed), None, -1
    length = 8 * int(np.ceil(np.log2(classes)))
    for _ in range(300):
        code = np.where(random.random((classes, length)) < 0.5, -1.0, 1.0)
        distance = ((length - code @ code.T) / 2 + length * np.eye(classes)).min()
        if distance > apart and (np.abs(code.sum(axis=0)) < classes).all():
            best, apart = code, distance
    return best


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's letter trigrams and their shares, which have
    unit length as a vector. Case, digits and marks do not count."""
    lowered = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where((lowered > 0x7F) | ((lowered > 0x60) & (lowered < 0x7B)), lowered, np.uint32(32))
    points = np.concatenate([[np.uint32(32)], points, [np.uint32(32)]])
    points = points[(points != 32) | np.concatenate([[True], points[:-1] != 32])]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    mixed = points[:-2] * _WEIGHTS[0] ^ points[1:-1] * _WEIGHTS[1] ^ points[2:] * _WEIGHTS[2]
    counts = np.bincount((mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    values = np.sqrt(counts[at])  # a repeated passage should not drown the rest
    return at, values / np.sqrt((values ** 2).sum())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits
    bias: np.ndarray
    trust: np.ndarray  # of each bit, summing to one

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another came close."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        at, values = ngram_features(text)
        margins = values @ self.weights[at] + self.bias
        losses = np.logaddexp(0, -self.codes * margins) @ self.trust
        likely = np.exp(-4 * (losses - losses.min()))
        likely /= likely.sum()
        order = np.argsort(-likely, kind="stable")
        return (self.languages[order[0]], float(likely[order[0]]),
                bool(likely[order[0]] < 2 * likely[order[1]]))


def fit_languages(rows: list[tuple[str, np.ndarray, np.ndarray]], passes: int = 12,
                  seed: int = 11) -> LanguageModel:
    """Train all bits' logistic classifiers together, by stochastic descent over
    (language, buckets, shares) of the training documents."""
    languages = tuple(sorted({row[0] for row in rows}))
    codes = codewords(len(languages))
    bits = codes.shape[1]
    weights, bias = np.zeros((BUCKETS, bits)), np.zeros(bits)
    if len(languages) < 2:
        return LanguageModel(languages, codes, weights, bias, np.zeros(bits))
    rank = {language: k for k, language in enumerate(languages)}
    sizes = np.bincount([rank[row[0]] for row in rows])
    rows = [(rank[language], at, values) for language, at, values in rows]
    random = np.random.default_rng(seed)
    for turn in range(passes):
        rate = 8.0 / (1 + turn)
        for k in random.permutation(len(rows)):
            which, at, values = rows[k]
            margins = values @ weights[at] + bias
            pull = codes[which] / (1 + np.exp(np.clip(codes[which] * margins, -30, 30)))
            pull *= rate * len(rows) / (len(languages) * sizes[which])  # languages weigh alike
            weights[at] += np.outer(values, pull)
            bias += 0.01 * pull
    right = np.mean([(codes[w] * (v @ weights[at] + bias) > 0) for w, at, v in rows], axis=0)
    trust = np.clip(right - 0.5, 0.01, None)
    return LanguageModel(languages, codes, weights.astype(np.float32), bias, trust / trust.sum())


def _features(text: Column | str) -> Column:
    def features_batch(texts: pa.Array) -> pa.Array:
        found = [ngram_features(t.as_py() or "") for t in texts]
        return pa.array([{"at": at, "share": share} for at, share in found],
                        pa.struct([("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float64()))]))

    return F.arrow_udf(features_batch, "struct<at:array<int>,share:array<double>>",
                       F.ArrowUDFType.SCALAR)(text)


def learn_languages(docs: DataFrame, per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the texts of ``docs`` whose ``lang`` is not null.

    Every language gives at most about ``per_language`` documents. Without any
    label the model knows no language, and every text is undetermined.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit_languages([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, int(1_000_000 * min(1.0, per_language / n)) + 1)])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
    found = picked.select("doc_id", "lang", _features("text").alias("f")).select("doc_id", "lang", "f.at", "f.share")
    rows = [(str(r.doc_id), r.lang, np.array(r.at, np.int32), np.array(r.share, np.float32))
            for r in found.toLocalIterator() if r.at]
    return fit_languages([row[1:] for row in sorted(rows, key=lambda row: (*row[:2], len(row[2])))])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns lang_pred, score and ambiguous, replacing such ones.

    A text that is null or has no letter is undetermined, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.codes, model.weights, model.bias, model.trust))

    def predict_batch(texts: pa.Array) -> pa.Array:
        known = LanguageModel(*shared.value)
        found = [dict(zip(("lang", "score", "ambiguous"), known.predict(t.as_py()))) for t in texts]
        return pa.array(found, pa.struct(
            [("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    predict = F.arrow_udf(predict_batch, "struct<lang:string,score:double,ambiguous:boolean>",
                          F.ArrowUDFType.SCALAR)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], predict("text").alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], F.col("_found.lang").alias("lang_pred"),
        "_found.score", "_found.ambiguous")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, kept from training for measurement."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
