"""Fill-in-the-middle examples, cut by a learned rank index over token boundaries.

A text's tokens are runs of characters with the white space before them. Where
token number r ends is nearly a straight line in r, so the offsets of all
boundaries are kept as a few line segments, each within ``ERROR`` characters of
every boundary it covers, and one small residual for each boundary. A cut is read
by predicting its offset from the segment and adding the residual, which makes it
exact.

Draws are digests of the seed and the document's id, so a document is cut the same
way in every run and under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.tables import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How far a segment may be from a boundary, in characters; residuals take one byte.
ERROR = 100
#: Boundaries looked at first when a segment starts.
WINDOW = 256


@dataclass(frozen=True)
class RankIndex:
    """Offsets by rank: the first rank and slope of each segment, the offset it
    starts from, and what the prediction misses at every rank."""

    firsts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[at] + np.rint(self.slopes[at] * (ranks - self.firsts[at])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.residuals[ranks]


def fit_rank_index(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Segments as long as they can be: from a segment's first boundary, each
    further one narrows the slopes that stay within ``error`` of all so far, and
    the segment ends where none is left."""
    firsts, slopes, at = [], [], 0
    while at < len(offsets):
        width = WINDOW
        while True:
            rise = offsets[at + 1:at + width] - offsets[at]
            run = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - error) / run)
            high = np.minimum.accumulate((rise + error) / run)
            size = int(np.argmax(np.append(low > high, True)))
            if size < len(rise) or at + width >= len(offsets):
                break
            width *= 2
        firsts.append(at)
        slopes.append((low[size - 1] + high[size - 1]) / 2 if size else 0.0)
        at += size + 1
    firsts = np.array(firsts, np.int64)
    index = RankIndex(firsts, offsets[firsts], np.array(slopes), np.zeros(0, np.int8))
    missed = offsets - index.predicted(np.arange(len(offsets)))
    return RankIndex(index.firsts, index.bases, index.slopes, missed.astype(np.int8))


def token_boundaries(text: str) -> np.ndarray:
    """0 and the end of every token, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.concatenate([[0], ends, [len(codes)]] if len(codes) else [[0]]).astype(np.int64)


def cuts(text: Column | str, first: Column | str, second: Column | str) -> Column:
    """struct<n, start, end>: a text's tokens, and the characters before the smaller
    and the larger of two cuts, which are draws of any size taken modulo n + 1."""

    def cut_batch(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
            index = fit_rank_index(token_boundaries(text.as_py()))
            n = len(index.residuals) - 1
            start, end = index.offsets(np.sort(np.array(draws) % (n + 1))).tolist()
            rows.append({"n": n, "start": start, "end": end})
        return pa.array(rows, pa.struct([(name, pa.int64()) for name in ("n", "start", "end")]))

    return F.arrow_udf(cut_batch, "struct<n:long,start:long,end:long>", F.ArrowUDFType.SCALAR)(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every document.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of those
    as suffix, prefix, middle ("spm") and the others as prefix, suffix, middle
    ("psm"); each part follows its marker. The rest stay as they are ("plain"), and
    so do empty texts and those that hold a marker themselves. A null text is
    empty, a null doc_id draws like an empty one, repeated rows are cut alike, an
    empty table gives no rows, and other columns are dropped.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest")).select(
        "doc_id", "text", *[draw(k).alias(f"_h{k + 1}") for k in range(4)])
    held = [F.contains("text", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | (F.col("_h3") % 100 >= percent)
    cut = drawn.withColumn("_cut", cuts("text", "_h1", "_h2")).withColumn(
        "form", F.when(plain, "plain").when(F.col("_h4") % 100 < suffix_first, "spm").otherwise("psm"))
    start, end = F.col("_cut.start"), F.col("_cut.end")
    part = lambda begin, size: F.substring("text", begin.cast("int") + 1, size.cast("int"))
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), start))
    middle = F.concat(F.lit(MIDDLE), part(start, end - start))
    suffix = F.concat(F.lit(SUFFIX), part(end, F.length("text") - end))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("_cut.n").alias("n"), "form",
        F.when(moved, start).alias("prefix_chars"), F.when(moved, end - start).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(moved, F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output of a given form was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*[F.get(parts, F.lit(k)) for k in ks]) for name, ks in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it was rearranged, and digests of the output and of the
    text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, data_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
