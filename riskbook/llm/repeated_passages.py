"""Removes lines, sentences and paragraphs that other documents already hold.

A passage may stand inside a longer line, so sentences are units besides lines. A
short line or sentence is a unit only together with its neighbours: it goes with a
repeated passage and stays where it stands alone.

Every unit of every text is normalised and hashed; equal digests are grouped
over the whole corpus, the earliest ranked occurrence stays, and the others are
repeats. Repeats that follow one another make a passage, and passages of a least
length are cut out: a sentence or two that documents share by chance stay. What was
removed is recorded by its original offsets, so a removal can be checked or undone.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.graph import stored
from riskbook.llm.tables import read_documents

#: Fewer words are no unit by themselves: short lines recur by chance and carry little.
LEAST_WORDS = 5
#: Words of the shortest repeated passage that goes.
LEAST_PASSAGE = 20
SENTENCE_END = re.compile(r"[.!?\u2026][\"')\]\u00BB\u201D\u2019]*\s+")
UNIT_TYPE = "array<struct<start:int,end:int,low:long,high:long>>"


def unit_spans(text: str, by: str = "line") -> list[tuple[int, int]]:
    """Character spans of a text's units; each takes its line break with it, so
    the spans of a text join up. Paragraphs end at blank lines."""
    spans, start, at = [], 0, 0
    for line in text.split("\n"):
        at = min(at + len(line) + 1, len(text))
        if by == "line" or not line.strip():
            spans.append((start, at))
            start = at
    if start < len(text):
        spans.append((start, len(text)))
    return [s for s in spans if s[0] < s[1]]


def text_units(text: str, by: str = "line", least_words: int = LEAST_WORDS) -> dict[tuple[int, int], list[str]]:
    """Words of each unit by its span; units may overlap.

    By ``line`` these are lines, sentences, and for each sentence or line that is
    too short the shortest runs that begin and that end with it and are long enough.
    """
    units, pieces = {}, []
    for start, end in unit_spans(text, by):
        cuts = [start, end]
        if by == "line":
            cuts[1:1] = [m.end() for m in SENTENCE_END.finditer(text, start, end) if m.end() < end]
        parts = [(a, b, text[a:b].lower().split()) for a, b in zip(cuts, cuts[1:])]
        units[start, end] = [word for part in parts for word in part[2]]
        pieces += [part for part in parts if part[2]]
    if by == "line":
        for at, (start, end, words) in enumerate(pieces):
            units[start, end] = words
            if len(words) >= least_words:
                continue
            for run in (pieces[at:at + least_words], pieces[max(0, at + 1 - least_words):at + 1][::-1]):
                sizes = list(accumulate(len(piece[2]) for piece in run))
                if sizes[-1] >= least_words:
                    run = sorted(run[:sum(size < least_words for size in sizes) + 1])
                    units[run[0][0], run[-1][1]] = [word for piece in run for word in piece[2]]
    return {span: words for span, words in units.items() if len(words) >= least_words}


def hashed_units(text: Column | str, by: str = "line", least_words: int = LEAST_WORDS) -> Column:
    """Spans and 128-bit digests of the units that have ``least_words`` words.
    Case and the width of white space do not count."""

    def units_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            units = []
            for (start, end), words in text_units(text.as_py() or "", by, least_words).items():
                digest = xxhash.xxh3_128_digest(" ".join(words).encode())
                units.append({"start": start, "end": end,
                              "low": int.from_bytes(digest[:8], "little", signed=True),
                              "high": int.from_bytes(digest[8:], "little", signed=True)})
            rows.append(units)
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                  ("low", pa.int64()), ("high", pa.int64())])))

    return F.arrow_udf(units_batch, UNIT_TYPE, F.ArrowUDFType.SCALAR)(text)


def repeated_passages(text: str, repeats: list[tuple[int, int]], least_passage: int) -> list[tuple[int, int]]:
    """Spans of the passages that sorted repeats make up: those that overlap, or with
    only white space between them, belong together."""
    passages = []
    for start, end in repeats:
        if passages and (start <= passages[-1][1] or text[passages[-1][1]:start].isspace()):
            passages[-1][1] = max(passages[-1][1], end)
        else:
            passages.append([start, end])
    return [(start, end) for start, end in passages if len(text[start:end].split()) >= least_passage]


def remove_repeated_units(docs: DataFrame, by: str = "line", least_words: int = LEAST_WORDS,
                          least_passage: int = LEAST_PASSAGE) -> DataFrame:
    """doc_id, text without repeated passages, and their spans in the original.

    The occurrence with the smallest doc_id, and in it the first, is kept; null
    ids rank last. A unit that overlaps the kept occurrence in its own text is no
    repeat of it. Null texts stay null and empty ones empty. Different texts with the
    same doc_id are different documents; equal rows are one and are treated alike.
    """
    own = F.xxhash64("text").alias("text_key")
    units = stored(docs.select("doc_id", own, F.explode(hashed_units("text", by, least_words)).alias("u"))
                   .select("doc_id", "text_key", "u.*"), "units")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "start", "end")
    # Minima and counts combine before the shuffle, so a line that a third of the
    # corpus holds is a few rows here. Stored, the repeated digests have a shuffle of
    # their own in the join, which lets adaptive execution split such a line there.
    first = stored(units.groupBy("low", "high").agg(F.min(rank).alias("kept"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated")
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    repeats = units.join(first, ["low", "high"]).where(~(same & (F.col("start") < F.col("kept.end"))))
    spans = repeats.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            text, at, parts = text.as_py(), 0, []
            removed = repeated_passages(text, [(s["start"], s["end"]) for s in found.as_py() or ()], least_passage)
            for start, end in removed:
                parts.append(text[at:start])
                at = end
            rows.append({"text": "".join(parts) + text[at:] if parts else text,
                         "removed": [{"start": start, "end": end} for start, end in removed]})
        return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32())])))]))

    cut = F.arrow_udf(cut_batch, "struct<text:string,removed:array<struct<start:int,end:int>>>", F.ArrowUDFType.SCALAR)
    found = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    joined = docs.select("doc_id", "text", own).join(
        found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", cut("text", "spans").alias("left")).select("doc_id", "left.text", "left.removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    found = remove_repeated_units(read_documents(spark, data_dir))
    return found.withColumn("n_removed", F.size("removed").cast("long"))
