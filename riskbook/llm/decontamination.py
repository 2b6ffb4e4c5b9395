"""Finds benchmark passages inside documents, with an exact set join.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds each of the window's shingles at its place, so it is
enough to join on one of them. One pass over the documents notes where any
benchmark shingle stands and the words around it; the notes tell how rare each
shingle is in the corpus, and the rarest of each window becomes its prefix. A
prefix match fixes where the window would start; length and position bounds
discard what cannot fit, and the words noted there decide.

All of it is built-in Spark expressions. The texts are read where they lie and
never shuffled; benchmark shingles go to them in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.graph import stored
from riskbook.llm.tables import read_documents, read_table

#: Everything between words: ASCII that is neither a digit nor a letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a shingle. Windows with fewer words are one shingle.
SHINGLE = 3
#: Windows whose shingles are broadcast at once, about 100 bytes each; more
#: windows take further passes over the documents.
BLOCK_WINDOWS = 200_000
#: Stands behind a document's last word; no text can hold it as a word.
LAST = "\0"


def text_words(text: Column | str) -> Column:
    """Words of a text after lower-casing A-Z only. A null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, capitals, capitals.lower()))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """item_id, passage (the window's words, joined by spaces) and its length.

    An item with fewer words than ``width`` is a single window; one without a
    word has none.
    """
    words = items.select("item_id", text_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, width).alias("window")).select(
        "item_id", F.array_join("window", " ").alias("passage"), F.size("window").alias("length")
    ).distinct()


def window_shingles(windows: DataFrame, size: int) -> DataFrame:
    """passage, length, offset and key of every shingle of ``size`` words."""
    words = windows.select("passage", "length", F.split("passage", " ").alias("words"))
    return words.select("passage", "length", "words", F.posexplode("words").alias("offset", "word")
                        ).where(F.col("offset") <= F.col("length") - size).select(
        "passage", "length", "offset", _key(size).alias("key"))


def _key(size: int, at: str = "offset") -> Column:
    """Hash of the ``size`` words from position ``at`` on, the first being ``word``."""
    return F.xxhash64("word", *[F.get("words", F.col(at) + k) for k in range(1, size)])


def _noted(docs: DataFrame, keys: DataFrame, size: int, width: int) -> DataFrame:
    """Where documents hold a shingle of ``keys``, with the words around it."""
    words = docs.select("doc_id", F.concat(text_words("text"), F.array(F.lit(LAST))).alias("words"))
    placed = words.select("doc_id", "words", F.posexplode("words").alias("at", "word")).select(
        "doc_id", "words", "at", _key(size, "at").alias("key"))
    first = F.greatest(F.col("at") - (width - size), F.lit(0))
    return placed.join(F.broadcast(keys), "key").select(
        "doc_id", "key", "at", first.alias("first"),
        F.slice("words", first + 1, 2 * width - size).alias("around"))


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10
                  ) -> tuple[DataFrame, DataFrame]:
    """Every occurrence of a benchmark window, and the documents' lengths.

    The first table has doc_id, start (word position), length and passage; the
    second doc_id and n_words, a row for each row of ``docs``.
    """
    windows = stored(item_windows(items, width).select("passage", "length").distinct(), "windows")
    sizes = {min(SHINGLE, row[0]) for row in windows.select("length").distinct().collect()}
    blocks = max(1, ceil(windows.count() / BLOCK_WINDOWS))
    end = docs.sparkSession.range(1).select(F.xxhash64(F.lit(LAST)).alias("key"))
    found, lengths = [], None
    for size in sorted(sizes | {SHINGLE}, reverse=True):
        sized = windows.where(F.least(F.lit(SHINGLE), "length") == size)
        for block in range(blocks):
            shingles = window_shingles(
                sized.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block), size)
            keys = shingles.select("key").distinct()
            notes = stored(_noted(docs, keys.union(end) if lengths is None else keys, size, width),
                           "shingles")
            if lengths is None:
                last = F.xxhash64(F.lit(LAST))
                lengths = notes.where(F.col("key") == last).select("doc_id", F.col("at").alias("n_words"))
                notes = notes.where(F.col("key") != last)
            found.append(_matched(notes, shingles))
    return reduce(DataFrame.unionByName, found), lengths


def _matched(notes: DataFrame, shingles: DataFrame) -> DataFrame:
    """Windows whose words stand around their rarest shingle in a document.

    A window with a shingle that no document holds cannot occur and falls out.
    """
    counts = notes.groupBy("key").agg(F.count("*").alias("n"))
    prefixes = shingles.join(counts, "key", "left").groupBy("passage", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest")
    ).where("rarest.n > 0").select("passage", "length", "rarest.key", "rarest.offset")
    start = F.col("at") - F.col("offset")
    fits = (start >= F.col("first")) & (start - F.col("first") + F.col("length") <= F.size("around"))
    held = F.array_join(F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1,
                                F.col("length")), " ")
    return notes.join(F.broadcast(prefixes), "key").where(
        fits & (held == F.col("passage"))).select("doc_id", start.alias("start"), "length", "passage")


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit and item_ids (sorted as strings) per document.

    ``n_hit`` counts the words inside any occurrence of a window, each once.
    Null and empty texts have no words and no hits. A repeated row is returned
    as often as it comes. Rows that share a doc_id, null included, count as one
    document in ``n_hit`` and ``item_ids``. An empty benchmark hits nothing. Items that share a
    window are all listed. Null item ids are left out of the list.
    """
    hits, lengths = find_passages(docs, items, width)
    hits = stored(hits.distinct(), "hits")
    in_order = Window.partitionBy("doc_id").orderBy("start", "length")
    stop = F.col("start") + F.col("length")
    covered = hits.select("doc_id", "start", "length").distinct().withColumn(
        "reached", F.coalesce(F.max(stop).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    counts = covered.groupBy("doc_id").agg(F.sum(
        F.greatest(stop - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    named = hits.select("doc_id", "passage").distinct().join(
        item_windows(items, width).select("item_id", "passage"), "passage").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = counts.withColumnRenamed("doc_id", "_id").join(
        named.withColumnRenamed("doc_id", "_named"), F.col("_id").eqNullSafe(F.col("_named")))
    return lengths.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items hit."""
    found = contamination(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
