"""The extracts as delivered: delimited text with a header, every field text.

Fields that hold a separator, a quote or a line break stand in quotes, with inner
quotes doubled, so a record may span several lines and a file's block may begin in
the middle of one. Files are read in blocks all the same, and records are numbered
by their place in the files, in three steps:

1. every block counts its quotes, and the records that would begin in it if it
   started outside quotes, and if it started inside;
2. running sums over the blocks, one row each, tell how each one really starts and
   how many records come before it;
3. with that, every block numbers its own lines. Most lines are whole records. The
   lines of longer ones are brought together by number, wherever they were read.

Missing-value spellings stay as text here; the typed readers in ``extracts`` turn
them into nulls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.session import stored

#: Lines that one record may span. More mean a quote that is never closed.
MAX_RECORD_LINES = 10_000


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """file, block, text, quotes and blank of every line. Lines end at line feeds
    only; the text source keeps the bytes as they are, and they are decoded here."""
    text = F.decode(F.col("value").cast("binary"), encoding)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        text.alias("text")).withColumn(
        "quotes", F.length("text") - F.length(F.replace("text", F.lit('"')))).withColumn(
        "blank", F.col("text").isin("", "\r"))


def _blockwise(batches: Iterator[pa.RecordBatch], opens: str | None = None):
    """Split batches where a block ends. Gives for each piece its batch, the block,
    whether each line begins inside quotes, and whether it ends inside. A block
    starts as its column ``opens`` says, or outside quotes."""
    last, inside = None, False
    for batch in batches:
        files, blocks = batch["file"], batch["block"].to_numpy()
        names = files.dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (names[1:] != names[:-1])) + 1
        for start, stop in zip([0, *edges], [*edges, len(blocks)]):
            if start == stop:
                continue
            piece = batch.slice(start, stop - start)
            name = (files[start].as_py(), int(blocks[start]))
            if name != last:
                last, inside = name, bool(opens and piece[opens][0].as_py())
            ends = (np.cumsum(piece["quotes"].to_numpy()) + inside) % 2 == 1
            begins = np.concatenate([[inside], ends[:-1]])
            inside = bool(ends[-1])
            yield piece, name, begins, ends


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, int], np.ndarray] = {}
    for piece, name, begins, ends in _blockwise(batches):
        blank = piece["blank"].to_numpy(zero_copy_only=False)
        found = [(~begins & ~blank).sum(), (begins & ~blank).sum(), (begins != ends).sum()]
        counts[name] = counts.get(name, np.zeros(3, np.int64)) + found
    yield pa.RecordBatch.from_pylist([
        {"file": file, "block": block, "outside": int(o), "inside": int(i), "turns": int(t)}
        for (file, block), (o, i, t) in counts.items()],
        pa.schema([("file", pa.string()), *[(c, pa.int64()) for c in ("block", "outside", "inside", "turns")]]))


def _placed_blocks(lines: DataFrame) -> DataFrame:
    """For each block: whether it starts inside quotes, the number of its first
    record, the number of its file's header, and whether a record in it spans lines.

    The sums go over one row for each block of a file, not over its lines."""
    counted = stored(lines.select("file", "block", "quotes", "blank").mapInArrow(
        _count_blocks, "file string, block long, outside long, inside long, turns long"), "text-blocks")
    within = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.sum("turns").over(within), F.lit(0)) % 2 == 1
    return counted.withColumn("opens", opens).withColumn(
        "records", F.when(F.col("opens"), F.col("inside")).otherwise(F.col("outside"))).withColumn(
        "first", F.coalesce(F.sum("records").over(overall), F.lit(0))).select(
        "file", "block", "opens", "first", F.min("first").over(Window.partitionBy("file")).alias("header"),
        F.dense_rank().over(Window.orderBy("file")).cast("long").alias("files"),
        (F.col("opens") | (F.col("turns") > 0)).alias("broken"))


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """record, at, whole and text of every line but blank ones between records."""
    last, begun, seen, run = None, 0, 0, 0
    for piece, name, begins, ends in _blockwise(batches, "opens"):
        if name != last:
            last, begun, seen, run = name, piece["first"][0].as_py(), 0, 0
        starts = ~begins & ~piece["blank"].to_numpy(zero_copy_only=False)
        record = begun + np.cumsum(starts) - 1
        at = seen + np.arange(len(record))
        outside = np.flatnonzero(~begins)
        run = len(record) - outside[-1] if len(outside) else run + len(record)
        if max(run, np.diff(outside, prepend=0).max(initial=0)) > MAX_RECORD_LINES:
            raise ValueError(f"a quote is not closed within {MAX_RECORD_LINES} lines, near record {record[-1]} of {name[0]}")
        begun, seen = int(record[-1]) + 1, int(at[-1]) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(record), piece["header"], piece["files"], piece["block"], pa.array(at),
             pa.array(starts & ~ends), piece["text"]],
            ["record", "header", "files", "block", "at", "whole", "text"]).filter(pa.array(starts | begins))


def _records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """record, header, files and text of every record, headers included."""
    lines = _lines(spark, path, encoding)
    blocks = stored(_placed_blocks(lines), "text-blocks")

    def numbered(held: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(held), ["file", "block"]).select(
            "file", "block", "text", "quotes", "blank", "opens", "first", "header", "files").mapInArrow(
            _number_lines, "record long, header long, files long, block long, at long, whole boolean, text string")

    whole = numbered(blocks).where("whole").select("record", "header", "files", "text")
    broken = blocks.where("broken")
    if broken.isEmpty():
        return whole
    joined = numbered(broken).where("not whole").groupBy("record", "header", "files").agg(
        F.sort_array(F.collect_list(F.struct("block", "at", "text"))).alias("lines"))
    return whole.unionByName(joined.select(
        "record", "header", "files", F.array_join(F.transform("lines", lambda x: x.text), "\n").alias("text")))


def _n_fields(text: Column, sep: str) -> Column:
    """Fields of a record: separators outside quotes, and one."""
    bare = F.when(F.contains(text, F.lit('"')), F.regexp_replace(text, '"[^"]*"', "")).otherwise(text)
    return F.length(bare) - F.length(F.replace(bare, F.lit(sep))) + 1


def read_delimited_extract(spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1",
                           line_col: str = "line_no", columns=None) -> DataFrame:
    """Read delimited text as strings, with each record's position in ``line_col``.

    Positions count from 1 after the header, through all files in the order of their
    names, and do not depend on how files are split. Every file has the same header;
    ``columns`` keeps only the named columns, wherever they stand. Empty fields are
    null, blank lines between records don't count, and a record with fewer fields
    than the header has nulls at its end. The job fails on a record with more fields
    than the header, on a file with another header, and on a quote left open. The
    charset must write separators, quotes and line feeds as ASCII does.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    found = _records(spark, path, encoding).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    heads = [row.text for row in found.where("record = header").select("text").distinct().limit(2).collect()]
    if len(heads) != 1:
        raise ValueError(f"{path}: {'files with different headers' if heads else 'no header'}")
    width = spark.range(1).select(_n_fields(F.lit(heads[0]), sep)).first()[0]
    raw = ", ".join(f"_{k} string" for k in range(width))
    header = spark.range(1).select(F.from_csv(F.lit(heads[0]), F.lit(raw), options).alias("f")).first().f
    at = {name: k for k, name in enumerate(header)}
    names = list(columns) if columns else list(header)
    if missing := [c for c in names if c not in at]:
        raise ValueError(f"columns not in the extract: {missing}")
    line = F.col("record") - F.col("files") + 1
    excess = F.raise_error(F.format_string(f"record %d has more than {width} fields", line)).cast("boolean")
    return found.where("record != header").where(F.when(_n_fields(F.col("text"), sep) <= width, True).otherwise(excess)).select(
        line.alias(line_col), F.from_csv("text", F.lit(raw), options).alias("f")).select(
        line_col, *[F.col(f"f._{at[c]}").alias(c) for c in names])


def write_delimited_extract(df: DataFrame, path: str, sep: str = ";", encoding: str = "ISO-8859-1",
                            order_by: str = "line_no", files: int | None = None) -> str:
    """Write ``df`` as delimited text with a header, files and records in ``order_by``
    order (range-partitioned, sorted within each file), without the ``order_by``
    column. ``files`` sets how many files are written at most."""
    body = [c for c in df.columns if c != order_by]
    dealt = df.repartitionByRange(files, order_by) if files else df.repartitionByRange(order_by)
    (dealt.sortWithinPartitions(order_by).select(*body)
       .write.mode("overwrite").option("header", True).option("sep", sep)
       .option("encoding", encoding).option("escape", '"').option("nullValue", "")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path
