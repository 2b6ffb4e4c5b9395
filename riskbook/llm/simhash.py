"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Each text gets a 64-bit fingerprint; equal fingerprints collapse to one row.
Two fingerprints within ``radius`` bits agree exactly on at least
``blocks - radius`` of ``blocks`` bit blocks, so candidates meet under the keys
made of those blocks. Inside a key's bucket the fingerprints are stored as bit
planes, 64 of them to a machine word: one carry-save counter then updates 64
distances at once, and a block of distances is abandoned when all of them have
passed the radius. Buckets too large for one task are cut into tiles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.graph import component_labels, star_links, stored
from riskbook.llm.tables import read_documents

BITS = 64
#: Keys are as long as makes a bucket hold about so many fingerprints.
BUCKET_ROWS = 1_000
#: Rows of one tile of a bucket: a task compares two tiles at a time.
TILE_ROWS = 4_096


def text_fingerprint(text: str | None, width: int, seed: int) -> int:
    """SimHash over the hashes of ``width``-word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], seed) for a, b in
                  zip(starts[:-width].tolist(), (starts[width:] - 1).tolist())]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at:at + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, width: int = 4, seed: int = 42) -> Column:
    """64-bit SimHash (long, two's complement) of a text column. Null and blank
    texts have fingerprint zero."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), width, seed) for t in texts),
                            np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return F.arrow_udf(fingerprint_batch, "long", F.ArrowUDFType.SCALAR)(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int):
    """Yields positions (i in left, j in right) of the fingerprints within
    ``radius`` bits, for one block of ``left`` after another."""
    planes = bit_planes(right)
    counter_bits = int(radius).bit_length()
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    last = np.full(planes.shape[1], ones)
    if len(right) % BITS:
        last[-1] = np.uint64((1 << (len(right) % BITS)) - 1)
    step = max(1, 32_768 // planes.shape[1])
    for at in range(0, len(left), step):
        rows = left[at:at + step]
        who, words = (x.ravel() for x in np.indices((len(rows), planes.shape[1]), np.int32))
        masks = np.where((rows[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1),
                         ones, np.uint64(0))
        alive = np.broadcast_to(last, (len(rows), len(last))).ravel().copy()
        count = [np.zeros(len(who), np.uint64) for _ in range(counter_bits)]
        for bit in range(BITS):
            carry = planes[bit][words] ^ masks[who, bit]
            for k in range(counter_bits):
                count[k], carry = count[k] ^ carry, count[k] & carry
            alive &= ~carry  # a carry out of the counter is past every radius
            over = np.zeros_like(alive)
            if bit % 8 == 7:
                equal = np.full(len(alive), ones)
                for k in reversed(range(counter_bits)):
                    if radius >> k & 1:
                        equal &= count[k]
                    else:
                        over |= equal & count[k]
                        equal &= ~count[k]
                alive &= ~over
                keep = np.flatnonzero(alive)
                if len(keep) < len(alive) // 2 or not len(keep):
                    who, words, alive = who[keep], words[keep], alive[keep]
                    count = [c[keep] for c in count]
                    if not len(keep):
                        break
        if len(alive):
            hits = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            i, j = np.nonzero(hits)
            yield who[i].astype(np.int64) + at, words[i].astype(np.int64) * BITS + j


def bucket_masks(rows: int, radius: int) -> list[int]:
    """Masks of key bits such that any two fingerprints within ``radius`` bits
    agree under at least one mask.

    The longer the keys that ``rows`` call for, the more blocks the fingerprint
    is cut into; a mask covers all blocks but ``radius``, shortened to the key.
    """
    key_bits = max(0, (rows // BUCKET_ROWS).bit_length())
    blocks = radius + 1
    while blocks < 2 * radius + 2 and BITS * (blocks - radius) // blocks < key_bits:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        bits = [b for c in chosen for b in range(edges[c], edges[c + 1])][:key_bits]
        masks.append(sum(1 << b for b in bits))
    return sorted(set(masks))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect the same fingerprints as all pairs within
    ``radius`` bits do. ``prints`` holds distinct values in column ``simhash``.

    Within a tile each fingerprint is linked with the smallest one that it is
    connected to there, so a dense bucket gives few rows.
    """
    masks = bucket_masks(prints.count(), radius)
    keyed = prints.select("simhash", F.posexplode(F.array(*[
        F.col("simhash").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks
    ])).alias("choice", "part"))
    # Only buckets that outgrow a tile need cutting; these few keys are counted
    # in the cluster, and each of their rows meets every tile of its bucket once.
    counted = keyed.groupBy("choice", "part").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    dealt = keyed.join(counted, ["choice", "part"]).withColumn("tiles", tiles).withColumn(
        "own", F.pmod(F.xxhash64("simhash"), F.col("tiles")).cast("int"))
    placed = dealt.select(
        "choice", "part", "simhash", "own",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "choice", "part", "simhash", "own",
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    spread = F.pmod(F.xxhash64("choice", "part", "a", "b"), F.lit(1 << 30)).alias("cell")

    def link_cells(batches):
        """Rows arrive sorted by cell; a cell is at most two tiles."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy().astype(np.int64)
                             for c in ("cell", "choice", "part", "a", "b")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            whole = int(cuts[-1]) if len(cuts) else 0
            yield from link_rows(table.slice(0, whole), cuts)
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield from link_rows(rest, np.array([len(rest)]))

    def link_rows(table, cuts):
        values = table["simhash"].to_numpy().view(np.uint64)
        own, b, a = (table[c].to_numpy() for c in ("own", "b", "a"))
        src, dst, start = [], [], 0
        for stop in cuts.tolist():
            cell = values[start:stop]
            if a[start] == b[start]:
                one = two = cell
            else:
                first = own[start:stop] == a[start]
                one, two = cell[first], cell[~first]
            start = stop
            if not len(one) or len(cell) < 2:
                continue
            both = np.concatenate([one, two]).view(np.int64)
            for i, j in near_pairs(one, two, radius) if len(two) else ():
                node, low = star_links(i, j + len(one), both)
                src.append(node)
                dst.append(low)
        if src:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (src, dst)], ["src", "dst"])

    partitions = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     prints.sparkSession.sparkContext.defaultParallelism)
    return placed.select("*", spread).repartition(partitions, "cell").sortWithinPartitions(
        "cell", "choice", "part", "a", "b").mapInArrow(link_cells, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 4, radius: int = 4,
                          seed: int = 42) -> DataFrame:
    """doc_id, simhash and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``radius`` differing bits, the document's own included. Needs columns
    doc_id and text. Null and blank texts share fingerprint zero and so one
    component; rows with a null doc_id keep their component, but never name it
    unless it has no other; repeated rows are kept; an empty table gives none.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", width, seed).alias("simhash")),
                    "fingerprints")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct")
    labels = component_labels(fingerprint_links(distinct.select("simhash"), radius)).withColumnRenamed(
        "node", "simhash")
    rooted = distinct.join(labels, "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")
