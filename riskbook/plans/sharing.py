"""Both extracts with new customer and debtor ids, to be shared outside the lender.

An id is enciphered, not looked up: a keyed permutation of the whole numbers gives every
id exactly one new id, in any table and any later delivery, and no list of pairs exists
that could leak. The key stays in the job; it is neither written nor part of a plan.
"""

from __future__ import annotations

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.parsing import canonical_id
from riskbook.session import complete_version, new_version
from riskbook.sources.extracts import BUREAU_TABLE, LOAN_TABLE, read_table

#: Ids below 2**EXACT_BITS are exact as doubles, the form in which readers take them.
EXACT_BITS = 53
ROUNDS = 10
ID_COLUMNS = {LOAN_TABLE: ("Cliente", "Codigo_Cliente_Sbs"), BUREAU_TABLE: ("Codigo_Cliente_Sbs",)}


def permuted(value: int, bits: int, key: bytes) -> int:
    """A permutation of 0 to 2**bits - 1 by a Feistel network: in turns, one half of the
    bits is combined with a keyed digest of the other."""
    low = bits // 2
    halves, sizes = [value >> low, value & ((1 << low) - 1)], [bits - low, low]
    for turn in range(ROUNDS):
        to = turn % 2
        digest = hashlib.blake2b(b"%d:%d:%d" % (bits, turn, halves[1 - to]), key=key, digest_size=8).digest()
        halves[to] ^= int.from_bytes(digest, "big") & ((1 << sizes[to]) - 1)
    return halves[0] << low | halves[1]


def new_id(value: int, key: bytes) -> int:
    """The new id of ``value``; 0, which stands for nobody, stays 0.

    Numbers of more than EXACT_BITS bits keep their length and their lowest bits, so
    that new ids are exact as doubles wherever the old ones are. Signs stay.
    """
    size = abs(value)
    spare = size.bit_length() - EXACT_BITS
    if size == 0 or size >= 1 << 63:
        return value
    if spare > 0:
        top = 1 << (EXACT_BITS - 1)
        new = (top + permuted((size >> spare) - top, EXACT_BITS - 1, key)) << spare | size & ((1 << spare) - 1)
    else:
        # What would become 0 takes the place of what 0 would become.
        new = permuted(size, EXACT_BITS, key) or permuted(0, EXACT_BITS, key)
    return new if value > 0 else -new


def with_new_ids(raw: DataFrame, columns: tuple[str, ...], key: bytes) -> DataFrame:
    """``raw`` with new ids in ``columns``, as plain digits; null and unreadable ids are
    null. All other columns stay as they are."""
    @F.arrow_udf("string")
    def enciphered(ids: pa.Array) -> pa.Array:
        distinct = ids.dictionary_encode()
        new = pa.array([str(new_id(value, key)) for value in distinct.dictionary.to_pylist()], pa.string())
        return new.take(distinct.indices)

    return raw.withColumns({c: enciphered(canonical_id(c)) for c in columns if c in raw.columns})


def anonymize_extracts(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write both extracts with new ids and return each line's: table_name, line_no,
    Cliente (null for the bureau's lines) and Codigo_Cliente_Sbs.

    The same ``key`` (16 to 64 secret bytes) gives the same new ids in later deliveries;
    without one, a random key serves this run alone. The tables become the job's newest
    version for this source folder and can be read like the originals.
    """
    key = secrets.token_bytes(32) if key is None else key
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    version = new_version(spark, "anonymous-extracts", data_dir)
    lines = None
    for table, columns in ID_COLUMNS.items():
        with_new_ids(read_table(spark, data_dir, table), columns, key).write.parquet(f"{version}/{table}.parquet")
        written = read_table(spark, version, table)
        ids = written.select(F.lit(table).alias("table_name"), F.col("line_no").cast("bigint").alias("line_no"), *[
            (F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in ID_COLUMNS[LOAN_TABLE]])
        lines = ids if lines is None else lines.unionByName(ids)
    complete_version(spark, version)
    return lines
