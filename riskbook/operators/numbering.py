"""Gapless row numbers, made in parallel and the same under any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one part holds on average; each part is ordered by itself.
PART_ROWS = 1 << 18


def numbered(rows: DataFrame, key: list[str], name: str, first: int = 0) -> DataFrame:
    """``rows`` with long column ``name``: first, first + 1, ... without gaps.

    ``key`` names columns that no two rows share; nulls count as values. Rows are
    dealt into parts by a hash of the key, the parts are counted, and each part
    numbers its rows from where the parts before it end. ``rows`` is read three
    times, so it should be stored. No task sees more than a part, and one row for
    each part is broadcast.
    """
    parts = 1 + rows.count() // PART_ROWS
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_part").count().select(
        "_part", (F.coalesce(F.sum("count").over(before), F.lit(0)) + first - 1).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*key)
    return dealt.withColumn(name, F.row_number().over(within)).join(F.broadcast(starts), "_part").withColumn(
        name, (F.col(name) + F.col("_start")).cast("bigint")).drop("_part", "_start")
