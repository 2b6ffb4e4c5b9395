"""Join helpers that keep skewed keys from landing in a single task.

Every join in this library is a many-to-one left join whose right side has
already been aggregated to one row per key, so it never changes the left
side's row count. Two kinds of hot key remain on the left side:

* null keys (lines without a readable id). A plain left join hashes all of
  them to one partition although none can match. ``left_join`` gives each such
  row a spread-out placeholder key and a flag the right side never carries, so
  they are spread by hash and still match nothing.
* a non-null key holding a large share of lines (a placeholder debtor code).
  Adaptive execution splits a skewed partition only between two plain shuffles. The
  output of an aggregation is partitioned by its key already and would join without
  one, so the right side is stored first. Its size is then known: a small one is
  broadcast and the lines are not shuffled at all; against a large one, both sides
  have a shuffle of their own, and the hot partition is split and meets a copy of
  its single right-side row in every part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.session import stored


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None,
              spread_by: str = "line_no", buckets: int = 1 << 16) -> DataFrame:
    """Left equi-join on one key, spreading null left keys over ``buckets`` hashes.

    ``right`` must hold at most one row per key; it is computed and stored at once. The
    right key column is dropped from the result when its name differs from the left key.
    """
    right_key = right_key or left_key
    lk = F.col(left_key)
    spread = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)) if spread_by in left.columns \
        else F.lit(0).cast("bigint")
    lhs = (left.withColumn("__lk", F.coalesce(lk.cast("bigint"), spread))
               .withColumn("__lp", lk.isNotNull()))
    rhs = (right.withColumn("__rk", F.col(right_key).cast("bigint"))
                .withColumn("__rp", F.lit(True)))
    if right_key in left.columns or right_key != left_key:
        rhs = rhs.drop(right_key)
    joined = lhs.join(stored(rhs, "join-side"), (F.col("__lk") == F.col("__rk")) & (F.col("__lp") == F.col("__rp")),
                      "left")
    return joined.drop("__lk", "__lp", "__rk", "__rp")
