"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Everyone starts in a shard picked by hash. In
rounds, every group asks for a shard that has room for all of it, the one with most
of its members first, and each shard lets in what fits, larger groups before smaller
ones. A group for which no shard has room any more is split over as few as can be.
The rounds end when every group has its place, however few or many there are.
Members of one group in one shard are interchangeable, so rounds work on counts: one
row for each group, however large it is. Unlinked documents then fill the shards up,
which leaves all counts equal or one apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.graph import stored
from riskbook.llm.tables import read_documents

#: Groups of about one size ask each shard in so many batches.
BATCHES = 64


def numbered(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: 0, 1, 2 ... without gaps within each key.

    Rows of a key are dealt over many parts, which are counted first and then
    numbered side by side, so that no task has to see a whole key.
    """
    spark = rows.sparkSession
    parts = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    spark.sparkContext.defaultParallelism)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(key, "_part").count().select(
        key, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_part").orderBy(order)
    return dealt.withColumn(name, F.row_number().over(within) - 1).join(
        starts, [key, "_part"]).withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_start")


def _by_shard(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def split_over_shards(n: int, room: list[int]) -> list[tuple[int, int]]:
    """(shard, members) for a group that no shard has room for: the roomiest shards take
    what they can until the rest fits, which makes them as few as they can be. The rest
    goes where it leaves the least room. ``room`` is updated."""
    places = []
    while n:
        fits = [s for s, free in enumerate(room) if free >= n]
        shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
        placed = min(n, room[shard])
        places.append((shard, placed))
        room[shard] -= placed
        n -= placed
    return places


def _asked_shard(room: list[int], turn: int) -> Column:
    """The shard a group asks for, among those with room for all of it. In even turns
    that is the one with most of its members; in odd turns, and for a group whose own
    shards are full, chance decides, in proportion to room."""
    free = _by_shard(room)
    chance = lambda shard: (F.pmod(F.xxhash64("link_key", shard, F.lit(turn)), F.lit(1 << 30)) + 1) / F.lit(float(1 << 30))
    shards = F.filter(_by_shard(list(range(len(room)))), lambda s: free[s] >= F.col("n"))
    any_shard = F.array_min(F.transform(shards, lambda s: F.struct(
        (-F.log(chance(s)) / free[s]).alias("wait"), s.alias("shard"))))["shard"]
    if turn % 2:
        return any_shard
    own = F.array_max(F.transform(F.filter("held", lambda h: free[h.shard] >= F.col("n")), lambda h: F.struct(
        h.n.alias("n"), F.xxhash64("link_key", h.shard).alias("tie"), h.shard.alias("shard"))))["shard"]
    return F.coalesce(own, any_shard)


def propagate(counts: DataFrame, quotas: list[int]) -> tuple[DataFrame, list[int]]:
    """Places (link_key, shard, n) of all groups, and the room they leave.

    ``counts`` has link_key, shard and n: where members start. No shard gets more
    than its quota. A group is split only if no shard has room for all of it. There
    are fewer such groups than shards at any time, since together they would need
    more room than is left; only they and sums of batches come to the driver.
    """
    spark, room = counts.sparkSession, list(quotas)
    schema = "link_key long, shard int, n long"
    groups = stored(counts.groupBy("link_key").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("n", "shard")).alias("held")), "groups")
    found, turn = [spark.createDataFrame([], schema)], 0
    while not groups.isEmpty():
        too_large = F.col("n") > max(room)
        split = sorted(groups.where(too_large).select("n", "link_key").collect(), reverse=True)
        found.append(spark.createDataFrame(
            [(key, shard, part) for n, key in split for shard, part in split_over_shards(n, room)], schema))
        # Some shards filled up just now; groups that this leaves without one wait.
        waiting = groups.where(~too_large)
        size = F.floor(F.log2("n")).cast("int")
        batch = F.pmod(F.xxhash64("link_key", F.lit(turn), F.lit("batch")), F.lit(BATCHES)).cast("int")
        asked = stored(waiting.withColumns({
            "shard": _asked_shard(room, turn).cast("int"), "size": size, "batch": batch}), "asked")
        let_in = []
        sums = asked.where("shard is not null").groupBy("shard", "size", "batch").agg(F.sum("n").alias("n")).collect()
        for row in sorted(sums, key=lambda r: (-r["size"], r.batch, r.shard)):
            if row.n <= room[row.shard]:
                room[row.shard] -= row.n
                let_in.append((row.shard, row["size"], row.batch))
        passed = F.broadcast(spark.createDataFrame(let_in, "shard int, size int, batch int"))
        keys = ["shard", "size", "batch"]
        found.append(asked.join(passed, keys, "left_semi").select("link_key", "shard", "n"))
        groups = stored(asked.join(passed, keys, "left_anti").select("link_key", "n", "held"), "groups")
        turn += 1
    return reduce(DataFrame.unionByName, found), room


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Shard counts differ by one at most, and slots run from 0 without a gap.
    ``size`` is the text's UTF-8 bytes plus one. A null text counts as empty;
    empty texts are linked like any others. A group larger than a shard spreads
    over as few shards as quotas and yet larger groups allow. Rows may repeat; a
    null doc_id is an id like any other. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int")
    base = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link_key"),
        start.alias("start")), "documents")
    total = base.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    members = Window.partitionBy("link_key")
    counts = stored(base.groupBy("link_key", F.col("start").alias("shard")).agg(F.count("*").alias("n")).withColumn(
        "all", F.sum("n").over(members)).where("all > 1").select("link_key", "shard", "n"), "members")
    placed, free = propagate(counts, quotas)
    places = placed.groupBy("link_key").agg(
        F.sort_array(F.collect_list(F.struct("n", "shard")), asc=False).alias("places"))

    # Members take their group's places in turn; everyone else has none yet. Stored, the
    # rows lose their order by group, so that numbering spreads a large group over tasks.
    known = stored(base.drop("start").join(places, "link_key", "left"), "known")
    linked = numbered(known.where("places is not null"), "link_key", "doc_id", "member")
    chosen = F.aggregate("places", F.struct(F.col("member").cast("long").alias("left"), F.lit(-1).alias("shard")),
                         lambda s, p: F.when(s.left < 0, s).otherwise(F.struct(
                             (s.left - p.n).alias("left"), p.shard.cast("int").alias("shard"))))
    seated = numbered(stored(linked.withColumn("shard", chosen["shard"]).drop("places", "member"), "seated"),
                      "shard", "doc_id", "slot")

    ends = [sum(free[:s + 1]) for s in range(shards)]
    columns = ["doc_id", "size", "text_crc32"]
    rest = numbered(known.where("places is null").select(*columns).withColumn("_all", F.lit(0)),
                    "_all", "doc_id", "number")
    shard = F.size(F.filter(_by_shard(ends), lambda end: end <= F.col("number")))
    offset = _by_shard([quotas[s] - ends[s] for s in range(shards)])
    filled = rest.withColumn("shard", shard).withColumn("slot", F.col("number") + offset[F.col("shard")])
    out = [*columns, F.col("shard").cast("int"), F.col("slot").cast("long")]
    return seated.select(*out).unionByName(filled.select(*out))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal counts, equal texts side by side."""
    placed = assign_shards(read_documents(spark, data_dir).select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
