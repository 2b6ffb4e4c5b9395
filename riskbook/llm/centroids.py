"""k-means over embeddings in exact whole numbers, by built-in expressions alone.

Components are scaled and rounded down, so distances and sums are exact and a run
gives the same clusters under any partitioning. The centroids stand as literal
arrays in the expression that finds each vector's nearest one, and a round ends
with plain column sums, of which one row for each cluster reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.graph import stored
from riskbook.llm.tables import read_table

#: Whole components end here, which keeps squared distances of up to 64 in 64 bits.
LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id and ``parts``, the components times ``scale`` rounded down to whole
    numbers. Vectors of another size, or with null or non-finite components, go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale)))
    return vectors.where((F.size("embedding") == dims) & finite).select(
        "vec_id", F.transform("embedding", lambda x: whole(x).cast("long")).alias("parts"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row.parts for row in whole.orderBy(digest, "parts").limit(k).collect()]


def _listed(centroid: list[int]) -> str:
    return ",".join(map(str, centroid))


def nearest(parts: Column | str, centroids: list[list[int]]) -> Column:
    """struct<distance, cluster>: the squared distance to the nearest centroid and
    its number, the smaller one on a tie."""
    def distance(centroid: list[int]) -> Column:
        literal = F.split(F.lit(_listed(centroid)), ",").cast("array<long>")
        return F.aggregate(F.zip_with(parts, literal, lambda x, y: (x - y) * (x - y)),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(number).alias("cluster"))
        for number, c in enumerate(centroids)]))


def moved_centroids(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's vectors' mean, rounded down; those without vectors stay."""
    dims = range(len(centroids[0]))
    sums = whole.select(nearest("parts", centroids)["cluster"].alias("cluster"), "parts").groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.sum(F.get("parts", F.lit(d))).alias(f"sum_{d}") for d in dims])
    moved = list(centroids)
    for row in sums.collect():
        moved[row.cluster] = [row[f"sum_{d}"] // row.n for d in dims]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and squared distance of every usable vector, and the centroids.

    Vectors that ``whole_vectors`` leaves out give no row. Fewer vectors than ``k``
    give as many clusters; an empty table gives none. Repeated rows count each by
    itself, a null vec_id is an id like any other, and other columns are dropped.
    """
    whole = whole_vectors(vectors, dims, scale)
    centroids = first_centroids(whole, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(whole, centroids)
    found = whole.select("vec_id", nearest("parts", centroids or [[0] * dims]).alias("near"))
    return found.select("vec_id", "near.cluster", "near.distance"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its cluster, its squared distance, the distances summed over its
    cluster and over all, and a digest of the cluster's centroid. A sum beyond 64
    bits is null."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    total = lambda column: F.sum(F.col(column).cast("decimal(38,0)"))
    sums = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(total("distance").alias("total")).collect()}
    in_range = lambda n: F.lit(n if n < 1 << 63 else None).cast("long")
    by_cluster = lambda values: F.get(F.array(*values), "cluster") if values else F.lit(None)
    return found.select(
        "vec_id", "cluster", "distance",
        by_cluster([in_range(sums.get(c, 0)) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        in_range(sum(sums.values())).alias("inertia"),
        by_cluster([F.sha2(F.lit(_listed(c)), 256) for c in centroids]).cast("string").alias("centroid_sha256"))
