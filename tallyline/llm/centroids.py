"""Clusters vectors around centroids in whole numbers, with Spark's own expressions.

Vectors become arrays of integers.  Every task holds the centroids as literal
arrays, takes the squared distance to each with ``zip_with`` and ``aggregate``
and keeps the least pair of distance and cluster number; sums by component,
combined before the shuffle, give the next centroids.  Integers make every run
end with the same clusters, in whatever order rows are added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.sources.staging import stage


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, components: int,
                  scale: int) -> DataFrame:
    """``id`` and ``v``, each component times ``scale`` rounded down, of the usable vectors."""
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) == components) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("v"))


def _nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """The least struct of distance and cluster number over all centroids."""
    def distance(centroid: Sequence[int]) -> Column:
        apart = F.zip_with("v", F.lit(list(centroid)).cast("array<bigint>"), lambda a, b: a - b)
        return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: total + x * x)

    return F.array_min(F.array(*[
        F.struct(distance(centroid).alias("distance"), F.lit(number).alias("cluster"))
        for number, centroid in enumerate(centroids)]))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded id has the smallest SHA-256, in the order of those hashes."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [row["v"] for row in whole.select(mark.alias("mark"), "v").orderBy(
        F.col("mark").asc_nulls_last(), "v").limit(clusters).collect()]


def moved_centroids(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    parts = range(len(centroids[0]))
    sums = (whole.select("v", _nearest(centroids)["cluster"].alias("cluster"))
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                    *[F.sum(F.col("v")[k]).alias(f"s{k}") for k in parts]))
    moved = list(centroids)
    for row in sums.collect():  # one row for each centroid
        moved[row["cluster"]] = [row[f"s{k}"] // row["n"] for k in parts]
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id",
                    vector_column: str = "embedding", components: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector, after ``rounds`` moves.

    Returns the id column, ``cluster``, the squared ``distance`` to its
    centroid and that ``centroid`` (an array of integers).  The smaller number
    wins among equally near centroids.

    Vectors that are NULL, have another number of components, or hold a NULL
    or a component that is not finite are left out.  Repeated rows and rows
    with a NULL id count like any other; a NULL id starts a cluster only if
    too few vectors have one.  Fewer vectors than ``clusters`` make fewer
    clusters; an empty table gives an empty result.  Components so large that
    a squared distance exceeds 64 bits end the run with Spark's overflow
    error.  Other columns are ignored.

    ``vectors`` is read once for each round and twice more, so it should be a
    table rather than a costly query.
    """
    whole = whole_vectors(vectors, id_column, vector_column, components, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"),
                            F.lit(0).cast("bigint").alias("distance"), F.col("v").alias("centroid"))
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    found = stage(whole.select("id", _nearest(centroids).alias("nearest")).select(
        "id", "nearest.cluster", "nearest.distance"), "clusters")
    places = F.array(*[F.lit(list(c)).cast("array<bigint>") for c in centroids])
    return found.select(F.col("id").alias(id_column), "cluster", "distance",
                        places[F.col("cluster")].alias("centroid"))
