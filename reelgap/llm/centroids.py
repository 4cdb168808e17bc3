"""k-means over integer vectors, with distances to few pivots standing in for most comparisons.

The pivots span a simplex.  From its squared distances to them, every vector gets
coordinates inside that simplex's space and a height above it (its apex).  The
distance between two apexes is never more than that of the vectors, and with
one height mirrored it is never less.  A centroid whose lower bound exceeds the
smallest upper bound cannot be the nearest, so only the others are compared,
in whole numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgap.llm.tables import pack, saved, unpack

#: Components of up to this size keep all squared distances within 64 bits.
LARGEST = 2.0 ** 21
SCALE = 64
PIVOTS = 8
#: Bounds come from floating-point roots; this much of the squared scale is left for their error.
SLACK = 1e-6


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``points`` to a few ``others``, one column each."""
    return np.stack([np.einsum("ij,ij->i", gap, gap) for gap in (points - other for other in others)], axis=1)


@dataclass
class Simplex:
    """Pivots, the first of which is the origin, and the inverse of the others' triangular coordinates."""

    pivots: np.ndarray
    inverse: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, size: int = PIVOTS) -> Simplex:
        """Take up to ``size`` of the ``points``, each well above the space of those before it."""
        chosen = cls(points[:1], np.zeros((0, 0)))
        for point in points[1:]:
            apex = chosen.apexes(point[None])[0]
            if len(chosen.pivots) < size and apex[-1] ** 2 > 0.01 * (apex @ apex):
                edges = (np.vstack([chosen.pivots, point])[1:] - points[0]).astype(float)
                chosen = cls(np.vstack([chosen.pivots, point]), np.linalg.inv(np.linalg.cholesky(edges @ edges.T)))
        return chosen

    def apexes(self, points: np.ndarray) -> np.ndarray:
        squared = squared_distances(points, self.pivots).astype(float)
        own = squared_distances(self.pivots[1:], self.pivots[:1])[:, 0]
        inside = (squared[:, :1] - squared[:, 1:] + own) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squared[:, 0] - (inside ** 2).sum(1), 0))
        return np.column_stack([inside, height])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each point's nearest centroid; the smaller number wins ties."""
    low = np.stack([((apexes - top) ** 2).sum(1) for top in tops], axis=1)
    high = low + 4 * apexes[:, -1:] * tops[:, -1]
    slack = SLACK * ((apexes ** 2).sum(1) + (tops ** 2).sum(1).max())
    possible = low <= (high.min(1) + slack)[:, None]
    label, best = np.zeros(len(points), np.int32), np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(points[rows], centroid[None])[:, 0]
        closer = found < best[rows]
        label[rows[closer]], best[rows[closer]] = number, found[closer]
    return label, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def integer_vectors(vectors: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Rows of ``vectors`` that can be compared, with ``point``: each component times 64, rounded down."""
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    point = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.filter((F.size(column) == dimensions) & usable).withColumn("point", point)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1,
            key: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``(rows, centroids)``: ``vectors`` with ``cluster`` and ``distance``, and ``cluster, centroid, size, inertia``.

    Clusters start from the ``k`` rows whose ``sha256(seed:key)`` is smallest.
    After each round a centroid becomes its vectors' mean, rounded down; one
    without vectors stays.  ``distance`` is squared, in units of 1/64.

    Left out are rows whose vector is null, has another length than
    ``dimensions``, or holds a null, non-finite or huge component (2^21 or more).
    Repeated rows count as often as they stand, and may start several clusters.
    Fewer than ``k`` usable rows start as many clusters as there are; none give
    no rows.  Other columns are kept; ``cluster`` and ``distance`` are replaced.
    """
    spark, names = vectors.sparkSession, [c for c in vectors.columns if c not in ("cluster", "distance")]
    usable = integer_vectors(pack(vectors.select(*names), key, column), column, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    starts = usable.select("point").orderBy(F.asc_nulls_last(order), "point").limit(k).collect()
    centroids = np.array([r["point"] for r in starts], np.int64).reshape(-1, dimensions)
    result = T.StructType([*usable.drop("point").schema, T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    columns = [*names, "cluster", "distance"], key, column, "cluster", "distance"
    summary = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
    if not len(centroids):
        return unpack(spark.createDataFrame([], result), *columns), spark.createDataFrame([], summary)
    simplex = Simplex.over(centroids)
    width = len(simplex.pivots)

    def with_apexes(batches):
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("point"), dimensions).astype(np.int64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "apex"])

    points = saved(usable.mapInArrow(with_apexes, T.StructType(
        [*usable.schema, T.StructField("apex", T.ArrayType(T.DoubleType()))])), "apexes")

    def assigned(batch, centres, tops):
        values = _matrix(batch.column("point"), dimensions).astype(np.int64)
        return values, *nearest(values, _matrix(batch.column("apex"), width), centres, tops)

    def sums(centres):
        tops = simplex.apexes(centres)

        def run(batches):
            total, size = np.zeros_like(centres), np.zeros(len(centres), np.int64)
            for batch in batches:
                values, label, _ = assigned(batch, centres, tops)
                size += np.bincount(label, minlength=len(centres))
                for number in np.unique(label):
                    total[number] += values[label == number].sum(0)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centres), dtype=np.int32), "size": size,
                                              "total": list(total)})
        return run

    for _ in range(rounds):
        parts = points.select("point", "apex").mapInArrow(sums(centroids), "cluster int, size long, total array<long>")
        whole = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(
            *[F.sum(F.get("total", F.lit(i))) for i in range(dimensions)]).alias("total"))
        centroids = centroids.copy()
        for row in whole.filter("size > 0").collect():
            centroids[row["cluster"]] = np.array(row["total"]) // row["size"]
    tops = simplex.apexes(centroids)

    def label_rows(batches):
        for batch in batches:
            _, label, distance = assigned(batch, centroids, tops)
            kept = batch.drop_columns(["point", "apex"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(label), pa.array(distance)], result.names)

    rows = saved(points.mapInArrow(label_rows, result), "clusters")
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    known = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    filled = known.join(sizes, "cluster", "left").na.fill(0, ["size", "inertia"])
    return unpack(rows, *columns), filled
