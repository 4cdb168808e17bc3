"""k-means by apex bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reelgap.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, point string, cluster string"


def exhaustive(rows, k, rounds):
    usable = [(i, [math.floor(float(np.float32(x)) * 64) for x in v]) for i, v in rows
              if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) and abs(x) < 2 ** 21 for x in v)]
    start = sorted(usable, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in start[:k]]
    assign = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in usable:
            groups.setdefault(assign(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centres)]
    return sorted(((i is None, i or 0), assign(v)[1], assign(v)[0]) for i, v in usable), centres


@pytest.mark.parametrize("k", [1, 5, 16])
def test_clusters_match_all_comparisons(spark, k):
    rng = np.random.default_rng(k)
    rows = [(i, (rng.integers(-3, 3, 4) / 2 if i % 2 else rng.normal(size=4)).tolist()) for i in range(400)]
    rows += [(i, [0.25] * 4) for i in range(400, 600)]
    rows += [rows[0], (None, [1.0, 2.0, 3.0, 4.0]), (900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, []),
             (904, [math.nan, 0.0, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0, 0.0]), (906, [3e38, 0.0, 0.0, 0.0]),
             (907, [2e6, -2e6, 2e6, -2e6])]
    vectors = spark.createDataFrame([(*r, "kept", "replaced") for r in rows], SCHEMA).repartition(6)
    found, summary = centroids.cluster(vectors, k=k, dimensions=4)
    expected, centres = exhaustive(rows, k, 3)
    got = found.collect()
    assert sorted(((r["vec_id"] is None, r["vec_id"] or 0), r["cluster"], r["distance"]) for r in got) == expected
    assert found.columns == ["vec_id", "embedding", "point", "cluster", "distance"] and {r["point"] for r in got} == {"kept"}
    totals = {r["cluster"]: r for r in summary.collect()}
    assert [totals[j]["centroid"] for j in range(k)] == centres
    assert sum(r["inertia"] for r in totals.values()) == sum(d for *_, d in expected)


def test_equal_or_missing_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 1.0], "", "") for i in range(5)], SCHEMA)
    rows, summary = centroids.cluster(same, k=3, dimensions=2)
    assert {(r["cluster"], r["distance"]) for r in rows.collect()} == {(0, 0)}
    assert [r["size"] for r in summary.orderBy("cluster").collect()] == [5, 0, 0]
    rows, summary = centroids.cluster(same.limit(0), dimensions=2)
    assert rows.count() == summary.count() == 0 and rows.columns == ["vec_id", "embedding", "point", "cluster", "distance"]


def test_bounds_hold_and_leave_few_centroids():
    rng = np.random.default_rng(8)
    middles = rng.integers(-900, 900, (16, 64))
    points = middles[rng.integers(0, 16, 3000)] + rng.integers(-60, 60, (3000, 64))
    simplex = centroids.Simplex.over(middles)
    apexes, tops = simplex.apexes(points), simplex.apexes(middles)
    real = centroids.squared_distances(points, middles)
    low = ((apexes[:, None] - tops) ** 2).sum(2)
    high = low + 4 * apexes[:, -1:] * tops[:, -1]
    assert (low <= real * (1 + 1e-6) + 1).all() and (high >= real * (1 - 1e-6) - 1).all()
    assert len(simplex.pivots) == centroids.PIVOTS and (low <= high.min(1)[:, None]).mean() < 0.5
