"""The acquisition plan against trying every title at every step, on made-up titles."""

from __future__ import annotations

import time
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelgap.jobs.acquisition import catalog_acquisition_plan, plan_steps

GAP = "genre_name string, catalog_count long, trending_count long"
TITLES = "movie_id long, peak_popularity double"
GENRES = "movie_id long, genre_name string"


def every_title_tried(titles, genres, gap):
    catalog, trend = {g: c for g, c, _ in gap}, {g: t for g, _, t in gap}
    if not sum(catalog.values()) or not sum(trend.values()):
        return []

    def distance(added=()):
        size = sum(catalog.values()) + len(added)
        return sum((Fraction(trend[g], sum(trend.values())) - Fraction(catalog[g] + (g in added), size)) ** 2 for g in catalog)

    left, plan = {i: p for i, p in titles if genres.get(i)}, []
    while left:
        best = min(left, key=lambda i: (distance(genres[i]), left[i] is None, -(left[i] or 0), i))
        if distance(genres[best]) >= distance():
            break
        for genre in genres[best]:
            catalog[genre] += 1
        del left[best]
        plan.append((len(plan) + 1, best, pytest.approx(float(distance()), rel=1e-12)))
    return plan


@pytest.mark.parametrize("gap", [
    [("a", 9, 5), ("b", 2, 5), ("c", 2, 5), ("d", 0, 7), (None, 0, 3)],
    [("a", 3, 0), ("b", 0, 0), ("c", 0, 0), ("d", 0, 0), (None, 0, 0)]])
def test_plan_equals_trying_every_title(spark, gap):
    """Genres b and c are alike, so that different genre sets tie; some titles lack popularity or genres."""
    rng = np.random.default_rng(3)
    titles = [(i, None if i % 7 == 0 else float(rng.integers(4))) for i in range(40)]
    genres = {i: set(rng.choice(list("abcd"), rng.integers(0, 3), replace=False).tolist()) for i, _ in titles}
    rows = [(i, g) for i, own in genres.items() for g in [*own, *own, None]]
    plan = catalog_acquisition_plan(spark.createDataFrame(titles, TITLES), spark.createDataFrame(rows, GENRES),
                                    spark.createDataFrame(gap, GAP))
    expected = every_title_tried(titles, genres, gap)
    assert [tuple(r) for r in plan.orderBy("step").collect()] == expected
    assert bool(expected) == bool(gap[0][2])


def test_many_steps_over_many_genre_sets():
    """Steps stay quick with thousands of genre sets, and exact where the numbers pass 64 bits."""
    rng = np.random.default_rng(5)
    names = [f"g{i}" for i in range(24)]
    counts = {g: (int(c), int(t)) for g, c, t in zip(names, rng.integers(10**4, 10**6, 24), rng.integers(10**5, 10**8, 24))}
    titles = {own: 9 for k in (1, 2, 3) for own in combinations(names, k)}
    start = time.monotonic()
    steps = list(plan_steps(counts, titles, lambda own, place: (place, own)))
    assert len(steps) > 5000 and time.monotonic() - start < 15
    large = {g: (c * 10**9, t * 10**9) for g, (c, t) in counts.items()}
    first = next(plan_steps(large, titles, lambda own, place: (place, own)))

    def distance(own):
        size, total = sum(c for c, _ in large.values()) + len(own), sum(t for _, t in large.values())
        return sum((Fraction(t, total) - Fraction(c + (g in own), size)) ** 2 for g, (c, t) in large.items())

    assert tuple(first[1]) == min(titles, key=distance)
