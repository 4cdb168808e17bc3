"""The command-line runner."""

from __future__ import annotations

import os

from reelgap.__main__ import jobs, main


def test_lists_every_job_with_a_description():
    listed = jobs()
    assert "genre_gap" in listed and "daily_ingest_refresh" in listed
    assert all(fn.__doc__ for fn in listed.values())


def test_runs_a_job_and_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/genre_gap"
    main(["genre_gap", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
