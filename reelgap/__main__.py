"""Run one named job from the command line.

    python -m reelgap genre_gap /data/feeds                 # print the result
    python -m reelgap daily_kpis /data/feeds --output /data/marts/daily_kpis

``/data/feeds`` holds the source tables as Parquet files.  The session comes
from the usual Spark configuration (``spark-submit`` or
``spark-defaults.conf``); jobs that write need ``spark.checkpoint.dir`` to
name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from reelgap import entrypoints
from reelgap.session import build_session


def jobs() -> dict:
    """Every public ``(spark, source_dir)`` function of ``reelgap.entrypoints``."""
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == entrypoints.__name__}


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    listing = "\n".join(f"  {name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}"
                        for name, fn in sorted(known.items()))
    parser = argparse.ArgumentParser(prog="python -m reelgap", description=__doc__.split("\n")[0],
                                     epilog="jobs:\n" + listing,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known), metavar="job", help="one of the jobs listed below")
    parser.add_argument("source_dir", help="folder holding the source tables as Parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = known[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
