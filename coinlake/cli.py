"""Run one job from the command line.

    python -m coinlake.cli <job> <tables-folder> [--out PATH] [--master local[*]] [--show N]

``<tables-folder>`` holds one ``<table>.parquet`` per raw table.  The result is written to
``--out`` as Parquet, or its first rows are printed.
"""

from __future__ import annotations

import argparse

from coinlake.plans import jobs
from coinlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coinlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. kpi_gainers_losers")
    parser.add_argument("root", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_") or not callable(fn):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master) if args.master else build_session()
    df = fn(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
