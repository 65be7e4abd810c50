"""Command line: run one job over a folder of Parquet tables.

    python -m tidemark list
    python -m tidemark run JOB BASE_DIR [--out PATH] [--show N] [--master URL]

``run`` writes the job's rows to ``--out`` as Parquet, or prints the first
``--show`` rows, or (with neither) computes every row and reports the count.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    spark = build_session(app=f"tidemark-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
