"""Run one job from the command line.

    python -m payledger JOB TABLES_ROOT [--out PATH] [--show N] [--master URL]

``TABLES_ROOT`` is a folder with one ``<table>.parquet`` per table.  The
job's main result is written as Parquet to ``--out`` or, without it, its
first rows are printed.  Side outputs go to the session's shared folder
(``spark.checkpoint.dir``) as for any other caller.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from payledger.plans import queries
from payledger.session import build_session


def jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m payledger", description="Run one payledger job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("tables_root", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the main result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.tables_root:
        parser.error(f"unknown job {args.job!r} or missing TABLES_ROOT; use 'list'")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
