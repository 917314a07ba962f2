"""Run one job from the command line.

    python -m quill <job> <tables-folder> [--out <parquet-folder>] [--show N]
    python -m quill --list
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys


def _jobs() -> list[str]:
    here = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans")
    names = []
    for group in sorted(os.listdir(here)):
        if os.path.exists(os.path.join(here, group, "__init__.py")):
            module = importlib.import_module(f"quill.plans.{group}")
            names += [n for n, v in vars(module).items()
                      if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == module.__name__
                      and v.__code__.co_varnames[:2] == ("spark", "root")]
    return sorted(set(names))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="quill", description="Run a quill job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, for example sentiment_by_language_route")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_jobs()))
        return 0
    if not args.job or not args.root:
        parser.error("job and root are required")
    from quill.plans.catalog import job
    from quill.session import build_session
    from pyspark.sql import SparkSession

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = job(args.job)(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
