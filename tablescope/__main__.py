"""Command line: list the ready-made jobs, or run one and write its result as Parquet.

    python -m tablescope list
    python -m tablescope run combo_performance /data/service /out/combo_performance
    python -m tablescope show gap_percentage /data/service

``run`` refuses to write into an existing folder. The session comes from
``spark-submit`` settings when launched that way; otherwise a local one is made.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import catalog, exports, interactions, lake, questions, sellers, stream, uploads

MODULES = (interactions, uploads, exports, catalog, questions, lake, sellers, stream)


def jobs() -> dict:
    """Every ready-made job ``(spark, folder) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablescope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("output", help="new folder for the result")
    show = sub.add_parser("show", help="run a job and print its first rows")
    show.add_argument("job")
    show.add_argument("folder")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    active = SparkSession.getActiveSession()
    if active is None:
        from tablescope.session import local_session

        active = local_session()
    result = registry[args.job](active, args.folder)
    if args.command == "run":
        result.write.mode("error").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
