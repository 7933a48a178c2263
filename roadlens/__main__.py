"""Command line: list the named queries, or run one over a data folder.

    python -m roadlens list
    python -m roadlens run peak_slots --data /data/incidents --show 20
    python -m roadlens run critical_bottlenecks --data /data/incidents --out /data/out/critical --format parquet

Run it with ``spark-submit`` on a cluster (the session is taken from the environment) or
as a plain Python command for a local session.
"""

from __future__ import annotations

import argparse
import sys

from roadlens.plans.registry import QUERIES
from roadlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Incident analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = build_session(args.master) if args.master else build_session()
    result = QUERIES[args.query](spark, args.data)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
