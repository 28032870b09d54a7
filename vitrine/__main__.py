"""Command line: run one named query over a folder of input tables.

    python -m vitrine stock_availability --tables /data/erp --out /data/out/stock
    python -m vitrine --list
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to; omit to print a sample")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)

    from vitrine.plans.registry import QUERIES
    if args.list:
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.query or not args.tables:
        parser.error("a query name and --tables are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}")

    from vitrine.session import build_session
    spark = build_session(f"vitrine-{args.query}", master=args.master, cluster=args.cluster)
    df = QUERIES[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
    else:
        df.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
