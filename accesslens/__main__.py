"""Command line, for ``python -m accesslens`` or spark-submit.

    python -m accesslens ingest --raw-root ROOT --table NAME --path PATH [--strict]
    python -m accesslens merge-hours --new-root ROOT --table NAME
    python -m accesslens query NAME --tables DIR --out PATH

    spark-submit --py-files accesslens.zip accesslens/__main__.py ingest ...

``ingest`` is the full refresh of one share (raw account and container
become ``--raw-root``; processed account and table become ``--path`` and
``--table``). ``merge-hours`` merges newly arrived files into the hours they
touch. ``query`` runs one table-level query over the stored tables and
writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from accesslens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="accesslens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="full refresh of one share table")
    ingest.add_argument("--raw-root", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--path", required=True)
    ingest.add_argument("--format", default="parquet")
    ingest.add_argument("--strict", action="store_true", help="fail on request times that do not parse")
    merge = sub.add_parser("merge-hours", help="merge new files into the hours they touch")
    merge.add_argument("--new-root", required=True)
    merge.add_argument("--table", required=True)
    query = sub.add_parser("query", help="run one table-level query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"accesslens-{args.command}")
    if args.command == "ingest":
        from accesslens.plans.ingest import ingest_share

        ingest_share(spark, args.raw_root, args.table, args.path, fmt=args.format, strict=args.strict)
    elif args.command == "merge-hours":
        from accesslens.plans.ingest import refresh_changed_hours

        refresh_changed_hours(spark, args.new_root, args.table)
    else:
        from accesslens.plans import queries

        job = getattr(queries, args.name, None)
        if job is None or args.name.startswith("_") or args.name in ("read_table", "records", "busiest_container"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
