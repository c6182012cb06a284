"""Command line: run a named job over a folder of tables.

    python -m offerscope list
    python -m offerscope run price_changes /data/listings --out /data/reports/price_changes
    python -m offerscope run daily_digest /data/listings --out /data/reports/digest --format csv
    python -m offerscope run active_offers /data/listings --as-of "2025-12-15 18:00:00" --brand boreal --brand fenwick
    python -m offerscope refresh /data/listings --out /data/dashboard/2025-12-15 --brand boreal

Without ``--out`` the first rows are printed. ``refresh`` writes the dashboard's
datasets, each into a folder of its own, and prints a summary. The report time
is now unless ``--as-of`` names another; ``--brand``, ``--model`` and ``--body``
can be repeated.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="offerscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the tables")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    refresh = sub.add_parser("refresh", help="write the dashboard's datasets")
    refresh.add_argument("tables", help="folder holding the tables")
    refresh.add_argument("--out", required=True, help="new folder to write the datasets to")
    for command in (run, refresh):
        command.add_argument("--as-of", help="report time; later loads don't count")
        command.add_argument("--brand", action="append", default=[])
        command.add_argument("--model", action="append", default=[])
        command.add_argument("--body", action="append", default=[])
        command.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from offerscope.plans.catalog import JOBS, REPORTS, report
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    view = {"as_of": args.as_of, "brand": args.brand, "model": args.model, "body_id": args.body}
    if args.command == "refresh":
        from offerscope.plans.dashboard import refresh_dashboard
        from offerscope.session import build_session
        from offerscope.sources.tables import read_table
        spark = build_session(app_name="offerscope-refresh", master=args.master)
        refresh_dashboard(read_table(spark, args.tables, "offer_rows"), read_table(spark, args.tables, "dealer_guide"), args.out, **view).show(truncate=60)
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; try: python -m offerscope list", file=sys.stderr)
        return 2
    if args.job not in REPORTS and any(view.values()):
        print(f"{args.job} takes no report time or filters; these do: {', '.join(sorted(REPORTS))}", file=sys.stderr)
        return 2

    from offerscope.session import build_session
    from offerscope.sources import exports
    spark = build_session(app_name=f"offerscope-{args.job}", master=args.master)
    df = report(spark, args.tables, args.job, **view) if args.job in REPORTS else JOBS[args.job](spark, args.tables)
    if not args.out:
        df.show(20, truncate=60)
    elif args.format == "csv":
        exports.export_csv(df, args.out)
    elif args.format == "json":
        exports.export_json(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
