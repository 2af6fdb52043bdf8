"""Command line: run one job, or the whole pipeline, over a folder of ticket tables.

    python -m deskmetrics run-all TABLES_DIR OUT_DIR
    python -m deskmetrics clean-csv CSV_DIR TARGETS_CSV OUT_DIR
    python -m deskmetrics show JOB TABLES_DIR [--rows N]
    python -m deskmetrics list

TABLES_DIR holds ticket_exports, sla_targets and ticket_feed as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from deskmetrics import catalog
from deskmetrics.plans.pipeline import clean_csv_exports, run_all_reports
from deskmetrics.session import build_session
from deskmetrics.sources.targets import read_sla_targets


def jobs() -> dict:
    skip = {"table_path", "raw_tickets", "sla_targets", "clean_table", "raw_feed", "sync_feed", "ticket_assignments", "new_run_dir"}
    found = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or name in skip or not callable(fn) or inspect.isclass(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deskmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("run-all", help="clean the exports and write every report")
    run_all.add_argument("tables_dir")
    run_all.add_argument("out_dir")
    clean_csv = sub.add_parser("clean-csv", help="clean a folder of CSV exports into CSV files")
    clean_csv.add_argument("csv_dir")
    clean_csv.add_argument("targets_csv")
    clean_csv.add_argument("out_dir")
    show = sub.add_parser("show", help="run one job and print its first rows")
    show.add_argument("job")
    show.add_argument("tables_dir")
    show.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = build_session()
    if args.command == "run-all":
        raw = catalog.raw_tickets(spark, args.tables_dir)
        targets = catalog.sla_targets(spark, args.tables_dir)
        run_all_reports(spark, raw, targets, args.out_dir).show(truncate=False)
    elif args.command == "clean-csv":
        targets = read_sla_targets(spark, args.targets_csv, "csv")
        clean_csv_exports(spark, args.csv_dir, targets, args.out_dir).show()
    else:
        jobs()[args.job](spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
