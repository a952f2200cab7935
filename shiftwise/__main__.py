"""Command-line entry point.

Examples::

    python -m shiftwise report staff_absences_daily --tables /data/staffing --out /data/out/absences
    python -m shiftwise batch-refresh --tables /data/staffing --namespace staffing --flavour sql
    python -m shiftwise incremental-refresh --landing /landing --state /state --tables /data/staffing
    python -m shiftwise publish --namespace staffing --root /exports
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import replace

from shiftwise.plans import publish as pub
from shiftwise.plans import reports
from shiftwise.plans.batch_refresh import batch_refresh
from shiftwise.plans.cycle import run_cycle
from shiftwise.schemas import LOOKUP_NAMES
from shiftwise.session import build_session
from shiftwise.sources.tables import read_table
from shiftwise.streaming import pipeline as pl
from shiftwise.streaming.hours import update_hours_medians
from shiftwise.streaming.requests import update_open_requests

FLAGSHIP = "staff_absences_daily"

REPORTS = sorted(
    name for name, fn in vars(reports).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == reports.__name__
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftwise", description="Hospital workforce analytics on Spark.")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="run one report over the stored tables")
    report.add_argument("name", nargs="?", default=FLAGSHIP, choices=REPORTS)
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    report.add_argument("--out", help="write the result as Parquet here (default: print rows)")
    report.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    batch = commands.add_parser("batch-refresh", help="rebuild silver and gold tables in one batch")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--namespace", default="staffing")
    batch.add_argument("--flavour", choices=["sql", "python"], default="sql")

    incremental = commands.add_parser("incremental-refresh", help="process newly landed files")
    incremental.add_argument("--landing", required=True, help="landing root with callouts/, staff/, lookups/")
    incremental.add_argument("--state", required=True, help="folder for tables and checkpoints")
    incremental.add_argument("--tables", help="folder with the lookup tables (fixed flavour)")
    incremental.add_argument("--flavour", choices=["fixed", "arrival_mean"], default="fixed")
    incremental.add_argument("--namespace", help="register the tables in this namespace")
    incremental.add_argument("--files-per-batch", type=int, help="landed files per batch; by default their size bounds it")
    incremental.add_argument("--full-refresh", metavar="TABLE", nargs="+", choices=sorted(pl.TIERS),
                             help="rebuild these tables, and all made from them, from their whole input")

    retract = commands.add_parser("retract", help="take wrongly landed callout files out of all tables")
    retract.add_argument("files", nargs="+", help="file names below the landing root, such as callouts/out_1.csv")
    medians = commands.add_parser("hours-medians", help="update and show the running medians of roster hours")
    for command in (retract, medians):
        command.add_argument("--landing", required=True, help="landing root with callouts/ and staff/")
        command.add_argument("--state", required=True, help="folder for tables and checkpoints")
    retract.add_argument("--tables", help="folder with the lookup tables (fixed flavour)")
    retract.add_argument("--flavour", choices=["fixed", "arrival_mean"], default="fixed")

    whole = commands.add_parser("cycle", help="land new callouts, ingest and enrich all, publish, and report demand")
    for name, what in (("landing", "landing root with callouts/"), ("state", "folder for tables and checkpoints"),
                       ("exports", "folder for the share"), ("tables", "folder with the lookup tables")):
        whole.add_argument(f"--{name}", required=True, help=what)
    whole.add_argument("--as-of", type=dt.datetime.fromisoformat, help="time of the new callouts (default: now); repeating it lands none")
    whole.add_argument("--callouts", type=int, default=50, help="callouts to generate")

    requests = commands.add_parser("open-requests", help="update and show the callout requests still open")
    requests.add_argument("--requests", required=True, help="folder that request files arrive in (Parquet)")
    requests.add_argument("--offers", required=True, help="folder that offer files arrive in (Parquet)")
    requests.add_argument("--state", required=True, help="folder for the table and its checkpoint")

    share = commands.add_parser("publish", help="export the external and internal shares")
    share.add_argument("--namespace", default="staffing")
    share.add_argument("--root", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "batch-refresh":
        batch_refresh(spark, args.tables, args.namespace, args.flavour).show(truncate=False)
    elif args.command == "incremental-refresh":
        options = pl.FIXED if args.flavour == "fixed" else pl.ARRIVAL_MEAN
        options = replace(options, callout_files_per_trigger=args.files_per_batch,
                          staff_files_per_trigger=args.files_per_batch)
        lookups = {n: read_table(spark, args.tables, n) for n in LOOKUP_NAMES} if args.tables else None
        pipe = pl.Pipeline(spark, args.landing, args.state, options, lookups)
        if args.full_refresh:
            pipe = pipe.full_refresh(*args.full_refresh)
            pipe.row_counts().show(truncate=False)
        else:
            pipe.run().show(truncate=False)
        if args.namespace:
            pipe.register(args.namespace)
    elif args.command == "retract":
        lookups = {n: read_table(spark, args.tables, n) for n in LOOKUP_NAMES} if args.tables else None
        pipe = pl.Pipeline(spark, args.landing, args.state, pl.FIXED if args.flavour == "fixed" else pl.ARRIVAL_MEAN, lookups)
        files = spark.createDataFrame([(name,) for name in args.files], "source_file string")
        pl.retraction_report(pipe, pipe.retract_callout_files(files)).show(truncate=False)
    elif args.command == "hours-medians":
        update_hours_medians(spark, args.landing, args.state).orderBy("rows_so_far").show(truncate=False)
    elif args.command == "cycle":
        lookups = {n: read_table(spark, args.tables, n) for n in LOOKUP_NAMES}
        run_cycle(spark, args.landing, args.state, args.exports, lookups, args.as_of or dt.datetime.now(dt.timezone.utc),
                  n=args.callouts).show(truncate=False)
    elif args.command == "open-requests":
        update_open_requests(spark, args.requests, args.offers, args.state).read().orderBy("Date").show(truncate=False)
    elif args.command == "publish":
        for audience in (pub.EXTERNAL, pub.INTERNAL):
            pub.publish(spark, args.namespace, audience, args.root).show(5, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
