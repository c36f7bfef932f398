"""Run a job from the command line, e.g. with ``spark-submit``.

    spark-submit adtally/cli.py run report_audit /data/tables --out /warehouse/audit
    spark-submit adtally/cli.py load /data/tables /warehouse/ad_stats --mode replace
    spark-submit adtally/cli.py fetch /landing /warehouse/ad_stats --url https://reports.example/v5 --clients a,b
    spark-submit adtally/cli.py list

``run`` executes any job of :mod:`adtally.jobs` on a folder of tables and
writes its result as Parquet (or shows a few rows without ``--out``).
``load`` loads the folder's landed reports into a stored table.  ``fetch`` is
the whole daily run: it requests each client's report for yesterday (or the
days given), lands the files and loads them; it returns 1 if any day failed.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def _job_names() -> list[str]:
    from adtally import jobs

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def _fetch(spark, args: argparse.Namespace) -> int:
    import datetime as dt

    from adtally.plans.runs import fetch_and_load
    from adtally.sources import fetch

    now = dt.datetime.now(dt.timezone.utc)
    days = args.dates.split(",") if args.dates else [None]
    pairs = [(client.strip(), day) for client in args.clients.split(",") for day in days]
    runs = spark.createDataFrame(
        [(i, client, "date_load" if day else "daily_load", now, args.time_zone, day) for i, (client, day) in enumerate(pairs, 1)],
        "run_id bigint, client_login string, dag_id string, fired_at timestamp, host_tz string, chosen_date string",
    )
    transport = fetch.HttpTransport(args.url, args.token_env, args.proxy)
    status = fetch_and_load(spark, runs, transport, args.landing, args.table, args.mode, max_attempts=args.max_attempts).status
    status.orderBy("run_id").show(len(pairs), truncate=False)
    return int(status.where("NOT succeeded").count() > 0)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet")
    load = sub.add_parser("load", help="load landed reports into a stored table")
    load.add_argument("folder")
    load.add_argument("table")
    load.add_argument("--mode", choices=["append", "replace"], default="append")
    load.add_argument("--strict", action="store_true")
    fetch = sub.add_parser("fetch", help="fetch, land and load each client's reports")
    fetch.add_argument("landing")
    fetch.add_argument("table")
    fetch.add_argument("--url", required=True, help="address of the reporting service")
    fetch.add_argument("--clients", required=True, help="client logins, separated by commas")
    fetch.add_argument("--dates", help="days as yyyy-mm-dd, separated by commas; default: yesterday in --time-zone")
    fetch.add_argument("--time-zone", default="UTC")
    fetch.add_argument("--token-env", default="REPORTS_API_TOKEN", help="variable that holds the token on the executors")
    fetch.add_argument("--proxy")
    fetch.add_argument("--mode", choices=["append", "replace"], default="replace")
    fetch.add_argument("--max-attempts", type=int)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in _job_names():
            print(name)
        return 0

    from adtally import jobs
    from adtally.session import build_session

    spark = build_session(app_name=f"adtally-{args.command}")
    if args.command == "run":
        if args.job not in _job_names():
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=80)
        return 0

    if args.command == "fetch":
        return _fetch(spark, args)

    from adtally.plans.loads import RejectedReportsError, load_reports
    from adtally.sources import tables

    try:
        outcome = load_reports(
            spark,
            tables.report_lines(spark, args.folder),
            tables.report_files(spark, args.folder),
            args.table,
            audit_path=os.path.join(args.table.rstrip("/") + "_audit"),
            mode=args.mode,
            strict=args.strict,
        )
    except RejectedReportsError as err:
        print(err, file=sys.stderr)
        return 2
    outcome.audit.groupBy("status").count().show()
    return 0


if __name__ == "__main__":
    # Run as a file (spark-submit adtally/cli.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
