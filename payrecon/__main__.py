"""Command line: run a job over a folder of export tables and write its result.

    python -m payrecon report --tables /data/exports --out /shared/reports/today
    python -m payrecon job unmatched_payment_anomalies --tables /data/exports --out /shared/anomalies

``--out`` is a folder on storage every executor can reach.  The result is written to a folder in it
that is named after the job (Parquet, or ``--format csv``); a rerun replaces that folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from payrecon.plans import jobs
from payrecon.streaming import jobs as streaming


def job_names() -> list[str]:
    found = []
    for module in (jobs, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found.append(name)
    return sorted(found)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payrecon", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="the ASM report with its title line")
    job = sub.add_parser("job", help="any job by name")
    job.add_argument("name", choices=job_names())
    for p in (report, job):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output folder; the result replaces the folder in it that is named after the job")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report.add_argument("--as-of", default=None, help="report date when the orders carry none (yyyy-MM-dd)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"payrecon-{args.command}").getOrCreate()
    if args.command == "report":
        rec = jobs.reconciliation(spark, args.tables)
        jobs.publish_report(rec, f"{args.out}/report", as_of=args.as_of, fmt=args.format)
        return
    fn = getattr(jobs, args.name, None) or getattr(streaming, args.name)
    result = fn(spark, args.tables)

    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(f"{args.out}/{args.name}")


if __name__ == "__main__":
    main()
