"""Command line: ``python -m nfaudit <command> ...``.

Commands:

* ``run``: one audit run over a landing folder (load, rebuild, check,
  publish, report); prints the report.
* ``stream``: load arriving files every interval (30 minutes by default),
  rebuilding, checking and publishing after each batch that loaded files.
* ``report``: print one job's result from a tables folder, e.g.
  ``python -m nfaudit report supplier_tax_summary /data/stores``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(app).getOrCreate()


def _jdbc(args) -> dict | None:
    return json.loads(args.jdbc_properties) if args.jdbc_properties else None


def _run(args) -> int:
    from nfaudit.plans import runs
    from nfaudit.sources import landing

    spark = _session("nfaudit-run")
    files = landing.read_landing_folder(spark, args.landing)
    report = runs.audit_run(
        spark, files, args.stores, args.warehouse, seed_dir=args.seed, folder=args.landing,
        jdbc_url=args.jdbc_url, jdbc_properties=_jdbc(args),
        fail_on_error=not args.keep_going, strict=not args.keep_going,
    )
    if report is None:
        print("nothing pending")
    else:
        report.show(100, truncate=False)
    return 0


def _stream(args) -> int:
    from nfaudit.streaming import ingest_stream

    spark = _session("nfaudit-stream")
    query = ingest_stream.start_stream_ingest(
        ingest_stream.landing_stream(spark, args.landing),
        args.stores, args.checkpoint, seed_dir=args.seed, folder=args.landing,
        processing_time=args.every, jdbc_url=args.jdbc_url, jdbc_properties=_jdbc(args),
    )
    query.awaitTermination()
    return 0


def _report(args) -> int:
    from nfaudit.plans import audit_jobs, compliance_jobs, ingest_jobs, run_jobs

    spark = _session("nfaudit-report")
    for module in (audit_jobs, compliance_jobs, ingest_jobs, run_jobs):
        job = getattr(module, args.job, None)
        if callable(job):
            job(spark, args.tables).show(args.rows, truncate=False)
            return 0
    print(f"unknown job: {args.job}", file=sys.stderr)
    return 2


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="nfaudit", description="Audit NF-e invoices with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p):
        p.add_argument("--landing", required=True, help="landing folder of *.xml files")
        p.add_argument("--stores", required=True, help="store root (shared storage)")
        p.add_argument("--seed", help="folder of <name>.parquet stores to start from")
        p.add_argument("--jdbc-url", help="database to publish the marts to")
        p.add_argument("--jdbc-properties", help="JSON object of connection properties")

    run = sub.add_parser("run", help="one audit run")
    common(run)
    run.add_argument("--warehouse", required=True, help="folder for the six audit tables")
    run.add_argument("--keep-going", action="store_true", help="report errors and failed checks instead of failing")
    run.set_defaults(func=_run)

    stream = sub.add_parser("stream", help="load arriving files continuously")
    common(stream)
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    stream.add_argument("--every", default="30 minutes", help="trigger interval")
    stream.set_defaults(func=_stream)

    report = sub.add_parser("report", help="print one job's result")
    report.add_argument("job")
    report.add_argument("tables", help="folder holding the stores as <name>.parquet")
    report.add_argument("--rows", type=int, default=50)
    report.set_defaults(func=_report)

    args = parser.parse_args(argv)
    return args.func(args)


if __name__ == "__main__":
    sys.exit(main())
