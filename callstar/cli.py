"""Command-line runner: ``python -m callstar run JOB --tables DIR --out PATH``.

Runs one job over a folder of tables and writes its result (Parquet by
default, or CSV) so a scheduler can call any job as a batch step.
``python -m callstar list`` prints the job names.  The daily batch jobs also
take a CSV input and say where their CSV folder and database table go.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from callstar.plans import (
    approx,
    batch,
    daily_load,
    dashboards,
    deliveries,
    etl,
    feed,
    groups,
    history,
    landed,
    overlaps,
    profiling,
    reports,
    silence,
    warehouse,
    warehouse_update,
)
from callstar.sources.sinks import JdbcTarget
from callstar.streaming import ingest

JOBS = {
    "clean": etl.cleaned_calls,
    "validate": etl.validated_calls,
    "validation-summary": etl.validation_summary,
    "enrich": etl.enriched_calls,
    "notebook-enrich": etl.notebook_calls,
    "batch-etl": batch.batch_etl_job,
    "checked-refresh": batch.checked_refresh_job,
    "warehouse-build": warehouse.warehouse_build,
    "warehouse-daily-update": warehouse_update.warehouse_daily_update,
    "delivered-files-refresh": batch.delivered_files_job,
    "fact-layout": warehouse.fact_layout,
    "top-customers": reports.top_customers_job,
    "top-customers-by-month": reports.top_customers_by_month_job,
    "daily-traffic": reports.daily_traffic_job,
    "daily-data-quality": reports.daily_data_quality_job,
    "customer-monthly-usage": reports.customer_monthly_usage_job,
    "tower-signal-report": reports.tower_signal_report_job,
    "tier-history": history.tier_history_job,
    "tower-peak-load": overlaps.tower_peak_load_job,
    "simultaneous-number-use": overlaps.simultaneous_number_use_job,
    "silent-towers": silence.silent_towers_job,
    "finance-dashboard": dashboards.finance_dashboard_job,
    "customer-service-dashboard": dashboards.customer_service_dashboard_job,
    "network-operations": dashboards.network_operations_job,
    "profile-columns": profiling.columns_job,
    "duplicate-rows": profiling.duplicate_rows_job,
    "csv-scan": feed.csv_scan_job,
    "csv-quarantine": feed.csv_quarantine_job,
    "feed-input-check": feed.feed_input_check_job,
    "line-outcomes": deliveries.line_outcomes_job,
    "revenue-restatement": deliveries.revenue_restatement_job,
    "landed-upsert": landed.landed_upsert_job,
    "conform-violations": landed.conform_schema_job,
    "landing-table": landed.landing_table_job,
    "daily-load": daily_load.feed_daily_load_job,
    "stream-ingest": ingest.feed_stream_ingest_job,
    "customer-phone-groups": groups.customer_phone_groups_job,
    "customer-segments": groups.customer_segments_job,
    "revenue-percentiles-approx": approx.revenue_percentiles_approx_job,
}

BATCH_JOBS = ("batch-etl", "checked-refresh", "delivered-files-refresh")


def _batch_settings(args) -> dict:
    """Input and outputs of a daily batch job that the command line names."""
    found = {"raw_csv": args.raw_csv, "csv_dir": args.csv_dir}
    if args.jdbc_url:
        properties = dict(p.split("=", 1) for p in args.jdbc_property)
        found["target"] = JdbcTarget(args.jdbc_url, args.jdbc_table, properties)
    return {name: value for name, value in found.items() if value}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="callstar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding cdr_raw.parquet, cdr_feed_lines.parquet, ...")
    run.add_argument("--out", required=True, help="output folder, replaced")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    daily = run.add_argument_group(f"daily batch jobs ({', '.join(BATCH_JOBS)})")
    daily.add_argument("--raw-csv", help="headered CSV file or folder to read in place of cdr_raw")
    daily.add_argument("--csv-dir", help="folder for the CSV output, replaced")
    daily.add_argument("--jdbc-url", help="database that takes the table; without it, one that only this process sees")
    daily.add_argument("--jdbc-table", default=batch.LANDING_TABLE)
    daily.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="driver property, repeatable")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    settings = _batch_settings(args)
    if settings and args.job not in BATCH_JOBS:
        parser.error(f"{args.job} takes no input or output of the daily batch jobs")
    if args.raw_csv and args.job == "delivered-files-refresh":
        parser.error("delivered-files-refresh reads the delivered files, not a CSV batch")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"callstar-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **settings)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
