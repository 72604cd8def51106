"""Command line: run one warehouse stage on the current Spark cluster.

    python -m tallyhouse ingest    --extracts DIR --landing DIR [--namespace bronze]
                                   [--values text|inferred]
    python -m tallyhouse silver    (--bronze DIR | --bronze-namespace NS) --run-id ID [--namespace silver]
                                   [--append] [--fact-by-day]
    python -m tallyhouse reconcile --landing DIR --run-id ID --run-time 'YYYY-MM-DD HH:MM:SS'
                                   [--bronze-namespace bronze] [--log-namespace reconcile]
    python -m tallyhouse report    NAME --bronze DIR --out DIR

or ``spark-submit tallyhouse/__main__.py <stage> ...`` on a cluster.  Reports
are written as Parquet; the other stages print their per-table counts.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

REPORTS = ("bronze_cast_check", "orphan_key_report", "duplicate_key_report", "discount_overlap_report",
           "fact_fanout_report", "sale_discount_match", "promotion_results", "store_sales_monthly",
           "customer_cohorts", "invoice_total_check")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyhouse", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="stage", required=True)

    ingest = sub.add_parser("ingest", help="land CSV extracts and truncate-load bronze tables")
    ingest.add_argument("--extracts", required=True)
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--namespace", default="bronze")
    ingest.add_argument("--values", choices=("text", "inferred"), default="text",
                        help="keep values as written, or print them by their column's type")

    silver = sub.add_parser("silver", help="build and publish the eight silver tables")
    source = silver.add_mutually_exclusive_group(required=True)
    source.add_argument("--bronze", help="folder of <table>.parquet bronze extracts")
    source.add_argument("--bronze-namespace", help="catalog namespace holding the loaded bronze tables")
    silver.add_argument("--run-id", required=True)
    silver.add_argument("--namespace", default="silver")
    silver.add_argument("--append", action="store_true", help="append a full copy instead of replacing")
    silver.add_argument("--fact-by-day", action="store_true", help="partition the fact by sale day")

    rec = sub.add_parser("reconcile", help="compare landed and bronze row counts and append to the log")
    rec.add_argument("--landing", required=True)
    rec.add_argument("--run-id", required=True)
    rec.add_argument("--run-time", required=True, help="the run's logical time, UTC")
    rec.add_argument("--bronze-namespace", default="bronze")
    rec.add_argument("--log-namespace", default="reconcile")

    report = sub.add_parser("report", help="write a quality or sales report as Parquet")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--bronze", required=True)
    report.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    # Batch stages need no web UI; a cluster's own settings still apply to an existing session.
    spark = (SparkSession.builder.appName(f"tallyhouse-{args.stage}")
             .config("spark.ui.enabled", "false").getOrCreate())

    from tallyhouse.session import apply_recommended_conf

    apply_recommended_conf(spark)
    if args.stage == "ingest":
        from tallyhouse.plans.ingest import bronze_ingest
        from tallyhouse.specs import bronze_specs

        bronze_ingest(spark, args.extracts, args.landing, bronze_specs(args.namespace),
                      values=args.values).show(truncate=False)
    elif args.stage == "silver":
        from tallyhouse.plans.publish import silver_build
        from tallyhouse.sources.bronze import read_bronze, read_bronze_tables
        from tallyhouse.specs import FACT_BY_DAY

        if args.bronze:
            bronze = read_bronze(spark, args.bronze)
        else:
            bronze = read_bronze_tables(spark, args.bronze_namespace)
        counts = silver_build(spark, bronze, args.namespace, run_id=args.run_id,
                              mode="append" if args.append else "overwrite",
                              layouts=FACT_BY_DAY if args.fact_by_day else None)
        counts.show(truncate=False)
    elif args.stage == "reconcile":
        from tallyhouse.plans.reconcile import reconcile_run
        from tallyhouse.specs import reconciliation_spec

        rows = reconcile_run(spark, args.landing, args.bronze_namespace, args.run_id, args.run_time,
                             reconciliation_spec(args.log_namespace))
        rows.show(truncate=False)
    else:
        from tallyhouse import jobs

        getattr(jobs, args.name)(spark, args.bronze).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
