"""Command line: ``python -m salesmart <job> ...``; exits 1 on any failure.

Jobs:
  land-csv CSV_FOLDER SOURCE               write CSV worksheet exports as landing tables
  refresh-mart SOURCE TARGET               full refresh of the star schema
  refresh-incremental SOURCE MART TARGET   merge the ledger into the stored mart
  refresh-forecast MART TARGET             forecast the all-sales series of a mart folder, or of
                                           what refresh-mart published there
  scheduled SOURCE MART TARGET             merge, then forecast from the merged mart

SOURCE holds sheet_exports and sheet_rows, MART the mart_* tables, TARGET the
published tables. Set spark.checkpoint.dir (for example with spark-submit
--conf) to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="job", required=True)
    sub.add_parser("land-csv").add_argument("paths", nargs=2)
    sub.add_parser("refresh-mart").add_argument("paths", nargs=2)
    sub.add_parser("refresh-incremental").add_argument("paths", nargs=3)
    sub.add_parser("refresh-forecast").add_argument("paths", nargs=2)
    sub.add_parser("scheduled").add_argument("paths", nargs=3)
    args = parser.parse_args(argv)

    from salesmart.session import build_session

    spark = build_session()
    logging.basicConfig(level="INFO", format=f"{args.job} {spark.sparkContext.applicationId} %(levelname)s: %(message)s")
    try:
        from salesmart.plans import forecast, mart, refresh
        from salesmart.sources.store import TableStore

        if args.job == "land-csv":
            from salesmart.sources.worksheets import read_worksheet_csv

            exports, rows = read_worksheet_csv(spark, args.paths[0])
            exports.write.mode("errorifexists").parquet(f"{args.paths[1]}/sheet_exports.parquet")
            rows.write.mode("errorifexists").parquet(f"{args.paths[1]}/sheet_rows.parquet")
            out = spark.read.parquet(f"{args.paths[1]}/sheet_rows.parquet")
        elif args.job == "refresh-mart":
            out = refresh.refresh_mart_tables(spark, *args.paths)
        elif args.job == "refresh-incremental":
            out = refresh.refresh_mart_incremental_tables(spark, *args.paths)
        elif args.job == "refresh-forecast":
            published = TableStore(spark, args.paths[0])
            plan = mart.MartPlan.from_store(published) if published.has("fact_sales") else mart.MartPlan.from_root(spark, args.paths[0])
            weekly = plan.weekly
            out = forecast.refresh_forecast_tables(weekly, TableStore(spark, args.paths[1]))
        else:
            out = refresh.refresh_mart_and_forecast_tables(spark, *args.paths)
        logging.info("%s committed %d rows", args.job, out.count())
        return 0
    except Exception:
        logging.exception("%s failed", args.job)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
