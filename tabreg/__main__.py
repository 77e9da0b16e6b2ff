"""Command-line entry: run the salary job on a folder of tables, or on the raw feed.

    spark-submit --py-files tabreg.zip -m tabreg tables --input /data/salaries --output /shared/out/run-1
    spark-submit --py-files tabreg.zip -m tabreg feed --input /data/salaries --output /shared/out/run-1

``--input`` holds the Parquet tables (``job_postings``, ``posting_salaries``,
``open_postings`` and ``tuning_grid``; ``feed_lines`` for the feed form), or for
the CSV form the files ``job_postings.csv``, ``posting_salaries.csv`` and
``open_postings.csv`` with headers (the 20 standard settings are tuned).  The
sorted predictions go to ``<output>/predictions`` as one CSV file; stage counts,
the evaluation report and the search results go to ``<output>/reports``.
Outputs are replaced on every run.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tabreg.plans.feed_job import feed_salary_job
from tabreg.plans.salary_job import SalaryJob
from tabreg.sources import tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabreg", description="Tune, evaluate and apply the salary model.")
    parser.add_argument(
        "source", choices=("tables", "csv", "feed"), help="Parquet posting tables, CSV files, or the raw feed lines"
    )
    parser.add_argument("--input", required=True, help="folder of inputs")
    parser.add_argument("--output", required=True, help="folder for predictions and reports")
    parser.add_argument("--parallelism", type=int, default=8, help="candidate models fitted at the same time")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("tabreg-salary-job").getOrCreate()
    try:
        if args.source == "tables":
            job = SalaryJob.from_tables(spark, args.input, parallelism=args.parallelism)
        elif args.source == "csv":
            job = SalaryJob.from_csv(
                spark,
                f"{args.input}/job_postings.csv",
                f"{args.input}/posting_salaries.csv",
                f"{args.input}/open_postings.csv",
                parallelism=args.parallelism,
            )
        else:
            job = feed_salary_job(spark, tables.read_feed(spark, args.input), tables.read_grid(spark, args.input))
            job.parallelism = args.parallelism
        report = job.run(f"{args.output}/predictions", overwrite=True, reports_path=f"{args.output}/reports")
        report.show(truncate=False, vertical=True)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
