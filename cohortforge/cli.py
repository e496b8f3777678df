"""Command line: build the study dataset.

    spark-submit --py-files cohortforge.zip cohortforge/cli.py --data <tables> --root <output> [--format parquet|csv]
        [--preprocessing-version v1] [--filtered-version v1] [--missing-threshold 0.7]
        [--window-hours 24] [--min-age 18] [--min-los-days 1] [--strict-ambiguity]

Tables are read from ``<data>/<name>.parquet``, or with ``--format csv`` from
``<data>/<name>.csv.gz`` falling back to ``<data>/<name>.csv``. The dataset is written to
``<root>/preprocessing/<version>/dataset`` and ``<root>/filtered/<version>/dataset``, the summary
to ``<root>/filtered/<version>/summary``; earlier output of the same versions is replaced.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from cohortforge.operators.cohort import Eligibility
from cohortforge.plans.study import SEPSIS_STUDY, run_study
from cohortforge.sources.tables import load_csv_tables, load_tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cohortforge", description=__doc__.splitlines()[0])
    p.add_argument("--data", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--preprocessing-version", default=SEPSIS_STUDY.preprocessing_version)
    p.add_argument("--filtered-version", default=SEPSIS_STUDY.filtered_version)
    p.add_argument("--missing-threshold", type=float, default=SEPSIS_STUDY.missing_threshold)
    p.add_argument("--window-hours", type=float, default=SEPSIS_STUDY.window_hours)
    p.add_argument("--min-age", type=int, default=SEPSIS_STUDY.eligibility.min_age)
    p.add_argument("--min-los-days", type=float, default=SEPSIS_STUDY.eligibility.min_los_days)
    p.add_argument("--strict-ambiguity", action="store_true", help="fail when an item maps to two features")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("cohortforge-study").getOrCreate()
    study = SEPSIS_STUDY.with_(
        preprocessing_version=a.preprocessing_version, filtered_version=a.filtered_version,
        missing_threshold=a.missing_threshold, window_hours=a.window_hours,
        eligibility=Eligibility(min_age=a.min_age, min_los_days=a.min_los_days),
        on_ambiguous="error" if a.strict_ambiguity else "feed_all",
    )
    tables = load_csv_tables(spark, a.data) if a.format == "csv" else load_tables(spark, a.data)
    run = run_study(spark, a.data, a.root, study, tables)
    print(json.dumps(run.summary.collect()[0].asDict(), default=str))
    run.close()


if __name__ == "__main__":
    main()
