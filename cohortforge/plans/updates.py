"""Keeping the study dataset up to date as event files arrive, without reading earlier ones again.

Of each delivery of event files, only sums and counts per stay, source and feature are stored. Those of all deliveries add up to the means
that a full run over all files would find, in whatever order they came. Columns may still appear, vanish or get other medians, so the dataset
itself is rebuilt from the means each time, which takes one row per stay and feature and no events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.events import window_sums
from cohortforge.plans.study import SEPSIS_STUDY, Study, StudyRun
from cohortforge.session import shared_root


def _delivered(spark: SparkSession, state: str) -> DataFrame:
    """Names of the deliveries whose sums are complete."""
    path = f"{state.rstrip('/')}/deliveries"
    spark.createDataFrame([], "delivery string").write.mode("ignore").parquet(path)
    return spark.read.schema("delivery string").parquet(path)


def add_delivery(run: StudyRun, delivery: str, state: str) -> None:
    """Store the sums of the run's event rows under the delivery's name, unless that is done already.

    A delivery counts once its name is written, after its sums. So one that was stopped midway leaves nothing behind that counts, and
    running it again replaces what it left.
    """
    if not delivery or delivery.strip("/") != delivery or "/" in delivery:
        raise ValueError(f"a delivery needs a name without slashes, not {delivery!r}")
    if _delivered(run.spark, state).where(F.col("delivery") == delivery).isEmpty():
        sums = window_sums(run.window_events)
        sums.withColumn("delivery", F.lit(delivery)).write.mode("overwrite").parquet(f"{state.rstrip('/')}/sums/{delivery}")
        run.spark.createDataFrame([(delivery,)], "delivery string").write.mode("append").parquet(f"{state.rstrip('/')}/deliveries")


def delivered_means(spark: SparkSession, state: str) -> DataFrame:
    """Window means per stay, source and feature over all complete deliveries, as ``window_means`` gives them over all events."""
    sums = spark.read.option("recursiveFileLookup", "true").parquet(f"{state.rstrip('/')}/sums")
    sums = sums.join(_delivered(spark, state).distinct(), "delivery", "left_semi").groupBy("stay_id", "source", "feature_name")
    totals = sums.agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))
    return totals.select("stay_id", "source", "feature_name", (F.col("total") / F.col("n_values")).alias("mean_value"), "n_values")


def update_study(tables: Mapping[str, DataFrame], delivery: str, state: str, root: str, study: Study = SEPSIS_STUDY) -> StudyRun:
    """Add a delivery and replace both written datasets and the summary under ``root``; returns the run behind them.

    In ``tables``, the event tables hold the rows of this delivery only. All others must be complete from the first delivery on, as events
    of stays that are not in the cohort aren't stored. ``state`` is the folder of what earlier updates stored, one for each study. Handing a
    delivery over again under the same name adds nothing. Equal rows in two deliveries count twice, as they do in a full run.
    """
    run = StudyRun(tables, study)
    shared_root(run.spark)
    add_delivery(run, delivery, state)
    run.long_means = delivered_means(run.spark, state).checkpoint()
    run.write(root)
    return run
