"""Chart events arriving as a stream, with a stop and restart, end equal to the batch means."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortforge.operators.events import STUDY_SOURCES
from cohortforge.plans.study import StudyRun
from cohortforge.sources.tables import SCHEMAS
from cohortforge.streaming import jobs as S
from tests.helpers import rows_of
from tests.study_fixture import load_study, write_study


def test_stream_restart_equals_batch(spark, tmp_path):
    os.makedirs(tmp_path / "csv")
    tables = load_study(spark, write_study(str(tmp_path / "csv")))
    run = StudyRun(tables)
    chart = next(s for s in STUDY_SOURCES if s.name == "chart")
    events = tables["chartevents"]
    arrivals = str(tmp_path / "arrivals")
    os.makedirs(arrivals)
    full = events.select(*[F.col(f.name).cast(f.dataType) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in SCHEMAS["chartevents"].fields])
    halves = [full.where(F.col("stay_id") == 100), full.where(F.col("stay_id") != 100)]
    table, ck = str(tmp_path / "means"), str(tmp_path / "ck")
    for i, part in enumerate(halves):
        part.coalesce(1).write.parquet(f"{tmp_path}/stage-{i}")
        for f in glob.glob(f"{tmp_path}/stage-{i}/part-*"):
            os.replace(f, f"{arrivals}/arrival-{i}.parquet")
        stream = S.event_stream(spark, arrivals, chart)
        agg = S.window_means_stream({"chart": stream}, run.study.sources, run.source_catalog, run.windows)
        q = S.write_current_table(agg, table, ck)
        q.awaitTermination()
        assert q.exception() is None
    batch = run.long_means.where("source = 'chart'")
    cols = ["stay_id", "source", "feature_name", "mean_value", "n_values"]
    assert rows_of(spark.read.parquet(table), cols) == rows_of(batch, cols)


def _write_arrival(spark, rows, arrivals, stage, name):
    """One Parquet arrival file of chart events (made-up rows) with the declared chart schema."""
    schema = SCHEMAS["chartevents"]
    df = spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz, itemid long, valuenum double").select(
        *[F.col(f.name).cast(f.dataType) if f.name in ("stay_id", "charttime", "itemid", "valuenum")
          else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    df.coalesce(1).write.parquet(stage)
    (part,) = glob.glob(f"{stage}/part-*")
    os.replace(part, f"{arrivals}/{name}.parquet")


def test_a_stop_during_a_write_loses_nothing(spark, tmp_path, monkeypatch):
    """The job dies after part of its second batch is written; a restart must give the means over all rows."""
    chart = next(s for s in STUDY_SOURCES if s.name == "chart")
    d1, d2 = dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 2, 1, 6)
    windows = spark.createDataFrame(
        [(1, 10, d1, d1 + dt.timedelta(hours=24)), (2, 20, d2, d2 + dt.timedelta(hours=24))],
        "stay_id long, hadm_id long, window_start timestamp_ntz, window_end timestamp_ntz",
    )
    catalog = spark.createDataFrame([("chart", 1, "heart_rate")], "source string, itemid long, feature_name string")
    h = dt.timedelta(hours=1)
    first = [(1, d1 + h, 1, 80.0), (2, d2 + h, 1, 60.0), (2, d2 + 2 * h, 1, 70.0), (1, d1 - h, 1, 999.0)]
    second = [(1, d1 + 3 * h, 1, 100.0), (1, d1 + 24 * h, 1, 120.0), (1, d1 + 4 * h, 1, float("nan"))]
    arrivals, table, ck = str(tmp_path / "arrivals"), str(tmp_path / "means"), str(tmp_path / "ck")
    os.makedirs(arrivals)
    write = S.write_batch

    def run():
        stream = {"chart": S.event_stream(spark, arrivals, chart)}
        agg = S.window_means_stream(stream, (chart,), lambda name: catalog.where(F.col("source") == name), windows)
        q = S.write_changes(agg, table, ck)
        q.awaitTermination()

    def broken(batch, table, batch_id):
        write(batch.withColumn("mean_value", F.lit(-1.0)), table, batch_id)
        raise RuntimeError("stopped")

    _write_arrival(spark, first, arrivals, str(tmp_path / "stage-0"), "arrival-0")
    run()
    _write_arrival(spark, second, arrivals, str(tmp_path / "stage-1"), "arrival-1")
    monkeypatch.setattr(S, "write_batch", broken)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(S, "write_batch", write)
    run()
    got = rows_of(S.current_rows(spark, table), ["stay_id", "source", "feature_name", "mean_value", "n_values"])
    assert got == [(1, "chart", "heart_rate", 100.0, 3), (2, "chart", "heart_rate", 65.0, 2)]


def test_final_means_come_once_when_the_clock_has_passed_their_deadline(spark, tmp_path):
    """Made-up rows of two stays with deadlines at 10 and 12 o'clock; after each delivery the stopped query starts again."""
    def at(hour):
        return dt.datetime(2180, 1, 1) + dt.timedelta(hours=hour)

    schema = "stay_id long, source string, feature_name string, value double, arrival timestamp_ntz, deadline timestamp_ntz"
    deliveries = [
        ([(1, 80.0, 8, 10), (1, 90.0, 9, 10), (2, 60.0, 9, 12)], 9.5, []),
        ([(1, 100.0, 10, 10)], 10, []),
        ([], 11, [(1, 90.0, 3)]),
        ([(2, 70.0, 11.5, 12), (2, 999.0, 12.5, 12), (1, 999.0, 11.5, 10)], 13, [(1, 90.0, 3), (2, 65.0, 2)]),
    ]
    for rows, clock, want in deliveries:
        rows = [(stay, "chart", "heart_rate", value, at(arrival), at(deadline)) for stay, value, arrival, deadline in rows]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/rows")
        spark.createDataFrame([(at(clock),)], "arrival timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/clock")
        streams = [spark.readStream.schema(s).parquet(f"{tmp_path}/{n}") for n, s in (("rows", schema), ("clock", "arrival timestamp_ntz"))]
        means = S.final_means_stream(*streams)
        S.append_rows(means, f"{tmp_path}/means", f"{tmp_path}/checkpoint").awaitTermination()
        got = spark.read.schema(means.schema).parquet(f"{tmp_path}/means")
        assert rows_of(got, ["stay_id", "mean_value", "n_values"]) == want
    # Sums and counts stay in Spark: a Python call for each stay and feature would take most of the time.
    assert "Python" not in means._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in means._jdf.queryExecution().analyzed().toString()
