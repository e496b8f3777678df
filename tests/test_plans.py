"""Plan shape of the hot path: native expressions only, pruned scans, filters at the scan."""

import contextlib
import io
import os

from cohortforge.operators import events as E
from cohortforge.plans.study import StudyRun
from cohortforge.sources.tables import load_tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_event_aggregation_plan(spark, data_root):
    run = StudyRun(load_tables(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(E.window_means(run.window_events))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    scan = plan[plan.index("Scan parquet") :]
    chart_scan = next(block for block in plan.split("\n\n") if "chartevents" in block and "ReadSchema" in block)
    assert "ReadSchema: struct<stay_id:bigint,charttime:timestamp_ntz,itemid:bigint,valuenum:double>" in chart_scan
    assert "IsNotNull(charttime)" in chart_scan
    assert plan.count("HashAggregate") >= 2 and scan


def test_one_scan_per_event_table(spark, data_root):
    run = StudyRun(load_tables(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(E.window_means(run.window_events))
    for table in ("chartevents", "outputevents", "labevents"):
        assert sum(1 for block in plan.split("\n\n") if f"{table}.parquet" in block and "Scan parquet" in block) == 1


def test_previous_stay_lookup_never_groups_by_patient(spark, data_root):
    from cohortforge.operators import cohort as CO

    run = StudyRun(load_tables(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(CO.stay_gaps(run.cohort))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "lag(" in line]
    assert windows
    for line in windows:
        spec = line[line.index("windowspecdefinition(") + len("windowspecdefinition("):]
        assert spec.startswith("_part#")  # grouped by range partition, never by patient
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_event_accounting_reads_each_event_table_once(spark, data_root):
    from cohortforge.plans import reports as R

    plan = _plan(R.event_outcome_counts(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    for table in ("chartevents", "outputevents", "labevents"):
        assert sum(1 for block in plan.split("\n\n") if f"{table}.parquet" in block and "Scan parquet" in block) == 1
