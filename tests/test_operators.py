"""Operator laws and edge cases on small rows built here; all rows are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortforge.functions import hours_after, normalize_code
from cohortforge.operators import cases as C
from cohortforge.operators import cleaning as CL
from cohortforge.operators import cohort as CO
from cohortforge.operators import events as E
from cohortforge.sources.tables import SCHEMAS


def test_normalize_code_laws(spark):
    df = spark.createDataFrame([("a41.9",), (" A419",), ("A419",), (None,), ("r65-2é0",)], "icd_code string")
    once = df.select(normalize_code(F.col("icd_code")).alias("c"))
    assert [r.c for r in once.collect()] == ["A419", "A419", "A419", "", "R6520"]
    twice = once.select(normalize_code(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()


def test_codes_are_normalised_once_for_all_prefixes(spark):
    df = spark.createDataFrame([("a41.9",), ("A4",), ("038",), (None,), ("xA41",)], "icd_code string")
    code = normalize_code(F.col("icd_code"))

    def found(*prefixes):
        return [r[0] for r in df.select(C.matched_prefix(code, prefixes)).collect()]

    assert found("A41", "A4", "038") == ["A41", "A4", "038", None, None]
    assert found("A4", "A41", "A.") == ["A4", "A4", None, None, None]
    assert found("") == [""] * 5 and found() == [None] * 5
    diagnoses = df.selectExpr("1L subject_id", "1L hadm_id", "1L seq_num", "icd_code", "'10' icd_version")
    titles = spark.createDataFrame([("A4", "10", "Sepsis")], "icd_code string, icd_version string, long_title string")
    flagged = C.flag_diagnoses(diagnoses, titles, ("A41", "038", "R65", "785"))
    assert {r.icd_code: (r.by_code, r.by_title, r.is_case) for r in flagged.collect()} == {
        "a41.9": (True, False, True), "A4": (False, True, True), "038": (True, False, True),
        None: (False, False, False), "xA41": (False, False, False),
    }
    plan = C.case_admissions(flagged)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 2


STAY_ROWS = [
    (1, 10, 100, "MICU", "SICU", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), 2.0),
    (1, 10, 100, "MICU", "CCU", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), 2.0),
    (1, 10, 100, "MICU", "AAA", dt.datetime(2180, 1, 1, 6), None, 2.0),
    (1, 10, 100, "MICU", "ZZZ", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), float("nan")),
    (1, 10, 100, "MICU", "ZZZ", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), None),
    (2, 20, 200, "MICU", "MICU", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), float("nan")),
    (2, 20, 200, "MICU", "MICU", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), None),
    (2, 20, 200, "MICU", "MICU", dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 3), None),
]


def test_survivor_ignores_order_and_partitioning(spark):
    results = set()
    for seed in range(4):
        rows = STAY_ROWS[:]
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, SCHEMAS["icustays"]).repartition(seed + 1)
        got = tuple(sorted((r.stay_id, r.last_careunit, str(r.los)) for r in CO.deduplicate_stays(df).collect()))
        results.add(got)
    assert results == {((100, "AAA", "2.0"), (200, "MICU", "nan"))}


def test_eligibility_bounds(spark):
    rows = [(1, 10, s, 18 if s != 2 else 17, los, dt.datetime(2180, 1, 4), "HOME")
            for s, los in [(1, 2.0), (2, 2.0), (3, 1.0), (4, float("nan")), (5, None), (6, 1.0001)]]
    joined = spark.createDataFrame(
        rows, "subject_id long, hadm_id long, stay_id long, anchor_age long, los double, dischtime timestamp_ntz, discharge_location string"
    ).withColumn("intime", F.lit(dt.datetime(2180, 1, 1)).cast("timestamp_ntz"))
    cases = spark.createDataFrame([(10,)], "hadm_id long")
    got = sorted(r.stay_id for r in CO.select_cohort(joined, cases).collect())
    assert got == [1, 6]


def test_window_is_closed_and_lab_rows_fan_out(spark):
    windows = spark.createDataFrame(
        [(100, 30, dt.datetime(2180, 1, 1, 6)), (101, 30, dt.datetime(2180, 1, 1, 18))],
        "stay_id long, hadm_id long, window_start timestamp_ntz",
    ).withColumn("window_end", hours_after(F.col("window_start"), 24))
    lab = E.EventSource("lab", "labevents", "hadm_id", "valuenum")
    t = [dt.datetime(2180, 1, 1, 6), dt.datetime(2180, 1, 2, 6), dt.datetime(2180, 1, 2, 6, 0, 1), dt.datetime(2180, 1, 1, 5)]
    cat = spark.createDataFrame(
        [("lab", 30, t[0], 1, "x", 1.0), ("lab", 30, t[1], 1, "x", 2.0), ("lab", 30, t[2], 1, "x", 3.0),
         ("lab", None, t[1], 1, "x", 4.0), ("lab", 30, t[3], 1, "x", 5.0)],
        "source string, key_id long, charttime timestamp_ntz, itemid long, feature_name string, value double",
    )
    got = sorted((r.stay_id, r.value) for r in E.window_events(cat, windows, lab).collect())
    assert got == [(100, 1.0), (100, 2.0), (101, 2.0), (101, 3.0)]


def test_missing_threshold_is_inclusive(spark):
    rows = [(i, i, i, None if i < 7 else 1.0, None if i < 6 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "stay_id long, subject_id long, hadm_id long, seven double, six double")
    rates = CL.missing_rate_row(df).collect()[0].asDict()
    assert CL.dense_columns(df, rates, 0.70) == ["stay_id", "subject_id", "hadm_id", "six"]
    empty = df.where("false")
    assert CL.dense_columns(empty, CL.missing_rate_row(empty).collect()[0].asDict(), 0.70) == df.columns


def _brute_median(values):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    return None if not v else float(np.median(v))


def test_exact_median_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x long")
    assert CL.exact_medians(df, ["x"]).collect()[0].median_value == 2.5
    filled = CL.impute_numeric(df, {"x": 2.5}, {"x"})
    assert dict(filled.dtypes)["x"] == "double" and sorted(r.x for r in filled.collect()) == [1, 2, 2.5, 3, 10]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5).map(float),
                          st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60))
def test_exact_median_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v, v) for v in values] or [(None, None)], "a double, b double")
    got = {r.column_name: r.median_value for r in CL.exact_medians(df, ["a", "b"], accuracy=20).collect()}
    want = _brute_median(values)
    assert (got["a"] is None and want is None) or got["a"] == pytest.approx(want, rel=1e-12)


def test_exact_median_with_heavy_ties_and_many_rows(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.full(4000, 98.6), rng.normal(90, 10, 6001)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    got = CL.exact_medians(df, ["x"], accuracy=1000).collect()[0].median_value
    assert got == float(np.median(vals))


def test_imputation_is_idempotent_and_keeps_observed(spark):
    df = spark.createDataFrame([(1, 1, 1, None, 3.0), (2, 2, 2, "a", None), (3, 3, 3, None, 5.0)],
                               "stay_id long, subject_id long, hadm_id long, race string, x double")
    once = CL.impute_text(CL.impute_numeric(df, {"x": 4.0}, {"x"}), ["race"])
    twice = CL.impute_text(CL.impute_numeric(once, {"x": 4.0}, {"x"}), ["race"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.race, r.x) for r in once.collect()) == [("a", 4.0), ("null", 3.0), ("null", 5.0)]


def test_cells_state_every_column(spark):
    df = spark.createDataFrame([(1, 2, 3, "F", 70, None)], "stay_id long, subject_id long, hadm_id long, gender string, age long, hr double")
    got = sorted(tuple(r) for r in CL.wide_cells(df).collect())
    assert got == [(1, 2, 3, "age", 5, "bigint", None, 70.0), (1, 2, 3, "gender", 4, "string", "F", None),
                   (1, 2, 3, "hr", 6, "double", None, None)]


def test_strict_times_fail_only_on_eligible_rows(spark):
    joined = spark.createDataFrame(
        [(1, 10, 100, "2180-01-01 06:00:00", "junk", 2.0, 30, "2180-01-04 00:00:00", "HOME"),
         (2, 20, 200, "junk", "2180-01-01 00:00:00", 2.0, 30, "2180-01-04 00:00:00", "HOME")],
        "subject_id long, hadm_id long, stay_id long, intime string, admittime string, los double, anchor_age long, dischtime string, discharge_location string",
    )
    ok = CO.select_cohort(joined, spark.createDataFrame([(20,)], "hadm_id long"), strict_times=("intime", "admittime", "dischtime"))
    with pytest.raises(Exception, match="unparsable intime"):
        ok.collect()
    fine = CO.select_cohort(joined.where("stay_id = 200").union(joined.where("stay_id = 100")),
                            spark.createDataFrame([(10,)], "hadm_id long"), strict_times=("intime",))
    assert [r.intime for r in fine.collect()] == [dt.datetime(2180, 1, 1, 6)]


def test_durations_ignore_session_time_zone(spark):
    from cohortforge.functions import days_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14), dt.datetime(2021, 3, 15, 0, 0, 0, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(days_between(F.col("a"), F.col("b")).alias("d"), hours_after(F.col("a"), 24).alias("e")).collect()[0]
        assert row.d * 86400 == pytest.approx(86400.5, abs=1e-9) and row.e == dt.datetime(2021, 3, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _previous_brute_force(rows):
    """The previous row within the key by (t, id), computed in plain Python."""
    out = {}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1]))
        for j, (t, i, v) in enumerate(items):
            out[i] = (items[j - 1][1], items[j - 1][2]) if j else (None, None)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_previous_in_key_matches_brute_force_with_a_hot_key(spark, partitions):
    from cohortforge.operators.sequences import previous_in_key

    rng = random.Random(partitions)
    rows = []
    # Key 1 holds most rows, so it spans several range partitions; times repeat to test the id tie-break.
    for i in range(400):
        k = 1 if i % 5 else rng.choice([2, 3, 4, 5])
        rows.append((k, rng.randint(0, 50), i, None if i % 11 == 0 else float(i)))
    rows.append((9, 0, 1000, 1.0))  # a key with a single row
    df = spark.createDataFrame(rows, "k long, t long, id long, v double")
    got = previous_in_key(df, "k", ("t", "id"), ("id", "v"), partitions=partitions)
    want = _previous_brute_force(rows)
    assert got.count() == len(rows)
    assert {r.id: (r.previous_id, r.previous_v) for r in got.collect()} == want


def test_previous_in_key_on_a_large_cached_self_joined_input(spark):
    """Enough rows that range bounds come from a sample, and an input whose plan appears twice."""
    from cohortforge.operators.sequences import previous_in_key

    rng = random.Random(1)
    rows = [(1 if i % 3 else rng.randint(2, 5000), rng.randint(0, 10**6), i, None) for i in range(100_000)]
    df = spark.createDataFrame(rows, "k long, t long, id long, v double").repartition(8).persist()
    joined = df.join(df.select("id"), "id")
    got = previous_in_key(joined, "k", ("t", "id"), ("id",), partitions=16).select("id", "previous_id")
    want = {i: p for i, (p, _) in _previous_brute_force(rows).items()}
    assert {r.id: r.previous_id for r in got.collect()} == want
    df.unpersist()


def test_stay_gaps_and_readmitted_patients(spark):
    t0 = dt.datetime(2180, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 11, 100, t0, t0 + 30 * h),
        (1, 12, 100, t0 + 40 * h, t0 + 60 * h),
        (1, 13, 101, t0 + 50 * h, None),  # overlaps the stay before
        (1, 14, 102, t0 + 100 * h, t0 + 120 * h),  # previous discharge unknown
        (2, 21, 200, t0, t0 + 10 * h),
    ]
    cohort = spark.createDataFrame(
        rows, "subject_id long, stay_id long, hadm_id long, intime timestamp_ntz, outtime timestamp_ntz"
    )
    gaps = {r.stay_id: (r.previous_stay_id, r.hours_since_previous, r.same_admission_as_previous)
            for r in CO.stay_gaps(cohort, partitions=2).collect()}
    assert gaps == {11: (None, None, None), 12: (11, 10.0, True), 13: (12, -10.0, False),
                    14: (13, None, False), 21: (None, None, None)}
    (p,) = CO.readmitted_patients(CO.stay_gaps(cohort)).collect()
    assert (p.subject_id, p.n_stays, p.n_admissions, p.min_gap_hours, p.max_gap_hours, p.n_overlapping,
            p.n_same_admission) == (1, 4, 3, -10.0, 10.0, 1, 1)


def test_outcome_counts_hot_key_path_matches_list_path(spark):
    from cohortforge.operators import quality as Q

    t0 = dt.datetime(2180, 1, 1)
    h = dt.timedelta(hours=1)
    lab = next(s for s in E.STUDY_SOURCES if s.name == "lab")
    # Admission 1 has three cohort windows, admission 2 one, admission 3 none.
    windows = spark.createDataFrame(
        [(11, 1, t0, t0 + 24 * h), (12, 1, t0 + 30 * h, t0 + 54 * h), (13, 1, t0 + 40 * h, t0 + 64 * h),
         (21, 2, t0, t0 + 24 * h)],
        "stay_id long, hadm_id long, window_start timestamp_ntz, window_end timestamp_ntz",
    )
    ev = [
        (None, 5, t0, 1.0),             # no_key
        (1, 5, None, 1.0),              # bad_time
        (1, 5, t0, float("nan")),       # bad_value
        (1, 9, t0, 1.0),                # uncatalogued
        (3, 5, t0, 1.0),                # no_cohort_stay
        (1, 5, t0 + 26 * h, 1.0),       # outside_window, between two windows
        (1, 5, t0 + 45 * h, 1.0),       # used, covered by two windows
        (1, 5, t0 + 45 * h, 1.0),       # a copy, counted again
        (2, 5, t0 + 25 * h, 1.0),       # outside_window
        (2, 5, t0 + 24 * h, 1.0),       # used, at the closed window end
    ]
    events = spark.createDataFrame(ev, "hadm_id long, itemid long, charttime timestamp_ntz, valuenum double")
    items = spark.createDataFrame([(5,)], "itemid long")
    want = {"no_key": 1, "bad_time": 1, "bad_value": 1, "uncatalogued": 1, "no_cohort_stay": 1,
            "outside_window": 2, "used": 3}
    for limit in (1_000, 2, 1):
        got = {r.outcome: r.n_rows for r in Q.outcome_counts(events, lab, items, windows, limit).collect()}
        assert got == want, limit


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_previous_in_key_property(spark, keys_and_times, partitions):
    from cohortforge.operators.sequences import previous_in_key

    rows = [(k, t, i, float(i)) for i, (k, t) in enumerate(keys_and_times)]
    df = spark.createDataFrame(rows, "k long, t long, id long, v double")
    got = previous_in_key(df, "k", ("t", "id"), ("id", "v"), partitions=partitions)
    assert {r.id: (r.previous_id, r.previous_v) for r in got.collect()} == _previous_brute_force(rows)
