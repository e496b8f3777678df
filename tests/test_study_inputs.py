"""How a study reads its source files: folders, strict cohort times, time formats and further event sources.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortforge.functions import lenient_timestamp
from cohortforge.operators import catalog as K
from cohortforge.operators import events as E
from cohortforge.plans.study import SEPSIS_STUDY, StudyRun
from cohortforge.sources.tables import load_csv_tables
from tests.helpers import rows_of
from tests.study_fixture import FILES, write_study

ICU_TABLES = ("icustays", "d_items", "chartevents", "outputevents")


def with_text(table, row, old, new):
    lines = list(FILES[table])
    assert old in lines[row]
    lines[row] = lines[row].replace(old, new)
    return {table: lines}


def test_published_folders_and_literal_names(spark, tmp_path):
    """Tables lie in hosp and icu, below a folder whose name has wildcard characters."""
    root = tmp_path / "run[1]"
    for part in ("all", "hosp", "icu"):
        os.makedirs(root / part)
    write_study(str(root / "all"))
    for name in FILES:
        os.replace(root / "all" / f"{name}.csv", root / ("icu" if name in ICU_TABLES else "hosp") / f"{name}.csv")
    assert rows_of(StudyRun(load_csv_tables(spark, str(root))).cohort, ["stay_id"]) == [(100,), (300,), (301,), (400,)]


def test_unreadable_time_of_an_eligible_stay_fails(spark, tmp_path):
    write_study(str(tmp_path), with_text("admissions", 1, "2180-01-04 12:00:00", "junk"))
    with pytest.raises(Exception, match="unparsable dischtime: junk"):
        StudyRun(load_csv_tables(spark, str(tmp_path))).cohort.collect()


def test_unreadable_time_of_an_excluded_stay_is_ignored(spark, tmp_path):
    write_study(str(tmp_path), with_text("admissions", 2, "2180-01-04 12:00:00", "junk"))
    assert StudyRun(load_csv_tables(spark, str(tmp_path))).cohort.count() == 4


def test_times_are_iso_or_in_the_given_format(spark):
    texts = ["2180-01-05 06:07:00", "2180-01-05T06:07:00", "2180-01-05", "2180-1-5 6:7", "2180-01-05 06:07:00+05:00", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    at = dt.datetime(2180, 1, 5, 6, 7)
    assert [r[0] for r in df.select(lenient_timestamp(F.col("t"))).collect()] == [at, at, dt.datetime(2180, 1, 5), None, None, None, None]
    assert [r[0] for r in df.select(lenient_timestamp(F.col("t"), "yyyy-M-d H:m")).collect()][3] == at


def test_a_fourth_source_is_only_data(spark, tmp_path):
    tables = dict(load_csv_tables(spark, write_study(str(tmp_path))))
    tables["d_pumps"] = spark.createDataFrame([(900, "Pump Rate")], "itemid long, title string")
    tables["pumps"] = spark.createDataFrame(
        [(100, dt.datetime(2180, 1, 1, 7), 900, 3.0), (100, dt.datetime(2180, 1, 1, 8), 900, 5.0)],
        "stay_id long, set_at timestamp_ntz, itemid long, rate double",
    )
    pump = E.EventSource("pump", "pumps", "stay_id", "rate", "set_at", "d_pumps", "title")
    study = SEPSIS_STUDY.with_(
        sources=(*SEPSIS_STUDY.sources, pump),
        source_order=(*SEPSIS_STUDY.source_order, "pump"),
        rules=(*SEPSIS_STUDY.rules, K.FeatureRule("pump", "pump_rate", (K.label_equals("pump rate"),))),
    )
    assert rows_of(StudyRun(tables, study).matrix, ["stay_id", "pump_rate"]) == [(100, 4.0), (300, None), (301, None), (400, None)]


def test_shuffle_joins_give_the_same_means_as_broadcasts(spark, tmp_path):
    tables = load_csv_tables(spark, write_study(str(tmp_path)))
    cols = ["stay_id", "source", "feature_name", "mean_value", "n_values"]
    usual = rows_of(StudyRun(tables).long_means, cols)
    assert usual and rows_of(StudyRun(tables, SEPSIS_STUDY.with_(broadcast_rows=0)).long_means, cols) == usual


def test_windows_of_part_hours_stay_apart(spark):
    start = dt.datetime(2180, 1, 1)
    rows = [(1, "chart", "hr", start + dt.timedelta(hours=h), v, start) for h, v in ((6, 10.0), (6.25, 20.0), (7, 90.0))]
    df = spark.createDataFrame(rows, "stay_id long, source string, feature_name string, charttime timestamp_ntz, value double, window_start timestamp_ntz")
    assert rows_of(E.multi_window_means(df, (6, 6.5)), ["window_hours", "mean_value", "n_values"]) == [(6.0, 10.0, 1), (6.5, 15.0, 2)]
    assert rows_of(E.hourly_means(df, 24), ["hour", "mean_value"]) == [(6, 15.0), (7, 90.0)]


def test_every_ambiguous_item_is_named(spark):
    items = [("chart", k, f, f"Label {k}") for k in range(51) for f in ("a", "b")]
    catalog = spark.createDataFrame(items, "source string, itemid long, feature_name string, label string")
    with pytest.raises(K.AmbiguousItemsError) as error:
        K.check_unambiguous(catalog)
    assert all(f"'Label {k}'" in str(error.value) for k in range(51))


@pytest.mark.parametrize(
    ("source", "label", "features"),
    [
        ("chart", "Arterial Blood Pressure systolic", {"systolic_bp"}),
        ("chart", "ABP", {"systolic_bp", "diastolic_bp"}),
        ("chart", "ABPs", {"systolic_bp"}),
        ("chart", "Heart Rate Alarm - High", set()),
        ("chart", "APACHE III", {"apache_ii_score"}),
        ("chart", "SAPS II", {"saps_score", "apache_iv_score"}),
        ("lab", "Bilirubin, Total", {"bilirubin_total"}),
        ("lab", "Platelet Count", set()),
        ("lab", "PaCO2", {"paco2", "bicarbonate"}),
        ("output", "Foley", {"urine_output"}),
    ],
)
def test_labels_map_to_their_features(spark, source, label, features):
    dictionary = spark.createDataFrame([(1, label)], "itemid long, label string")
    assert {r.feature_name for r in K.match_items(dictionary, K.SEPSIS_RULES, source).collect()} == features
