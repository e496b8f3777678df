"""The hand-worked study from CSV files to the cleaned dataset and its summary."""

import pytest

from cohortforge.operators import catalog as K
from cohortforge.plans.study import SEPSIS_STUDY, StudyRun
from cohortforge.sources import versioned as V
from tests.study_fixture import FILES, load_study, write_study

FEATURES = ["glucose", "heart_rate", "urine_output", "lactate"]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = write_study(str(tmp_path_factory.mktemp("study")))
    return StudyRun(load_study(spark, folder))


def test_cohort_members(run):
    assert sorted(r.stay_id for r in run.cohort.collect()) == [100, 300, 301, 400]


def test_features_before_cleaning(run):
    assert run.feature_names == ["glucose", "heart_rate", "sofa_score", "urine_output", "lactate"]
    got = {r.stay_id: r.asDict() for r in run.matrix.collect()}
    assert got[100]["heart_rate"] == 90 and got[100]["urine_output"] == 200 and got[100]["glucose"] == 110
    assert got[300]["heart_rate"] == 70 and got[300]["lactate"] == 2
    assert got[301]["lactate"] == 3 and got[301]["heart_rate"] is None
    assert got[400]["glucose"] is None  # lab glucose is discarded as a whole column


def test_cleaned_dataset(run):
    ds = {r.stay_id: r.asDict() for r in run.dataset.collect()}
    expected = {
        100: (110, 90, 200, 2.5), 300: (130, 70, 51, 2), 301: (120, 70, 125.5, 3), 400: (120, 60, 125.5, 2.5),
    }
    for stay, values in expected.items():
        assert tuple(ds[stay][f] for f in FEATURES) == values
    assert ds[400]["insurance"] == "null"
    assert all(abs(r["hospital_los_days"] - 3.5) < 1e-12 for r in ds.values())
    assert "language" not in run.dataset.columns and "sofa_score" not in run.dataset.columns


def test_summary(run):
    s = run.summary.collect()[0]
    assert (s.sepsis_patients, s.sepsis_stays, s.retained_rows, s.retained_columns) == (3, 4, 4, 23)
    assert s.dropped_columns_missing_threshold == ["language", "sofa_score"]
    assert s.feature_count_before_filter == 5 and s.missing_threshold == pytest.approx(0.7)


def test_written_versions_read_back(spark, run, tmp_path):
    paths = run.write(str(tmp_path))
    for key in ("preprocessing", "filtered"):
        back = V.read_dataset(spark, paths[key], run.dataset.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, run.dataset.collect()))
    run.write(str(tmp_path))  # a second write replaces, never appends
    assert V.read_dataset(spark, paths["filtered"], run.dataset.schema).count() == 4
    summary = V.read_summary(spark, paths["summary"], run.summary.schema).collect()
    assert len(summary) == 1 and summary[0].retained_columns == 23


def test_lab_column_used_without_chart_glucose(spark, tmp_path):
    lines = [l for l in FILES["chartevents"] if not (",4," in l)]
    run = StudyRun(load_study(spark, write_study(str(tmp_path), {"chartevents": lines})))
    got = {r.stay_id: r["glucose"] for r in run.matrix.collect()}
    assert got[400] == 500 and run.choice.where("feature_name = 'glucose'").collect()[0].chosen_source == "lab"


def test_no_events_in_any_window(spark, tmp_path):
    empty = {k: FILES[k][:1] for k in ("chartevents", "outputevents", "labevents")}
    run = StudyRun(load_study(spark, write_study(str(tmp_path), empty)))
    assert run.feature_names == [] and run.matrix.columns == ["stay_id"] and run.matrix.count() == 4


def test_empty_cohort(spark, tmp_path):
    run = StudyRun(load_study(spark, write_study(str(tmp_path), {"diagnoses_icd": FILES["diagnoses_icd"][:1]})))
    assert run.dataset.count() == 0
    assert run.dropped_columns == [] and len(run.wide.columns) == 20


def test_strict_ambiguity_option(spark, tmp_path):
    items = FILES["d_items"] + ["20,SAPS II,Numeric", "21,ABP,Numeric"]
    labs = FILES["d_labitems"] + ["120,PaCO2"]
    run = StudyRun(load_study(spark, write_study(str(tmp_path), {"d_items": items, "d_labitems": labs})))
    amb = {(r.source, r.itemid): r.feature_names for r in K.ambiguous_items(run.catalog).collect()}
    assert amb[("chart", 20)] == ["apache_iv_score", "saps_score"]
    assert amb[("chart", 21)] == ["diastolic_bp", "systolic_bp"]
    assert amb[("lab", 120)] == ["bicarbonate", "paco2"]
    strict = StudyRun(load_study(spark, str(tmp_path)), SEPSIS_STUDY.with_(on_ambiguous="error"))
    with pytest.raises(K.AmbiguousItemsError, match="SAPS II"):
        strict.long_means.count()
