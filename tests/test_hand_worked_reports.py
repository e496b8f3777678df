"""Reports on a small study whose results were worked out by hand.

The events probe both ends of each window, ties in time, missing units and ranges, and lab results that two stays of one
admission share. All rows are made up for the tests.
"""

import pytest

from cohortforge.plans import reports as R
from tests.helpers import rows_of
from tests.study_fixture import load_study, write_study

CHANGES = {
    "d_items": [
        "itemid,label,param_type,lownormalvalue,highnormalvalue",
        "1,Heart Rate,Numeric,65,75", "2,HR,Numeric,,", "5,Temperature Site,Text,,", "7,Foley,Numeric,,", "30,Made Up Reading,Numeric,,",
    ],
    "chartevents": [
        "stay_id,hadm_id,charttime,storetime,itemid,valuenum,valueuom",
        "100,10,2180-01-01 06:00:00,2180-01-01 07:00:00,1,80,bpm",  # window start
        "100,10,2180-01-02 06:00:00,2180-01-02 07:00:00,2,100,",  # window end
        "100,10,2180-01-02 06:00:00,,1,60,bpm",
        "100,10,2180-01-02 06:00:01,2180-01-04 06:00:01,1,999,bpm",  # a second too late
        "300,30,2180-01-01 12:00:00,2180-01-01 12:00:00,1,70,bpm",
        ",30,2180-01-01 12:00:00,,1,1,bpm",
        "999,30,2180-01-01 12:00:00,,1,1,bpm",
        "300,30,,,1,1,bpm",
        "300,30,2180-01-01 12:00:00,,77,1,",
        "300,30,2180-01-01 12:00:00,,1,,bpm",
        "400,40,2180-01-01 12:00:00,,5,,",
        "200,20,2180-01-01 12:00:00,,30,5,",
    ],
    "outputevents": ["stay_id,hadm_id,charttime,storetime,itemid,value,valueuom", "100,10,2180-01-01 08:00:00,,7,100,ml"],
    "labevents": [
        "labevent_id,hadm_id,charttime,storetime,itemid,valuenum,valueuom,ref_range_lower,ref_range_upper",
        "1,30,2180-01-01 17:59:59,,101,2,mmol/L,0.5,2",  # stay 301 starts a second later
        "2,30,2180-01-01 18:00:00,,101,4,mg/dL,0.5,2",
        "3,30,2180-01-02 06:00:00,,101,6,mmol/L,,",  # window end of stay 300
        "4,30,2180-01-02 06:00:01,,101,9,mmol/L,10,20",
        "5,,2180-01-01 08:00:00,,101,77,mmol/L,0.5,2",
    ],
}

HEART, URINE, LACTATE = ("chart", "heart_rate"), ("output", "urine_output"), ("lab", "lactate")
FEATURE = "source feature_name "

# Report -> (columns compared, all expected rows).
EXPECTED = {
    "window_feature_extremes": (
        "stay_id " + FEATURE + "min_value max_value last_value",
        [(100, *HEART, 60, 100, 100), (300, *HEART, 70, 70, 70), (100, *URINE, 100, 100, 100), (300, *LACTATE, 2, 6, 6), (301, *LACTATE, 4, 9, 9)],
    ),
    "hourly_feature_means": (
        "stay_id " + FEATURE + "hour mean_value n_values",
        [
            (100, *HEART, 0, 80, 1), (100, *HEART, 23, 80, 2), (300, *HEART, 6, 70, 1), (100, *URINE, 2, 100, 1),
            (300, *LACTATE, 11, 2, 1), (300, *LACTATE, 12, 4, 1), (300, *LACTATE, 23, 6, 1), (301, *LACTATE, 0, 4, 1), (301, *LACTATE, 12, 7.5, 2),
        ],
    ),
    "multi_window_means": (
        "stay_id " + FEATURE + "window_hours mean_value n_values",
        [
            (100, *HEART, 6, 80, 1), (100, *HEART, 12, 80, 1), (100, *HEART, 24, 80, 3), (100, *HEART, 48, 309.75, 4),
            *((300, *HEART, h, 70, 1) for h in (6, 12, 24, 48)),
            *((100, *URINE, h, 100, 1) for h in (6, 12, 24, 48)),
            (300, *LACTATE, 12, 3, 2), (300, *LACTATE, 24, 4, 3), (300, *LACTATE, 48, 5.25, 4),
            (301, *LACTATE, 6, 4, 1), (301, *LACTATE, 12, 5, 2), (301, *LACTATE, 24, 6.333333, 3), (301, *LACTATE, 48, 6.333333, 3),
        ],
    ),
    "shared_lab_events": ("labevent_id hadm_id itemid n_stays", [(2, 30, 101, 2), (3, 30, 101, 2)]),
    "feature_coverage": (
        FEATURE + "n_stays share_stays n_values kept",
        [(*HEART, 2, 0.5, 4, True), (*URINE, 1, 0.25, 1, True), (*LACTATE, 2, 0.5, 6, True)],
    ),
    "uncatalogued_items": ("source itemid label n_events", [("chart", 30, "Made Up Reading", 1)]),
    "cohort_exclusions": (
        "step criterion n_stays n_removed",
        [
            (1, "all_stays", 9, 0), (2, "admission_match", 9, 0), (3, "case_admission", 8, 1), (4, "adult", 6, 2),
            (5, "longer_than_one_day", 5, 1), (6, "discharge_time", 5, 0), (7, "discharge_location", 4, 1),
        ],
    ),
    "feature_units": (
        FEATURE + "unit n_events n_items",
        [(*HEART, "bpm", 6, 1), (*HEART, None, 1, 1), (*URINE, "ml", 1, 1), (*LACTATE, "mmol/L", 4, 1), (*LACTATE, "mg/dL", 1, 1)],
    ),
    "late_arrival_profile": (
        "source n_rows n_timed n_over_one_day p50_delay_hours max_delay_hours",
        [("chart", 12, 4, 1, 1, 48), ("output", 1, 0, 0, None, None), ("lab", 5, 0, 0, None, None)],
    ),
    "stay_feature_counts": (
        "stay_id n_features n_values share_features",
        [(100, 2, 4, 0.666667), (300, 2, 4, 0.666667), (301, 1, 3, 0.333333), (400, 0, 0, 0)],
    ),
    "cohort_by_year_group": ("anchor_year_group n_stays n_patients n_deaths death_rate", [("2017 - 2019", 4, 3, 2, 0.5)]),
    "feature_value_ranges_by_unit": (
        FEATURE + "n_units unit n_stays n_values mean_of_stay_means min_stay_mean max_stay_mean",
        [
            (*HEART, 2, "bpm", 2, 3, 70, 70, 70), (*HEART, 2, None, 1, 1, 100, 100, 100),
            (*LACTATE, 2, "mmol/L", 2, 4, 5.75, 4, 7.5), (*LACTATE, 2, "mg/dL", 2, 2, 4, 4, 4),
        ],
    ),
    "cohort_first_stays": ("stay_id", [(100,), (300,), (400,)]),
    "out_of_range_values": (
        FEATURE + "n_values n_with_range n_below n_above share_outside",
        [(*HEART, 4, 3, 1, 1, 0.666667), (*URINE, 1, 0, 0, 0, None), (*LACTATE, 6, 4, 1, 2, 0.75)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    for name, table in load_study(spark, write_study(str(root), CHANGES)).items():
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_equals_hand_worked_rows(spark, folder, name):
    columns, expected = EXPECTED[name]
    found = rows_of(getattr(R, name)(spark, folder), columns.split())
    assert len(found) == len(expected) and set(found) == set(expected)


def test_quarantine_table_and_usable_rows_make_up_the_input(spark, folder, tmp_path):
    table = str(tmp_path / "quarantine")
    R.event_quarantine(spark, folder, table)
    found = rows_of(spark.read.parquet(table), ["source", "reason", "stay_id", "itemid"])
    expected = {
        ("chart", "no_stay", None, 1), ("chart", "unknown_stay", 999, 1), ("chart", "bad_time", 300, 1),
        ("chart", "unknown_item", 300, 77), ("chart", "bad_value", 300, 1),
    }
    assert len(found) == 5 and set(found) == expected
    usable = R.usable_events(spark, folder, "chart")
    assert rows_of(usable, ["stay_id", "itemid", "valuenum"]) == [
        (100, 1, 60), (100, 1, 80), (100, 1, 999), (100, 2, 100), (200, 30, 5), (300, 1, 70), (400, 5, None),
    ]
