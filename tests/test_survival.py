"""Survival curves against hand-worked rows and a plain computation. All patients are made up for the tests."""

import random
from datetime import date, datetime, timedelta

import pytest

from cohortforge.operators.survival import follow_up, survival_curves
from tests.helpers import norm, rows_of


def plain_curves(times, groups):
    rows, excess, variance = [], 0.0, 0.0
    alive = dict.fromkeys(groups, 1.0)
    for day in sorted({d for _, d, died in times if died}):
        n = {g: sum(1 for x, d, _ in times if x == g and d >= day) for g in groups}
        deaths = {g: sum(1 for x, d, died in times if x == g and d == day and died) for g in groups}
        total, lost = sum(n.values()), sum(deaths.values())
        excess += deaths[groups[0]] - lost * n[groups[0]] / total
        if total > 1:
            variance += lost * n[groups[0]] / total * n[groups[1]] / total * (total - lost) / (total - 1)
        for g in groups:
            if deaths[g]:
                alive[g] *= 1 - deaths[g] / n[g]
                rows.append((g, day, n[g], deaths[g], alive[g]))
    test = excess**2 / variance if variance else None
    return sorted(tuple(map(norm, (*r, test))) for r in rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_curves_equal_a_plain_computation(spark, seed):
    """Few different days, so that deaths and censored patients often share one."""
    rng = random.Random(seed)
    times = [(rng.choice("ab"), rng.randint(0, 12), rng.random() < 0.5) for _ in range(120)]
    found = survival_curves(spark.createDataFrame(times, "stay_group string, day long, died boolean"), ("a", "b"))
    assert sorted(rows_of(found)) == plain_curves(times, ("a", "b"))


def test_hand_worked_curve(spark):
    times = [("a", 2, True), ("a", 2, False), ("a", 5, True), ("b", 3, True)]
    found = rows_of(survival_curves(spark.createDataFrame(times, "stay_group string, day long, died boolean"), ("a", "b")))
    # Day 2: 3 of 4 at risk in a, 1 death; day 3: 1 of 2, the death in b; day 5: 1 of 1.
    test = round((1 - 3 / 4 + 0 - 1 / 2) ** 2 / (3 / 16 + 1 / 4), 6)
    assert found == [("a", 2, 3, 1, 0.666667, test), ("a", 5, 1, 1, 0.0, test), ("b", 3, 1, 1, 0.0, test)]


def test_one_group_has_no_test_and_nobody_no_curve(spark):
    times = spark.createDataFrame([("a", 1, True), ("a", 4, False)], "stay_group string, day long, died boolean")
    assert rows_of(survival_curves(times, ("a", "b"))) == [("a", 1, 2, 1, 0.5, None)]
    assert survival_curves(times.limit(0), ("a", "b")).count() == 0


def test_follow_up_ends_a_year_after_the_last_discharge(spark):
    start, left = datetime(2150, 1, 10, 23), datetime(2150, 1, 20, 1)
    last = left.date() + timedelta(365)
    dods = {
        1: (None, 375, False), 2: (str(last), 375, True), 3: (str(last + timedelta(1)), 375, False), 4: ("2150-01-10", 0, True),
        5: ("2150-01-09", None, None), 6: ("2150-02-30", 375, False), 7: ("2150-1-12", 375, False), 8: ("in March", 375, False),
    }
    stays = spark.createDataFrame([(i, start, f"p{i}") for i in dods], "subject_id long, intime timestamp_ntz, stay_group string")
    earlier = [(i, datetime(2149, 1, 1)) for i in dods] + [(i, None) for i in dods]
    admissions = spark.createDataFrame([*[(i, left) for i in dods], *earlier], "subject_id long, dischtime timestamp_ntz")
    patients = spark.createDataFrame([(i, d[0]) for i, d in dods.items()] * 2, "subject_id long, dod string")
    expected = [(f"p{i}", day, died) for i, (_, day, died) in dods.items() if day is not None]
    assert (last - date(2150, 1, 10)).days == 375
    assert sorted(map(tuple, follow_up(stays, admissions, patients).collect())) == expected
