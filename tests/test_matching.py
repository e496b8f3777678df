"""Propensity scores and matched pairs against their definitions. All stays are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.matching import match_pairs, matching_balance, propensity_scores
from cohortforge.operators.sequences import number_in_key
from tests.helpers import rows_of

SCORES = "stay_id long, subject_id long, member boolean, score double"


def check_pairs(stays, found, caliper=0.02):
    """Every stay comes once, partners keep the rules, and nobody left could still be paired."""
    of = {s[0]: s for s in stays}
    partner = {r.stay_id: r.matched_stay_id for r in found}
    assert len(found) == len(stays) == len(partner)

    def fit(a, b):
        return a[2] != b[2] and a[1] != b[1] and abs(round(a[3] * 1e9) - round(b[3] * 1e9)) <= round(caliper * 1e9)

    for a, b in partner.items():
        assert b is None or (partner[b] == a and fit(of[a], of[b]))
    free = [of[s] for s, b in partner.items() if b is None]
    assert not any(fit(a, b) for a in free for b in free)
    return partner


@pytest.mark.parametrize("patients", [400, 8])
def test_pairs_keep_the_rules_and_none_is_left(spark, patients):
    """With few patients, most neighbours belong to the same one. Whole hundredths give ties and differences of exactly the caliper."""
    rng = random.Random(patients)
    stays = [(i, rng.randrange(patients), rng.random() < 0.4, round(rng.betavariate(2, 3), rng.choice([2, 6]))) for i in range(400)]
    found = match_pairs(spark.createDataFrame(stays, SCORES).repartition(5))
    first = check_pairs(stays, found.collect())
    again = match_pairs(spark.createDataFrame(stays[::-1], SCORES).repartition(3))
    assert first == {r.stay_id: r.matched_stay_id for r in again.collect()}


def test_stays_of_one_patient_never_pair(spark):
    stays = [(1, 7, True, 0.5), (2, 7, False, 0.5), (3, 7, False, 0.51), (4, 8, True, 0.9)]
    assert set(check_pairs(stays, match_pairs(spark.createDataFrame(stays, SCORES)).collect()).values()) == {None}
    assert match_pairs(spark.createDataFrame([], SCORES)).count() == 0


def test_scores_add_up_in_every_category_and_matching_balances(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        age, unit = rng.randint(18, 90), rng.choice(["A", "B", "null", None])
        rows.append((i, i, rng.random() < 0.1 + age / 150 * (0.5 if unit == "A" else 1), age, unit))
    df = spark.createDataFrame(rows, "stay_id long, subject_id long, is_case boolean, age long, unit string")
    scores = propensity_scores(df, "is_case", ["age"], ["unit"])
    sums = df.join(scores, "stay_id").groupBy("unit").agg(F.sum("score"), F.count_if("is_case")).collect()
    assert len(sums) == 4 and all(abs(found - n) < 0.01 for _, found, n in sums)
    total, ages = df.join(scores, "stay_id").agg(F.sum(F.col("score") * F.col("age")), F.sum(F.when(F.col("is_case"), F.col("age")))).first()
    assert abs(total - ages) < 0.5
    balance = {(r.variable, r.level): r for r in matching_balance(df, match_pairs(scores), "is_case", ["age"], ["unit"]).collect()}
    age = balance["age", None]
    assert abs(age.difference_after) < 0.1 < age.difference_before


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_places_go_on_over_partitions(spark, partitions):
    rng = random.Random(9)
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 5), rng.randint(0, 50), i) for i in range(300)]
    found = rows_of(number_in_key(spark.createDataFrame(rows, "k long, t long, i long"), ("k",), ("t", "i"), partitions))
    want = []
    for k in {r[0] for r in rows}:
        want += [(*r, n) for n, r in enumerate(sorted(r for r in rows if r[0] == k), 1)]
    assert sorted(found) == sorted(want)
