"""Approximate statistics stay within their stated bounds; the mortality model is reproducible and patient-split."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.operators.model import LABEL, roc_auc
from cohortforge.plans import reports as R


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, got, q):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    if n == 0:
        return got is None
    ranks = np.nonzero(v == got)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_medians_within_rank_bound(spark, folder):
    run = R.study_run(spark, folder)
    dense = run.dense.toPandas()
    for r in R.approx_column_medians(spark, folder).collect():
        vals = dense[r.column_name].astype(float).dropna().to_numpy()
        assert _rank_ok(vals, r.median_value, 0.5) or r.median_value == pytest.approx(float(np.median(vals)))


def test_approx_quantiles_within_rank_bound(spark, folder):
    means = R.feature_long_means(spark, folder).toPandas()
    for r in R.approx_feature_quantiles(spark, folder).collect():
        vals = means[(means.source == r.source) & (means.feature_name == r.feature_name)].mean_value.to_numpy()
        assert r.n_stays == len(vals)
        for q, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(vals, r[name], q)


def test_approx_counts_within_five_percent(spark, folder):
    c = R.eligible_cohort(spark, folder)
    exact = c.agg(F.count_distinct("subject_id"), F.count_distinct("stay_id"), F.count_distinct("hadm_id")).collect()[0]
    got = R.approx_cohort_counts(spark, folder).collect()[0]
    for e, a in zip(exact, got):
        assert abs(a - e) <= 0.05 * e


def test_approx_imputation_changes_only_fill_values(spark, folder):
    exact = {(r.stay_id, r.column_name): r for r in R.median_imputed(spark, folder).collect()}
    approx = {(r.stay_id, r.column_name): r for r in R.approx_median_imputed(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.position, a.column_type, a.text_value) == (e.position, e.column_type, e.text_value)


def test_mortality_model_is_reproducible_and_split_by_patient(spark, folder):
    run = R.study_run(spark, folder)
    a = R.mortality_risk_model(spark, folder)
    rows = a.collect()
    assert len(rows) == run.cohort_size and all(0.0 <= r.risk <= 1.0 for r in rows)
    b = {r.stay_id: (r.in_test, round(r.risk, 9)) for r in R.mortality_risk_model(spark, folder).collect()}
    assert {r.stay_id: (r.in_test, round(r.risk, 9)) for r in rows} == b
    sides = a.join(run.cohort.select("stay_id", "subject_id"), "stay_id").groupBy("subject_id").agg(
        F.count_distinct("in_test").alias("k"))
    assert sides.where("k > 1").count() == 0


def test_mortality_model_quality_on_larger_cohort(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    run = R.study_run(spark, folder)
    if run.cohort_size < 1000:
        pytest.skip("the quality bound applies to cohorts of at least 1,000 stays")
    scored = R.mortality_risk_model(spark, folder)
    assert roc_auc(scored, run.cohort.select("stay_id", LABEL)) >= 0.70


def test_mortality_model_learns_a_planted_signal_on_held_out_patients(spark):
    """Made-up stays where death follows one feature: the held-out ranking must find it.

    discharge_location gives the outcome away and must not be used, so a leak would show as a
    near-perfect score.
    """
    import random

    from cohortforge.operators.model import mortality_risk

    rng = random.Random(7)
    rows = []
    for i in range(2000):
        lactate = rng.uniform(0.5, 8.0)
        died = 1 if rng.random() < 1 / (1 + np.exp(-(lactate - 4.0) * 1.5)) else 0
        rows.append((i, 100_000 + i, 200_000 + i, lactate, rng.gauss(0, 1), rng.choice(["MICU", "SICU", "null"]),
                     "HOME" if not died else "DIED", died))
    data = spark.createDataFrame(
        rows,
        "stay_id long, subject_id long, hadm_id long, lactate double, noise double, first_careunit string, "
        "discharge_location string, hospital_expire_flag long",
    )
    scored = mortality_risk(data, seed=3)
    auc = roc_auc(scored, data.select("stay_id", LABEL))
    assert 0.85 <= auc < 0.99
    assert scored.where("in_test").count() > 200
