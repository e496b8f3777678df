"""Gaps filled by regression. All values are made up for the tests."""

import math
import random

import numpy as np

from cohortforge.operators.regression import hidden_value_errors, impute_by_regression
from tests.helpers import rows_of

COLUMNS = ["a.b", "c", "d"]
SCHEMA = "stay_id long, `a.b` double, note string, c double, d double"


def made_up_rows(n, seed=3):
    """Three columns that follow one hidden state, a quarter of their values missing as null or NaN, and a few far too high."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        state = rng.gauss(0, 1)
        values = [50 + 10 * state + rng.gauss(0, 3), 7 - state + rng.gauss(0, 0.3), 100 + 20 * state + rng.gauss(0, 8)]
        values = [rng.choice([None, math.nan]) if rng.random() < 0.25 else 999_999.0 if rng.random() < 0.003 else v for v in values]
        rows.append((i, values[0], f"n{i % 3}", values[1], values[2]))
    return rows


def table(rows):
    return np.array([[math.nan if r[k] is None else r[k] for k in (1, 3, 4)] for r in rows], dtype=float)


def test_every_gap_is_the_prediction_of_its_own_regression(spark):
    rows = made_up_rows(400)
    found = sorted(map(tuple, impute_by_regression(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS).collect()))
    before, after = table(rows), table(found)
    gaps = np.isnan(before)
    assert [(r[0], r[2]) for r in found] == [(r[0], r[2]) for r in rows]
    assert (before[~gaps] == after[~gaps]).all() and not np.isnan(after).any()
    scaled = np.empty_like(after)
    for j in range(3):
        low, high = np.percentile(before[~gaps[:, j], j], [1, 99])
        cut = np.clip(before[~gaps[:, j], j], low, high)
        scaled[:, j] = (np.where(gaps[:, j], after[:, j], np.clip(after[:, j], low, high)) - cut.mean()) / cut.std()
    for j in range(3):
        # The same regression by least squares: rows of the unit matrix add the squared weights to the error.
        seen, others = ~gaps[:, j], [k for k in range(3) if k != j]
        x, y = scaled[seen][:, others], scaled[seen, j]
        n = len(y)
        stacked = np.vstack([(x - x.mean(0)) / math.sqrt(n), np.eye(2)])
        w = np.linalg.lstsq(stacked, np.concatenate([(y - y.mean()) / math.sqrt(n), np.zeros(2)]), rcond=None)[0]
        predicted = y.mean() + (scaled[:, others] - x.mean(0)) @ w
        assert np.abs(predicted - scaled[:, j])[gaps[:, j]].max() < 0.002


def test_hidden_values_are_found_better_than_by_medians(spark):
    rows = rows_of(hidden_value_errors(spark.createDataFrame(made_up_rows(1500), SCHEMA), COLUMNS))
    assert [r[0] for r in rows] == COLUMNS
    for _, n_hidden, regression, median in rows:
        assert 80 < n_hidden < 150 and regression < 0.6 * median


def test_many_columns_of_few_rows_come_to_a_stand(spark):
    """Taken as each round finds them, the weights of this table still change after 200 rounds."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 20)) + rng.normal(size=(60, 20))
    x[rng.random(x.shape) < 0.55] = np.nan
    names = [f"v{j}" for j in range(20)]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], ", ".join(["stay_id long", *[f"{c} double" for c in names]]))
    assert not np.isnan(np.array(impute_by_regression(df, names).drop("stay_id").collect())).any()


def test_constant_and_empty_columns(spark):
    rows = [(1, None, "x", 5.0, None), (2, None, "y", None, 1.0), (3, None, "z", 5.0, 3.0)]
    found = rows_of(impute_by_regression(spark.createDataFrame(rows, SCHEMA), COLUMNS))
    assert found == [(1, None, "x", 5.0, 2.0), (2, None, "y", 5.0, 1.0), (3, None, "z", 5.0, 3.0)]
    constant = spark.createDataFrame(rows, SCHEMA).drop("d")
    assert rows_of(impute_by_regression(constant, COLUMNS[:2])) == [(1, None, "x", 5.0), (2, None, "y", 5.0), (3, None, "z", 5.0)]
    assert impute_by_regression(constant.limit(0), COLUMNS[:2]).count() == 0
    assert hidden_value_errors(constant, COLUMNS[:2]).count() == 0
