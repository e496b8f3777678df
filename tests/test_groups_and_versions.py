"""Comparing groups, clustering stays and comparing dataset versions, on rows made up for the tests."""

import numpy as np
import pytest

from cohortforge.operators.cleaning import exact_quantiles
from cohortforge.operators.groups import compare_groups, phenotypes
from cohortforge.sources.versioned import version_changes
from tests.helpers import rows_of


def test_groups_are_compared_by_number_and_by_text_value(spark):
    rows = [(True, 1.0, "a"), (True, 3.0, None), (True, float("nan"), "a"), (False, 5.0, "b"), (False, None, "a")]
    df = spark.createDataFrame(rows, "case boolean, x double, t string")
    assert set(rows_of(compare_groups(df, "case", ("in", "out"), ["x"], ["t"]))) == {
        ("x", None, 2, 2.0, 1.414214, 1, 5.0, None, None),
        ("t", "a", 3, 0.666667, 0.57735, 2, 0.5, 0.707107, 0.258199),
        ("t", "b", 3, 0.0, 0.0, 2, 0.5, 0.707107, -1.0),
        ("t", "null", 3, 0.333333, 0.57735, 2, 0.0, 0.0, 0.816497),
    }


def test_a_group_without_rows_has_no_means(spark):
    df = spark.createDataFrame([(True, 1.0, "a")], "case boolean, x double, t string")
    assert set(rows_of(compare_groups(df, "case", ("in", "out"), ["x"], ["t"]))) == {
        ("x", None, 1, 1.0, None, 0, None, None, None), ("t", "a", 1, 1.0, None, 0, None, None, None),
    }


@pytest.mark.parametrize("share", [0.01, 0.3, 0.99])
def test_quantiles_of_large_tables_are_exact(spark, share):
    values = np.random.default_rng(5).normal(size=3001).round(2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for single_pass_rows in (0, 10_000):
        (row,) = exact_quantiles(df, ["x"], share, n_rows=3001, single_pass_rows=single_pass_rows).collect()
        assert row.quantile_value == pytest.approx(np.quantile(values, share))


def test_clear_clusters_are_found_and_numbered_by_size(spark):
    rng = np.random.default_rng(1)
    centres, sizes = [(0, 0), (9, 0), (0, 9), (9, 9)], [40, 30, 20, 10]
    rows = [(100 * g + i, *map(float, rng.normal(c, 0.3)), 1.0) for g, (c, n) in enumerate(zip(centres, sizes)) for i in range(n)]
    df = spark.createDataFrame(rows, "stay_id long, a double, b double, constant double")
    found = phenotypes(df, ["a", "b", "constant"]).collect()
    assert len(found) == 100 and all(r.phenotype == r.stay_id // 100 + 1 for r in found)
    ab = np.array([r[1:3] for r in rows])
    ab = np.clip(ab, *np.quantile(ab, [0.01, 0.99], axis=0))
    ab = (ab - ab.mean(0)) / ab.std(0)
    group = np.array([r[0] // 100 for r in rows])
    expected = {r[0]: np.linalg.norm(x - ab[group == g].mean(0)) for r, x, g in zip(rows, ab, group)}
    assert all(r.distance == pytest.approx(expected[r.stay_id]) for r in found)


def test_fewer_different_stays_give_fewer_clusters(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 5.0)], "stay_id long, a double")
    assert rows_of(phenotypes(df, ["a"])) == [(1, 2, 0.0), (2, 1, 0.0), (3, 1, 0.0)]
    assert rows_of(phenotypes(df.where("stay_id > 1"), ["a"])) == [(2, 1, 0.0), (3, 1, 0.0)]
    assert rows_of(phenotypes(df.where("stay_id > 3"), ["a"])) == []


def test_version_changes_count_differing_cells(spark):
    old = spark.createDataFrame([(1, 1.0, "a", 7), (2, None, "null", 7), (3, 2.0, None, 7)], "stay_id long, x double, t string, gone long")
    new = spark.createDataFrame([(2, "null", 5, 1), (3, "null", 2, 1), (4, "b", 2, 1)], "stay_id long, t string, x long, added long")
    assert set(rows_of(version_changes(old, new))) == {
        ("stay_id", 3, 3, 2, 0), ("x", 3, 3, 2, 1), ("t", 3, 3, 2, 1), ("gone", 3, 0, 0, 0), ("added", 0, 3, 0, 0),
    }
    assert all(r.n_changed == 0 for r in version_changes(old, old.orderBy(old.stay_id.desc())).collect())
