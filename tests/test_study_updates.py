"""A study kept up to date delivery by delivery, against full runs over the same made-up rows."""

import pytest

from cohortforge.operators.cleaning import wide_cells
from cohortforge.plans import updates
from cohortforge.plans.study import StudyRun
from tests.helpers import rows_of
from tests.study_fixture import load_study, write_study

EVENTS = ("chartevents", "outputevents", "labevents")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return load_study(spark, write_study(str(tmp_path_factory.mktemp("updates"))))


def _delivery(tables, *odd):
    """The event rows of even or odd items, or both; the other tables whole."""
    return {n: t.where(t.itemid.isin([i for i in range(200) if i % 2 in odd])) if n in EVENTS else t for n, t in tables.items()}


def test_deliveries_add_up_to_a_full_run(spark, tables, tmp_path, monkeypatch):
    state, root = str(tmp_path / "state"), str(tmp_path / "studies")
    first = updates.update_study(_delivery(tables, 0), "a", state, root)
    assert rows_of(wide_cells(first.dataset)) == rows_of(wide_cells(StudyRun(_delivery(tables, 0)).dataset))

    # Stopped after the sums are written, but before the delivery counts; then run again.
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", _fail_on_names(spark))
        with pytest.raises(RuntimeError, match="stopped"):
            updates.update_study(_delivery(tables, 1), "b", state, root)
    means = ["stay_id", "source", "feature_name", "mean_value", "n_values"]
    assert rows_of(updates.delivered_means(spark, state), means) == rows_of(first.long_means, means)
    second = updates.update_study(_delivery(tables, 1), "b", state, root)
    full = StudyRun(tables)
    assert rows_of(second.long_means, means) == rows_of(full.long_means, means)
    assert rows_of(wide_cells(second.dataset)) == rows_of(wide_cells(full.dataset))
    assert rows_of(second.summary) == rows_of(full.summary)

    # The same name again adds nothing; the same rows under another name do.
    again = updates.update_study(_delivery(tables, 0, 1), "b", state, root)
    assert rows_of(again.long_means, means) == rows_of(full.long_means, means)
    more = updates.update_study(_delivery(tables, 0, 1), "c", state, root)
    assert [r[4] for r in rows_of(more.long_means, means)] == [2 * r[4] for r in rows_of(full.long_means, means)]


def _fail_on_names(spark):
    create = type(spark).createDataFrame

    def stop(self, data, *args, **kwargs):
        if data == [("b",)]:
            raise RuntimeError("stopped")
        return create(self, data, *args, **kwargs)

    return stop


def test_deliveries_need_plain_names(tables, tmp_path):
    with pytest.raises(ValueError, match="without slashes"):
        updates.update_study(tables, "../other", str(tmp_path), str(tmp_path))
