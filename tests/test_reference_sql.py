"""Every report that has reference SQL gives the same rows as DuckDB running that SQL."""

import os

import duckdb
import pytest

from cohortforge.plans import reports as R
from cohortforge.plans.reference_sql import REFERENCE_SQL
from cohortforge.sources.tables import TABLE_NAMES
from tests.helpers import duck_rows, rows_of

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def table_set(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} is not present")
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, table_set, name):
    folder, con = table_set
    got = getattr(R, name)(spark, folder)
    cols = got.columns
    assert rows_of(got) == duck_rows(con.execute(REFERENCE_SQL[name]), cols)
