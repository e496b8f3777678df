"""CSV reading, source fallback and source checks on files written here; all rows are made up."""

import gzip
import os

import pytest

from cohortforge.sources import csv as CSV
from cohortforge.sources import versioned as V
from cohortforge.sources.tables import SCHEMAS


def _write(path, text, compress=False):
    data = text.encode()
    if compress:
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_lenient_read_by_name(spark, tmp_path):
    text = (
        'note,label,itemid,param_type\n'
        '"extra","He said ""hi"", twice",12.0,Numeric\n'
        'x,"line one\nline two",NA,Text\n'
        'y,plain,1d,\n'
    )
    df = CSV.read_csv_table(spark, _write(str(tmp_path / "d_items.csv"), text), SCHEMAS["d_items"])
    assert df.columns == ["itemid", "label", "param_type"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(12, 'He said "hi", twice', "Numeric"), (None, "line one\nline two", "Text"), (None, "plain", None)]


def test_event_values_and_times(spark, tmp_path):
    text = "stay_id,charttime,itemid,valuenum\n1.0,2180-01-01T06:00:00,5,1e2\n2,junk,5,3\n3,2180-01-01 07:00:00,5,NaN\n"
    df = CSV.read_csv_table(spark, _write(str(tmp_path / "c.csv"), text), SCHEMAS["chartevents"])
    assert [(r.stay_id, r.valuenum, r.charttime is None) for r in df.collect()] == [(1, 100.0, False), (2, 3.0, True), (3, None, False)]


def test_fallback_prefers_gzip_and_names_candidates(spark, tmp_path):
    _write(str(tmp_path / "d_labitems.csv.gz"), "itemid,label\n1,a\n2,b\n", compress=True)
    _write(str(tmp_path / "d_labitems.csv"), "itemid,label\n1,a\n")
    df, path = CSV.read_source(spark, str(tmp_path), "d_labitems", SCHEMAS["d_labitems"])
    assert os.path.basename(path) == "d_labitems.csv.gz" and df.count() == 2
    with pytest.raises(FileNotFoundError) as err:
        CSV.read_source(spark, str(tmp_path), "d_items", SCHEMAS["d_items"])
    assert "d_items.csv.gz" in str(err.value) and "d_items.csv" in str(err.value)


def test_truncated_gzip_fails_the_check(spark, tmp_path):
    body = "a,b\n" + "".join(f"{i},{i * 7919 % 1000}\n" for i in range(200_000))
    full = _write(str(tmp_path / "good.csv.gz"), body, compress=True)
    with open(full, "rb") as f:
        data = f.read()
    cut = _write(str(tmp_path / "cut.csv.gz"), "")
    with open(cut, "wb") as f:
        f.write(data[: len(data) // 2])
    got = {r.table: r for r in CSV.check_sources(spark, [full, cut]).collect()}
    assert got["good"].ok and got["good"].n_rows == 200_000 and got["good"].n_columns == 2
    assert not got["cut"].ok and got["cut"].n_rows is None and got["cut"].error


def test_text_round_trip_keeps_null_text(spark, tmp_path):
    rows = [(1, "null", " padded ", 'q"u,o\nte', 1.0e7), (2, None, "", "é", None)]
    df = spark.createDataFrame(rows, "stay_id long, a string, b string, c string, x double")
    path = str(tmp_path / "ds")
    V.write_dataset(df, path)
    V.write_dataset(df, path)
    back = V.read_dataset(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
