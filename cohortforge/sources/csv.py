"""Header CSV sources (plain or gzip), read by column name with declared types.

Everything is read as text first and then cast, because Spark applies an explicit CSV schema by
position. The missing-value tokens of ``NULL_TOKENS`` and empty fields become null. Numbers are
accepted only as plain decimal text, integers also as '12.0', times only in ISO form; anything
else becomes null instead of failing the job.

A gzip file cannot be split, so it is read by one task; the cast runs after the read and is
spread over the cluster by the next shuffle. Prefer Parquet or many-part CSV for large tables.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions import lenient_double, lenient_long, lenient_timestamp, null_tokens_to_null
from cohortforge.functions.expressions import NULL_TOKENS

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def literal_path(path: str) -> str:
    """The path with its wildcard characters escaped, so that Spark takes them as they are."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_raw_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All columns as text, named by the header; the file's own column order is irrelevant."""
    paths = [literal_path(p) for p in ([path] if isinstance(path, str) else path)]
    # Spark would take a multi-line file's path for a pattern again when it looks for the header.
    header = spark.read.options(**READ_OPTIONS | {"multiLine": "false"}).csv(paths).schema
    return spark.read.options(**READ_OPTIONS).schema(header).csv(paths) if len(header) else spark.createDataFrame([], header)


def lenient_cast(text, dtype: T.DataType, time_format: str | None = None):
    text = null_tokens_to_null(text, NULL_TOKENS)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return lenient_long(text).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return lenient_double(text).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return lenient_timestamp(text, time_format)
    return text.cast(dtype)


def apply_schema(raw: DataFrame, schema: T.StructType, time_format: str | None = None) -> DataFrame:
    """Declared columns matched by name and cast leniently; extra columns are ignored. Times are ISO unless a format is given."""
    present = set(raw.columns)
    return raw.select(*[lenient_cast(F.col(f"`{f.name}`"), f.dataType, time_format).alias(f.name) for f in schema.fields if f.name in present])


def read_csv_table(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   time_format: str | None = None) -> DataFrame:
    return apply_schema(read_raw_csv(spark, path), schema, time_format)


def _missing(spark: SparkSession, path: str) -> bool:
    try:
        read_raw_csv(spark, path)
        return False
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return True
        raise


def first_existing(spark: SparkSession, candidates: list[str]) -> str:
    """The first candidate location that exists (names are literal, not wildcards)."""
    for c in candidates:
        if not _missing(spark, c):
            return c
    raise FileNotFoundError("none of the candidate files exist: " + ", ".join(candidates))


def source_candidates(folder: str, name: str) -> list[str]:
    """Candidate files of a source: gzip first, then plain text."""
    folder = folder.rstrip("/")
    return [f"{folder}/{name}.csv.gz", f"{folder}/{name}.csv"]


def published_candidates(folder: str, name: str) -> list[str]:
    """Candidate files in the published ``hosp`` and ``icu`` folders, then in ``folder`` itself."""
    folder = folder.rstrip("/")
    return [c for f in (f"{folder}/hosp", f"{folder}/icu", folder) for c in source_candidates(f, name)]


def read_source(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                candidates: Callable[[str, str], list[str]] = source_candidates) -> tuple[DataFrame, str]:
    """A source from the first of its candidate files that exists, and the path read."""
    path = first_existing(spark, candidates(folder, name))
    return read_csv_table(spark, path, schema), path


CHECK_SCHEMA = "table string, ok boolean, n_rows bigint, n_columns bigint, error string"


def check_sources(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read every file to its end and report (table, ok, n_rows, n_columns, error) per file.

    A preview of the first rows proves nothing about a truncated file, so each file is counted in
    full; one failing file does not stop the others. The loop runs one distributed count per file.
    """
    rows = []
    for p in paths:
        base = os.path.basename(p.rstrip("/"))
        table = base.split(".")[0]
        try:
            raw = read_raw_csv(spark, p)
            n_cols = len(raw.columns)
            n = raw.count()
            rows.append((table, True, n, n_cols, None))
        except Exception as e:
            rows.append((table, False, None, None, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


FALLBACK_SCHEMA = "source string, chosen_file string, n_rows bigint, error string"


def fallback_report(spark: SparkSession, folder: str, names: list[str], schemas: dict[str, T.StructType]) -> DataFrame:
    """Per source: the candidate file read (gzip before plain text), its row count, or the error.

    One missing source does not stop the others.
    """
    rows = []
    for name in names:
        try:
            df, path = read_source(spark, folder, name, schemas[name])
            rows.append((name, os.path.basename(path), df.count(), None))
        except FileNotFoundError as e:
            rows.append((name, None, None, str(e)))
    return spark.createDataFrame(rows, FALLBACK_SCHEMA)
