"""Declared schemas of the ten source tables and a loader that applies them by column name.

Columns are always matched by name, never by position, and cast to the declared type. Extra
columns in a file are ignored; a declared column a file lacks is simply absent from the result,
and operators that can do without it (for example the care units) skip it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", L), ("gender", S), ("anchor_age", L), ("anchor_year", L), ("anchor_year_group", S), ("dod", S)
    ),
    "admissions": _schema(
        ("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
        ("admission_type", S), ("admit_provider_id", S), ("admission_location", S), ("discharge_location", S),
        ("insurance", S), ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS),
        ("edouttime", TS), ("hospital_expire_flag", L),
    ),
    "icustays": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("first_careunit", S), ("last_careunit", S),
        ("intime", TS), ("outtime", TS), ("los", D),
    ),
    "diagnoses_icd": _schema(("subject_id", L), ("hadm_id", L), ("seq_num", L), ("icd_code", S), ("icd_version", S)),
    "d_icd_diagnoses": _schema(("icd_code", S), ("icd_version", S), ("long_title", S)),
    "d_items": _schema(
        ("itemid", L), ("label", S), ("abbreviation", S), ("linksto", S), ("category", S), ("unitname", S),
        ("param_type", S), ("lownormalvalue", D), ("highnormalvalue", D),
    ),
    "d_labitems": _schema(("itemid", L), ("label", S), ("fluid", S), ("category", S)),
    "chartevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L), ("charttime", TS),
        ("storetime", TS), ("itemid", L), ("value", S), ("valuenum", D), ("valueuom", S), ("warning", L),
    ),
    "outputevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("caregiver_id", L), ("charttime", TS),
        ("storetime", TS), ("itemid", L), ("value", D), ("valueuom", S),
    ),
    "labevents": _schema(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", L),
        ("order_provider_id", S), ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D),
        ("valueuom", S), ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S), ("priority", S),
        ("comments", S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to their declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields if f.name in stored
    ])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<data_dir>/<name>.parquet``, conformed to its schema."""
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


class SourceTables(Mapping):
    """Named source tables, each opened on first use and then reused.

    Opening a table reads its file footers and resolves its schema on the driver, so a job pays
    only for the tables it touches; the rows themselves are read when an action runs.
    """

    def __init__(self, spark: SparkSession, names: tuple[str, ...], opener):
        self.spark = spark
        self._names = tuple(names)
        self._open = opener
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] = TABLE_NAMES) -> SourceTables:
    """The source tables of a study as lazy DataFrames; nothing is read until an action runs."""
    return SourceTables(spark, names, lambda n: read_table(spark, data_dir, n))


# Times that decide about a study's stays: kept as text when read from text files, so that the study can
# fail on unreadable ones of eligible stays instead of taking them for missing.
COHORT_TIMES = {"admissions": ("admittime", "dischtime", "deathtime"), "icustays": ("intime", "outtime")}


def load_csv_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES) -> SourceTables:
    """The source tables from header CSV files (``<name>.csv.gz``, else ``<name>.csv``), read by column name.

    Each file is looked for in the ``hosp`` and ``icu`` subfolders, then in ``folder`` itself. Cohort times stay text.
    """
    from cohortforge.sources.csv import published_candidates, read_source

    def open_table(name: str) -> DataFrame:
        text = COHORT_TIMES.get(name, ())
        schema = T.StructType([T.StructField(f.name, S if f.name in text else f.dataType) for f in SCHEMAS[name].fields])
        return read_source(spark, folder, name, schema, published_candidates)[0]

    return SourceTables(spark, names, open_table)
