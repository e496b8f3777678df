"""Versioned dataset output: ``<root>/<stage>/<version>/``, written as header CSV plus a JSON summary.

Writes replace earlier output of the same version (overwrite, never append), so a rerun after a
stopped run leaves exactly one clean copy. Text survives the round trip unchanged: quotes are
doubled, leading and trailing spaces are kept, and the text ``null`` stays text because only an
empty unquoted field reads back as a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# A quoted empty field is read as this marker and turned back into empty text, so that empty
# text and a missing value stay distinct through the round trip.
EMPTY_MARK = "\u0001"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": EMPTY_MARK, "mode": "FAILFAST"}
STAGES = ("preprocessing", "filtered")


def version_dir(root: str, stage: str, version: str) -> str:
    return f"{root.rstrip('/')}/{stage}/{version}"


def write_dataset(dataset: DataFrame, path: str) -> None:
    dataset.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """The one-row summary as a single JSON part file."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def write_study_output(dataset: DataFrame, summary: DataFrame, root: str, preprocessing_version: str,
                       filtered_version: str) -> dict[str, str]:
    """Write the dataset to both stages and the summary beside the filtered copy; returns the paths.

    The dataset should be persisted or checkpointed by the caller: it is computed once and written twice.
    """
    paths = {
        "preprocessing": f"{version_dir(root, 'preprocessing', preprocessing_version)}/dataset",
        "filtered": f"{version_dir(root, 'filtered', filtered_version)}/dataset",
        "summary": f"{version_dir(root, 'filtered', filtered_version)}/summary",
    }
    write_dataset(dataset, paths["preprocessing"])
    write_dataset(dataset, paths["filtered"])
    write_summary(summary, paths["summary"])
    return paths


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written dataset back by column name and cast to ``schema``; text is taken as written."""
    raw = spark.read.options(**READ_OPTIONS).csv(path)

    def col(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            return F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        return c.cast(f.dataType).alias(f.name)

    return raw.select(*[col(f) for f in schema.fields])


def read_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def version_changes(old: DataFrame, new: DataFrame, key: str = "stay_id", tolerance: float = 1e-9) -> DataFrame:
    """Per column of either version: its rows in each, the rows in both, and how many of those differ.

    Rows meet on ``key``. Numbers differ beyond ``tolerance`` times the larger one, whatever their types; text must be identical.
    Two missing values are equal. A column that a version lacks has no rows there.
    """
    is_text = {c: "string" in (dict(old.dtypes).get(c), dict(new.dtypes).get(c)) for c in (*old.columns, *new.columns)}
    shared = [c for c in old.columns if c in new.columns]

    def values(df: DataFrame, side: str) -> DataFrame:
        cells = [F.col(f"`{c}`").cast("string") if is_text[c] else F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)) for c in shared]
        return df.select(F.col(key).alias("_key"), *[v.alias(f"{side}{i}") for i, v in enumerate(cells)])

    def differs(i: int, text: bool):
        a, b = F.col(f"a{i}"), F.col(f"b{i}")
        if text:
            return ~a.eqNullSafe(b)
        return F.coalesce(F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())

    counts = values(old, "a").join(values(new, "b"), "_key").agg(
        F.count("*").alias("both"), *[F.count_if(differs(i, is_text[c])).alias(f"c{i}") for i, c in enumerate(shared)]
    )
    n_old, n_new = old.count(), new.count()
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(n_old if c in old.columns else 0).cast("long").alias("n_old"),
            F.lit(n_new if c in new.columns else 0).cast("long").alias("n_new"),
            (F.col("both") if c in shared else F.lit(0).cast("long")).alias("n_both"),
            (F.col(f"c{shared.index(c)}") if c in shared else F.lit(0).cast("long")).alias("n_changed"),
        )
        for c in is_text
    ]
    return counts.select(F.inline(F.array(*rows)))
