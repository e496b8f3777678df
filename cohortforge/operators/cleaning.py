"""Sparse-column removal and imputation of a one-row-per-stay table.

Missing means null, or NaN in floating columns. A column whose missing share is at least the
threshold is dropped (the threshold is inclusive); ids are never dropped or filled. Text columns
are filled with the four-letter text ``null``; numeric columns with their exact median.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cohortforge.functions import is_missing, is_present, null_if_nan

ID_COLUMNS: tuple[str, ...] = ("stay_id", "subject_id", "hadm_id")
# Stay columns always treated as categories, whatever their stored type.
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "gender", "anchor_year_group", "admission_type", "admission_location", "discharge_location", "insurance",
    "language", "marital_status", "race", "first_careunit", "last_careunit",
)
TEXT_FILL = "null"


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def quoted(name: str) -> str:
    """The name as Spark reads it in an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def text_columns(df: DataFrame, ids: tuple[str, ...] = ID_COLUMNS, categorical: tuple[str, ...] = CATEGORICAL_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in ids and (c in categorical or isinstance(df.schema[c].dataType, T.StringType))]


def numeric_columns(df: DataFrame, ids: tuple[str, ...] = ID_COLUMNS, categorical: tuple[str, ...] = CATEGORICAL_COLUMNS) -> list[str]:
    texts = set(text_columns(df, ids, categorical))
    return [c for c in df.columns if c not in ids and c not in texts]


def missing_rate_row(df: DataFrame, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """One row holding the missing share of every non-id column (null when the table is empty)."""
    cols = [c for c in df.columns if c not in ids]
    if not cols:
        return df.agg(F.count("*").alias("_n")).select()
    return df.agg(*[F.avg(is_missing(F.col(quoted(c)), _is_double(df, c)).cast("double")).alias(c) for c in cols])


def missing_rates(df: DataFrame, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """(column_name, position, missing_rate) for every non-id column; position is 1-based in ``df``."""
    cols = [(i + 1, c) for i, c in enumerate(df.columns) if c not in ids]
    row = missing_rate_row(df, ids)
    if not cols:
        return row.select(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("long").alias("position"),
                          F.lit(None).cast("double").alias("missing_rate")).where(F.lit(False))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(p).cast("long").alias("position"), F.col(quoted(c)).alias("missing_rate"))
        for p, c in cols
    ])
    return row.select(F.inline(cells))


def dense_columns(df: DataFrame, rates: dict[str, float | None], threshold: float, ids: tuple[str, ...] = ID_COLUMNS) -> list[str]:
    """Columns to keep: ids, and columns whose missing share is below the threshold or undefined."""
    return [c for c in df.columns if c in ids or rates.get(c) is None or rates[c] < threshold]


def dense_report(df: DataFrame, rates: DataFrame, threshold: float, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """(column_name, position, missing_rate, kept) for every column, ids included."""
    spark = df.sparkSession
    id_rows = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(df.columns) if c in ids], "column_name string, position long"
    ).withColumn("missing_rate", F.lit(None).cast("double"))
    kept = F.col("missing_rate").isNull() | (F.col("missing_rate") < F.lit(threshold))
    return (
        rates.withColumn("kept", kept)
        .unionByName(id_rows.withColumn("kept", F.lit(True)))
    )


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(cells)).where(is_present(F.col("value")))


# Up to this many rows, one aggregate of Spark's exact ``median`` is used: its merge buffer holds at
# most this many values per column in the final task, a few tens of megabytes.
SINGLE_PASS_MEDIAN_ROWS = 250_000


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000, n_rows: int | None = None,
                  single_pass_rows: int = SINGLE_PASS_MEDIAN_ROWS) -> DataFrame:
    """(column_name, median_value): exact medians, the mean of the two middle values for an even count."""
    return exact_quantiles(df, columns, 0.5, accuracy, n_rows, single_pass_rows).withColumnRenamed("quantile_value", "median_value")


def exact_quantiles(df: DataFrame, columns: list[str], share: float, accuracy: int = 10_000, n_rows: int | None = None,
                    single_pass_rows: int = SINGLE_PASS_MEDIAN_ROWS) -> DataFrame:
    """(column_name, quantile_value): the value below which ``share`` of a column lies, interpolated between its two neighbours.

    When ``n_rows`` (the table's row count, if known) is at most ``single_pass_rows``, one aggregate
    of Spark's exact percentile answers. Otherwise, and when the count is unknown, the distributed
    selection below runs.

    Distributed selection without funnelling a column through one task:
      1. per column, the count n and approximate quantiles just below and above ``share``
         (rank error at most n/accuracy), which bracket the two ranks;
      2. the number of values below the bracket, checked so the two ranks fall inside it
         (a column whose bracket misses, which only small columns can, uses its whole range);
      3. inside the bracket, counts per distinct value and a running sum locate the two ranks.
    Only about 6n/accuracy distinct values per column reach step 3, and identical values are
    collapsed by a partial aggregate before any shuffle.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    if not columns:
        return names.withColumn("quantile_value", F.lit(None).cast("double"))
    if n_rows is not None and n_rows <= single_pass_rows:
        row = df.agg(*[F.percentile(null_if_nan(F.col(quoted(c)).cast("double")), F.lit(share)).alias(c) for c in columns])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("double").alias("quantile_value"))
                          for c in columns])
        return row.select(F.inline(cells))
    vals = _long_values(df, columns)
    eps = 1.0 / accuracy
    position = (F.col("n") - 1) * F.lit(share)
    stats = vals.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [max(0.0, share - 3 * eps), min(1.0, share + 3 * eps)], accuracy).alias("b"),
    ).select(
        "column_name",
        (F.floor(position) + 1).alias("k1"),
        (F.ceil(position) + 1).alias("k2"),
        (position - F.floor(position)).alias("part"),
        F.col("b")[0].alias("lo"),
        F.col("b")[1].alias("hi"),
    )
    # Merging quantile sketches depends on the order partial results arrive, so two evaluations
    # may bracket differently; the bracket that is checked must be the one that is used. It has
    # one row per column, so it is fixed once on the driver.
    stats = spark.createDataFrame(stats.collect(), stats.schema)
    check = (
        vals.join(F.broadcast(stats), "column_name")
        .groupBy("column_name")
        .agg(
            F.count(F.when(F.col("value") < F.col("lo"), 1)).alias("n_below"),
            F.count(F.when(F.col("value").between(F.col("lo"), F.col("hi")), 1)).alias("n_band"),
        )
    )
    ok = (F.col("n_below") < F.col("k1")) & (F.col("n_below") + F.col("n_band") >= F.col("k2"))
    bounds = stats.join(check, "column_name").select(
        "column_name", "k1", "k2", "part",
        F.when(ok, F.col("lo")).otherwise(F.lit(float("-inf"))).alias("lo"),
        F.when(ok, F.col("hi")).otherwise(F.lit(float("inf"))).alias("hi"),
        F.when(ok, F.col("n_below")).otherwise(F.lit(0)).alias("n_below"),
    )
    band = (
        vals.join(F.broadcast(bounds), "column_name")
        .where(F.col("value").between(F.col("lo"), F.col("hi")))
        .groupBy("column_name", "value", "k1", "k2", "part", "n_below")
        .agg(F.count("*").alias("c"))
    )
    running = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("cum_hi", F.col("n_below") + F.sum("c").over(running)).withColumn(
        "cum_lo", F.col("cum_hi") - F.col("c") + 1
    )

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("cum_lo") <= k) & (k <= F.col("cum_hi")), F.col("value")))

    part = F.first("part")
    found = ranked.groupBy("column_name").agg((at(F.col("k1")) * (1 - part) + at(F.col("k2")) * part).alias("quantile_value"))
    return names.join(found, "column_name", "left")


@dataclass(frozen=True)
class Scale:
    """How a column's values are cut at both ends, then brought to mean 0 and deviation 1."""

    low: float
    high: float
    mean: float
    deviation: float

    def cut(self, value: Column) -> Column:
        value = null_if_nan(value.cast("double"))
        return F.when(value < self.low, self.low).when(value > self.high, self.high).otherwise(value)

    def scaled(self, value: Column) -> Column:
        return (self.cut(value) - self.mean) / self.deviation


def value_scales(df: DataFrame, columns: list[str], n_rows: int | None = None, tail: float = 0.01) -> dict[str, Scale]:
    """The scale of each column that has a value. ``tail`` is the share cut at either end; a column of one value then has deviation 0."""
    ends = [{r.column_name: r.quantile_value for r in exact_quantiles(df, columns, share, n_rows=n_rows).collect()} for share in (tail, 1 - tail)]
    cuts = {c: Scale(ends[0][c], ends[1][c], 0.0, 1.0) for c in columns if ends[0].get(c) is not None}
    if not cuts:
        return {}
    cells = [F.struct(F.avg(s.cut(F.col(quoted(c)))), F.stddev_pop(s.cut(F.col(quoted(c))))) for c, s in cuts.items()]
    moments = df.agg(F.array(*cells).alias("moments")).first().moments
    return {c: replace(s, mean=m, deviation=d) if s.low < s.high else replace(s, mean=s.low, deviation=0.0) for (c, s), (m, d) in zip(cuts.items(), moments)}


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """(column_name, median_value) from mergeable quantile sketches; rank error at most n/accuracy."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, median_value double")
    row = df.agg(*[
        F.percentile_approx(F.when(is_present(F.col(quoted(c)).cast("double")), F.col(quoted(c)).cast("double")), 0.5, accuracy).alias(c)
        for c in columns
    ])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("double").alias("median_value")) for c in columns])
    return row.select(F.inline(cells))


def impute_numeric(df: DataFrame, medians: dict[str, float | None], gapped: set[str]) -> DataFrame:
    """Fill null and NaN of each gapped numeric column with its median; such columns become double."""
    out = []
    for c in df.columns:
        if c in medians and c in gapped:
            fill = F.lit(medians[c]).cast("double")
            out.append(F.coalesce(null_if_nan(F.col(quoted(c)).cast("double")), fill).alias(c))
        else:
            out.append(F.col(quoted(c)))
    return df.select(*out)


def impute_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Categorical and text columns as text with gaps replaced by the text ``null``; values otherwise unchanged."""
    cols = set(columns)
    return df.select(*[
        F.coalesce(F.col(quoted(c)).cast("string"), F.lit(TEXT_FILL)).alias(c) if c in cols else F.col(quoted(c)) for c in df.columns
    ])


def wide_cells(df: DataFrame, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """A one-row-per-stay table stated as cells.

    One row per stay and non-id column: the stay's ids, column_name, 1-based position, the
    column's type name, and the value in text_value (text columns) or number_value (others).
    """
    cols = [(i + 1, c) for i, c in enumerate(df.columns) if c not in ids]
    keep_ids = [F.col(c) if c in df.columns else F.lit(None).cast("long").alias(c) for c in ids]
    if not cols:
        return df.select(*keep_ids, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("long").alias("position"),
                         F.lit(None).cast("string").alias("column_type"), F.lit(None).cast("string").alias("text_value"),
                         F.lit(None).cast("double").alias("number_value")).where(F.lit(False))
    structs = []
    for p, c in cols:
        dt = df.schema[c].dataType
        text = isinstance(dt, T.StringType)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(p).cast("long").alias("position"),
            F.lit(dt.simpleString()).alias("column_type"),
            (F.col(quoted(c)) if text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None).cast("double") if text else null_if_nan(F.col(quoted(c)).cast("double"))).alias("number_value"),
        ))
    return df.select(*keep_ids, F.inline(F.array(*structs)))
