"""Event logs: coercion to a long form, catalog lookup and the per-stay observation window.

Plan shape at scale: each event table is scanned once with only four columns read. Rows are
filtered (usable value and time, catalogued item) before any join. The catalog is broadcast
(its size is bounded by dictionary size times rule count and is counted before broadcasting);
the cohort windows are broadcast when a count shows them small, otherwise the planner shuffles
both sides on the key and adaptive execution splits skewed keys. Aggregates run partially on
the map side, so only one (sum, count) per stay and feature per partition crosses the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import hours_after, is_present, lenient_double, lenient_long, lenient_timestamp
from cohortforge.functions.expressions import seconds_between


@dataclass(frozen=True)
class EventSource:
    """An event table: its source name, join key (stay or admission), time and numeric value columns.

    ``dictionary`` and ``label`` name the table and column in which the source's items are described. ``matches`` names the
    cohort column that the key equals (``stay_id`` or ``hadm_id``) where it has another name. Columns of text are read leniently,
    times in ``time_format`` (ISO by default).
    """

    name: str
    table: str
    key: str
    value: str
    time: str = "charttime"
    dictionary: str = "d_items"
    label: str = "label"
    item: str = "itemid"
    matches: str | None = None
    time_format: str | None = None


# Event sources of the study, in precedence order: chart, then output, then lab.
STUDY_SOURCES: tuple[EventSource, ...] = (
    EventSource("chart", "chartevents", "stay_id", "valuenum"),
    EventSource("output", "outputevents", "stay_id", "value"),
    EventSource("lab", "labevents", "hadm_id", "valuenum", dictionary="d_labitems"),
)


def coerce_events(events: DataFrame, src: EventSource, extra: tuple[str, ...] = ()) -> DataFrame:
    """(source, key_id, charttime, itemid, value) for rows with a usable number and a time; copies kept.

    ``extra`` names further event columns (such as the recorded unit) carried along unchanged.
    """
    text = {c for c, kind in events.dtypes if kind == "string"}

    def whole_number(c: str) -> Column:
        return lenient_long(F.col(c)) if c in text else F.col(c).cast("long")

    value = lenient_double(F.col(src.value)) if src.value in text else F.col(src.value).cast("double")
    time = lenient_timestamp(F.col(src.time), src.time_format) if src.time in text else F.col(src.time)
    return events.where(is_present(value) & time.isNotNull()).select(
        F.lit(src.name).alias("source"),
        whole_number(src.key).alias("key_id"),
        time.alias("charttime"),
        whole_number(src.item).alias("itemid"),
        value.alias("value"),
        *extra,
    )


def catalogued_events(coerced: DataFrame, catalog: DataFrame, source: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows of catalogued items tagged with each feature their item maps to (two features, two rows)."""
    items = catalog.where(F.col("source") == source).select("itemid", "feature_name")
    return coerced.join(items, "itemid").select("source", "key_id", "charttime", "itemid", "feature_name", "value", *extra)


def window_events(catalogued: DataFrame, windows: DataFrame, src: EventSource, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalogued rows inside a cohort stay's window; a lab row counts once for each stay of its admission."""
    w = windows.select("stay_id", "hadm_id", "window_start", "window_end")
    key = src.matches or src.key
    w = w.withColumn("key_id", F.col(key))
    return (
        catalogued.join(w.drop("hadm_id"), "key_id")
        .where((F.col("charttime") >= F.col("window_start")) & (F.col("charttime") <= F.col("window_end")))
        .select("stay_id", "source", "feature_name", "itemid", "charttime", "value", "window_start", *extra)
    )


def window_means(in_window: DataFrame) -> DataFrame:
    """Plain mean and count per (stay, source, feature), pooling every item of the feature."""
    return in_window.groupBy("stay_id", "source", "feature_name").agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_values")
    )


def window_sums(in_window: DataFrame) -> DataFrame:
    """Sum and count per (stay, source, feature), from which the means of any rows together follow."""
    return in_window.groupBy("stay_id", "source", "feature_name").agg(F.sum("value").alias("total"), F.count("value").alias("n_values"))


def window_extremes(in_window: DataFrame) -> DataFrame:
    """Min, max and last value; among rows at the latest time the largest value counts as last."""
    return in_window.groupBy("stay_id", "source", "feature_name").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.struct("charttime", "value"))["value"].alias("last_value"),
    )


def hourly_means(in_window: DataFrame, hours: int = 24) -> DataFrame:
    """Mean per whole hour since window start, 0 .. hours-1; a value at the window end joins the last hour."""
    elapsed = seconds_between(F.col("window_start"), F.col("charttime"))
    hour = F.least(F.floor(elapsed / F.lit(3_600.0)), F.lit(hours - 1)).cast("long")
    return in_window.withColumn("hour", hour).groupBy("stay_id", "source", "feature_name", "hour").agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_values")
    )


def multi_window_means(in_longest: DataFrame, hours: tuple[float, ...]) -> DataFrame:
    """Means over several windows from ICU admission in one pass over the rows of the longest window.

    Each row is expanded to the windows that contain it, so the events are joined once. ``window_hours`` holds whole
    numbers where all windows are whole hours, else doubles.
    """
    hour_type = "long" if all(float(h).is_integer() for h in hours) else "double"
    flags = F.array(*[F.when(F.col("charttime") <= hours_after(F.col("window_start"), h), F.lit(h).cast(hour_type)) for h in hours])
    return (
        in_longest.withColumn("window_hours", F.explode(F.array_compact(flags)))
        .groupBy("stay_id", "window_hours", "source", "feature_name")
        .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))
    )
