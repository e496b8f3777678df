"""Data-quality reports over the source tables and event logs.

Every report here is one scan per table with partial aggregation; lookups against dictionaries
and stay lists are joins whose small side is broadcast only after a bounded count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions import is_missing, is_present
from cohortforge.operators.catalog import numeric_items
from cohortforge.operators.events import EventSource
from cohortforge.operators.sizing import bounded_broadcast

OUTCOMES: tuple[str, ...] = (
    "no_key", "bad_time", "bad_value", "uncatalogued", "no_cohort_stay", "outside_window", "used",
)


def _stack(df: DataFrame, labels: list[str], label_name: str, value_name: str, keep: list[str]) -> DataFrame:
    """Turn columns named by ``labels`` into (label, value) rows."""
    cells = F.array(*[F.struct(F.lit(l).alias(label_name), F.col(f"`{l}`").cast("long").alias(value_name)) for l in labels])
    return df.select(*keep, F.inline(cells))


# Keys (admissions, for labs) with more cohort windows than this are counted apart (see ``outcome_counts``).
MAX_WINDOWS_PER_KEY = 1_000


def _early_outcome(src: EventSource) -> Column:
    """The outcomes decided by the event row and the catalog alone, else null."""
    return (
        F.when(F.col("_key").isNull(), "no_key")
        .when(F.col("_t").isNull(), "bad_time")
        .when(~is_present(F.col("_v")), "bad_value")
        .when(F.col("_cat").isNull(), "uncatalogued")
    )


def outcome_counts(events: DataFrame, src: EventSource, catalog_items: DataFrame, windows: DataFrame,
                   max_windows_per_key: int = MAX_WINDOWS_PER_KEY) -> DataFrame:
    """(source, outcome, n_rows) for every outcome of ``OUTCOMES``, zero included.

    Each event row gets its first applicable outcome, copies counted. ``catalog_items`` holds the
    distinct item ids of this source's catalog; ``windows`` the cohort windows (stay_id, hadm_id,
    window_start, window_end). Events are read once: each row meets one row per key holding that
    key's windows as a short list. A key with more than ``max_windows_per_key`` windows never gets
    a list; such keys (at most windows / limit of them, so their id list is small) are flagged,
    and their rows are counted exactly by a semi join against their windows, a path that runs
    only when such keys exist.
    """
    key = src.key
    w = windows.select(F.col(key).alias("_key"), "window_start", "window_end").where(F.col("_key").isNotNull())
    sizes = w.groupBy("_key").agg(F.count("*").alias("_n"))
    hot = sizes.where(F.col("_n") > max_windows_per_key).select("_key", F.lit(True).alias("_hot"))
    lists = bounded_broadcast(
        w.join(F.broadcast(hot), "_key", "left_anti")
        .groupBy("_key")
        .agg(F.collect_list(F.struct("window_start", "window_end")).alias("windows"))
    )
    value = F.col(src.value).cast("double")
    items = catalog_items.select("itemid", F.lit(True).alias("_cat"))
    ev = (
        events.select(F.col(key).alias("_key"), F.col(src.time).alias("_t"), "itemid", value.alias("_v"))
        .join(items, "itemid", "left")
        .join(F.broadcast(hot), "_key", "left")
        .join(lists, "_key", "left")
    )
    t = F.col("_t")
    covered = F.exists(F.col("windows"), lambda x: (t >= x["window_start"]) & (t <= x["window_end"]))
    outcome = F.coalesce(
        _early_outcome(src),
        F.when(F.col("_hot").isNotNull(), "hot_key")
        .when(F.col("windows").isNull(), "no_cohort_stay")
        .when(~covered, "outside_window")
        .otherwise("used"),
    )
    row = ev.select(outcome.alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in (*OUTCOMES, "hot_key")]
    )
    if hot.limit(1).count():
        hot_windows = w.join(F.broadcast(hot), "_key", "left_semi")
        ready = events.select(F.col(key).alias("_key"), F.col(src.time).alias("_t"), "itemid", value.alias("_v")).join(
            F.broadcast(hot), "_key", "left_semi"
        ).join(items, "itemid", "left").where(_early_outcome(src).isNull())
        cond = (ready["_key"] == hot_windows["_key"]) & ready["_t"].between(
            hot_windows["window_start"], hot_windows["window_end"]
        )
        hot_used = F.lit(ready.join(hot_windows, cond, "left_semi").count())
        row = row.select(
            *[F.col(o) for o in OUTCOMES if o not in ("outside_window", "used")],
            (F.col("outside_window") + F.col("hot_key") - hot_used).alias("outside_window"),
            (F.col("used") + hot_used).alias("used"),
        )
    return _stack(row.withColumn("source", F.lit(src.name)), list(OUTCOMES), "outcome", "n_rows", ["source"])


QUARANTINE_SCHEMA = "source string, reason string, stay_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz"


def quarantine_reasons(events: DataFrame, src: EventSource, known_stays: DataFrame | None, items: DataFrame) -> DataFrame:
    """Event rows with their first defect reason (null when the row has none).

    ``known_stays`` holds distinct stay ids (unused for admission-keyed sources); ``items`` one row
    per known item id with ``numeric`` telling whether its value must be a number.
    """
    ev = events
    has_stay = src.key == "stay_id"
    if has_stay:
        ev = ev.join(known_stays.select("stay_id", F.lit(True).alias("_known")), "stay_id", "left")
    ev = ev.join(items.select("itemid", F.lit(True).alias("_item"), F.col("numeric").alias("_numeric")), "itemid", "left")
    value = F.col(src.value).cast("double")
    reason = F.when(F.lit(False), F.lit(None))
    if has_stay:
        reason = F.when(F.col("stay_id").isNull(), "no_stay").when(F.col("_known").isNull(), "unknown_stay")
        reason = reason.when(F.col(src.time).isNull(), "bad_time")
    else:
        reason = F.when(F.col(src.time).isNull(), "bad_time")
    reason = reason.when(F.col("_item").isNull(), "unknown_item").when(
        F.coalesce(F.col("_numeric"), F.lit(False)) & ~is_present(value), "bad_value"
    )
    return ev.withColumn("reason", reason)


def quarantine_rows(reasoned: DataFrame, src: EventSource) -> DataFrame:
    stay = F.col("stay_id") if src.key == "stay_id" else F.lit(None).cast("long")
    return reasoned.where(F.col("reason").isNotNull()).select(
        F.lit(src.name).alias("source"), "reason", stay.alias("stay_id"), F.col("hadm_id").cast("long").alias("hadm_id"),
        "itemid", F.col(src.time).alias("charttime"),
    )


def item_numeric_flags(dictionary: DataFrame) -> DataFrame:
    """One row per item id: whether its values must be numeric (param_type mentions numeric, or no param_type column)."""
    if "param_type" in dictionary.columns:
        flag = F.coalesce(F.lower(F.col("param_type")).contains("numeric"), F.lit(False))
    else:
        flag = F.lit(True)
    return dictionary.groupBy("itemid").agg(F.max(flag).alias("numeric"))


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, n_rows, n_missing, missing_rate) for every column of one table."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    row = df.agg(
        F.count("*").alias("__n"),
        *[F.count(F.when(is_missing(F.col(f"`{c}`"), c in doubles), 1)).alias(c) for c in df.columns],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("n_missing")) for c in df.columns])
    return row.select(F.lit(table_name).alias("table_name"), F.col("__n").cast("long").alias("n_rows"), F.inline(cells)).select(
        "table_name", "column_name", "n_rows", "n_missing",
        F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows")).alias("missing_rate"),
    )


def uncatalogued_items(events: DataFrame, source: str, dictionary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Numeric dictionary items seen in ``events`` that the catalog of ``source`` does not map."""
    counts = events.groupBy("itemid").agg(F.count("*").alias("n_events"))
    items = numeric_items(dictionary).groupBy("itemid").agg(F.min("label").alias("label"))
    mapped = catalog.where(F.col("source") == source).select("itemid").distinct()
    return (
        counts.join(items, "itemid")
        .join(mapped, "itemid", "left_anti")
        .select(F.lit(source).alias("source"), "itemid", "label", "n_events")
    )


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, nulls last (a distributed top-n)."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in df.columns]).limit(n)
