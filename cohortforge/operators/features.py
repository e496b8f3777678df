"""From long window means to the feature matrix: source precedence, column order and the pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_ORDER: tuple[str, ...] = ("chart", "output", "lab")


def source_choice(long_means: DataFrame, order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """Per feature name, the first source in ``order`` with any row; the other sources are discarded.

    The choice is per column, not per stay: one stay with chart glucose discards lab glucose for all.
    """
    sources = F.collect_set("source")
    chosen = F.coalesce(*[F.when(F.array_contains(F.col("s"), F.lit(o)), F.lit(o)) for o in order])
    return (
        long_means.groupBy("feature_name")
        .agg(sources.alias("s"))
        .select(
            "feature_name",
            chosen.alias("chosen_source"),
            F.array_sort(F.array_remove(F.col("s"), chosen)).alias("discarded_sources"),
        )
    )


def feature_order(choice: DataFrame, order: tuple[str, ...] = SOURCE_ORDER) -> list[str]:
    """Feature columns in output order: by chosen source in ``order``, then by name.

    The choice table has at most one row per feature rule, so collecting it is bounded.
    """
    rank = {s: i for i, s in enumerate(order)}
    rows = choice.select("feature_name", "chosen_source").collect()
    return [r.feature_name for r in sorted(rows, key=lambda r: (rank.get(r.chosen_source, len(rank)), r.feature_name))]


def chosen_means(long_means: DataFrame, choice: DataFrame) -> DataFrame:
    """Long means of the chosen source only; the choice table is bounded by the rule count."""
    keep = choice.select("feature_name", F.col("chosen_source").alias("source"))
    return long_means.join(F.broadcast(keep), ["feature_name", "source"], "left_semi")


def pivot_features(kept: DataFrame, names: list[str]) -> DataFrame:
    """One row per stay with a kept value, one double column per feature in ``names``.

    Written as conditional aggregates so the map side pre-aggregates before the shuffle by stay.
    """
    if not names:
        return kept.select("stay_id").distinct()
    return kept.groupBy("stay_id").agg(
        *[F.max(F.when(F.col("feature_name") == n, F.col("mean_value"))).cast("double").alias(n) for n in names]
    )


def feature_matrix(cohort: DataFrame, pivot: DataFrame) -> DataFrame:
    """Every cohort stay with its feature columns; stays without values get nulls."""
    return cohort.select("stay_id").join(pivot, "stay_id", "left")


def feature_cells(wide: DataFrame, names: list[str]) -> DataFrame:
    """(stay_id, feature_name, position, mean_value) cells of a stay-by-feature table; stay_id is position 1."""
    if not names:
        return wide.select(
            "stay_id", F.lit(None).cast("string").alias("feature_name"), F.lit(None).cast("long").alias("position"),
            F.lit(None).cast("double").alias("mean_value"),
        ).where(F.lit(False))
    cells = F.array(*[
        F.struct(F.lit(n).alias("feature_name"), F.lit(i + 2).cast("long").alias("position"), F.col(n).alias("mean_value"))
        for i, n in enumerate(names)
    ])
    return wide.select("stay_id", F.inline(cells))


def feature_coverage(long_means: DataFrame, choice: DataFrame, n_cohort: int) -> DataFrame:
    """Stays with a value per (source, feature), their share of the cohort, and whether the source is kept."""
    per = long_means.groupBy("source", "feature_name").agg(
        F.count_distinct("stay_id").alias("n_stays"), F.sum("n_values").alias("n_values")
    )
    keep = choice.select("feature_name", "chosen_source")
    return (
        per.join(F.broadcast(keep), "feature_name", "left")
        .select(
            "source", "feature_name", "n_stays",
            (F.col("n_stays") / F.lit(float(n_cohort)) if n_cohort else F.lit(None).cast("double")).alias("share_stays"),
            F.col("n_values").cast("long").alias("n_values"),
            F.coalesce(F.col("source") == F.col("chosen_source"), F.lit(False)).alias("kept"),
        )
    )
