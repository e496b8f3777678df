"""Comparing two groups of stays, and grouping stays by their features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import null_if_nan
from cohortforge.operators.cleaning import TEXT_FILL, exact_quantiles


def compare_groups(rows: DataFrame, member: str, names: tuple[str, str], numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per number column and per value of each text column: count, mean and deviation in both groups, and their difference.

    ``member`` is a boolean column that is true for the first of the two named groups. A text value counts as 1 where a row has
    it and 0 elsewhere, a missing text as the value ``null``. The difference is standardised by the pooled deviation.
    """
    first, second = names
    member_of = {first: F.col(member), second: ~F.col(member)}
    parts = []
    if numbers:
        cells = F.array(*[F.struct(F.lit(c).alias("variable"), null_if_nan(F.col(c).cast("double")).alias("x")) for c in numbers])
        stats = []
        for group, inside in member_of.items():
            x = F.when(inside, F.col("x"))
            stats += [F.count(x).alias(f"n_{group}"), F.avg(x).alias(f"mean_{group}"), F.stddev_samp(x).alias(f"sd_{group}")]
        long = rows.select(member, F.inline(cells))
        parts.append(long.groupBy("variable").agg(*stats).withColumn("level", F.lit(None).cast("string")))
    if texts:
        size = rows.agg(*[F.count_if(inside).alias(group) for group, inside in member_of.items()]).first()
        cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.coalesce(c, F.lit(TEXT_FILL)).alias("level")) for c in texts])
        levels = rows.select(member, F.inline(cells)).groupBy("variable", "level").agg(
            *[F.count_if(inside).cast("double").alias(group) for group, inside in member_of.items()]
        )
        for group in names:
            n, k = size[group], F.col(group)
            levels = levels.withColumns({
                f"n_{group}": F.lit(n).cast("long"),
                f"mean_{group}": k / n if n else F.lit(None).cast("double"),
                f"sd_{group}": F.sqrt(k * (n - k) / (float(n) * (n - 1))) if n > 1 else F.lit(None).cast("double"),
            })
        parts.append(levels.drop(*names))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    pooled = F.sqrt((F.col(f"sd_{first}") ** 2 + F.col(f"sd_{second}") ** 2) / 2)
    difference = (F.col(f"mean_{first}") - F.col(f"mean_{second}")) / F.nullif(pooled, F.lit(0.0))
    return out.select(
        "variable", "level", *[f"{s}_{group}" for group in names for s in ("n", "mean", "sd")], difference.alias("difference")
    )


STAYS_PER_PARTITION = 100_000


def phenotypes(rows: DataFrame, features: list[str], groups: int = 4, seed: int = 42, restarts: int = 12) -> DataFrame:
    """(stay_id, phenotype, distance): stays in ``groups`` clusters of similar features, the largest cluster numbered 1.

    Each feature is cut to its 1st and 99th percentile and scaled to mean 0 and deviation 1; features with a single value are left
    out. The best of ``restarts`` k-means runs counts. Rows are laid out by stay_id, so a seed gives the same clusters again.
    ``distance`` is that to the mean of the stay's cluster. Fewer different stays than ``groups`` give fewer clusters.
    """
    n_rows = rows.count()
    limits = {}
    for name, share in (("low", 0.01), ("high", 0.99)):
        for r in exact_quantiles(rows, features, share, n_rows=n_rows).collect():
            limits.setdefault(r.column_name, {})[name] = r.quantile_value

    def cut(c: str) -> Column:
        return F.least(F.greatest(F.col(c).cast("double"), F.lit(limits[c]["low"])), F.lit(limits[c]["high"]))

    varied = [c for c in features if limits.get(c, {}).get("low") is not None and limits[c]["low"] < limits[c]["high"]]
    if not n_rows or not varied:
        return rows.select("stay_id", F.lit(1).cast("long").alias("phenotype"), F.lit(0.0).alias("distance"))
    scale = rows.agg(*[f(cut(c)).alias(f"{s}_{c}") for c in varied for s, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaled = F.array(*[(cut(c) - scale[f"mean_{c}"]) / scale[f"sd_{c}"] for c in varied])
    points = (
        rows.select("stay_id", scaled.alias("x")).repartition(n_rows // STAYS_PER_PARTITION + 1, "stay_id")
        .sortWithinPartitions("stay_id").withColumn("features", array_to_vector("x")).checkpoint()
    )
    models = [KMeans(k=groups, seed=seed + i, maxIter=200, tol=1e-9, initSteps=5).fit(points) for i in range(restarts)]
    placed = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    means = placed.groupBy("prediction").agg(
        F.count("*").alias("n"), F.min("stay_id").alias("first"), F.array(*[F.avg(F.col("x")[i]) for i in range(len(varied))]).alias("mean")
    )
    ordered = sorted(means.collect(), key=lambda r: (-r.n, r.first))
    numbered = rows.sparkSession.createDataFrame(
        [(r.prediction, k, r["mean"]) for k, r in enumerate(ordered, 1)], "prediction int, phenotype long, mean array<double>"
    )
    squares = F.zip_with("x", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))
    return placed.join(F.broadcast(numbered), "prediction").select("stay_id", "phenotype", distance.alias("distance"))
