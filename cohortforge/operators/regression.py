"""Filling gaps from a row's other columns instead of one median for all rows.

Each column is predicted from all others by a linear regression whose weights are kept small. The predictors have gaps too, which hold
predictions themselves, so fills and weights are found in turns until both stand still. All regressions of a round follow from sums of products
of columns, gathered in one pass over the rows. What reaches the Spark driver depends on the number of columns only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import is_present, null_if_nan
from cohortforge.operators.cleaning import Scale, exact_medians, quoted, value_scales
from cohortforge.session import shared_root

ROWS_PER_PARTITION = 100_000
# Fills and weights stand still when no weighted sum of values up to 10 deviations moves by more than 0.001 deviations.
STILL = 1e-4


def _filled(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows of scaled values whose gaps (NaN) hold the predictions from all other values, filled ones included.

    ``weights`` has a row per column: the intercept, then a weight for each column. Each step goes half the way, which keeps fills that
    predict each other with opposite signs from swinging.
    """
    gaps = np.isnan(x)
    full = np.where(gaps, 0.0, x)
    for _ in range(1000):
        step = np.where(gaps, weights[:, 0] + full @ weights[:, 1:].T - full, 0.0)
        full += step / 2
        if not step.size or np.abs(step).max() < 1e-9:
            break
    return full


def _products(points: DataFrame, weights: np.ndarray) -> np.ndarray:
    """For each column, the sums of products of (1, all columns) over the rows where that column is observed."""
    n = len(weights)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n + 1, n + 1))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                rows = np.column_stack([np.ones(len(x)), _filled(x, weights)])
                for j in range(n):
                    observed = rows[~np.isnan(x[:, j])]
                    total[j] += observed.T @ observed
        yield pd.DataFrame({"target": range(n), "products": [t.ravel() for t in total]})

    sums = points.mapInPandas(add_up, "target int, products array<double>").groupBy("target").agg(
        Summarizer.sum(array_to_vector("products")).alias("products")
    )
    found = {r.target: r.products.toArray() for r in sums.collect()}
    return np.array([found[j].reshape(n + 1, n + 1) for j in range(n)])


def _regressions(products: np.ndarray) -> np.ndarray:
    """Per column, the intercept and weights that minimise the mean squared error plus the sum of squared weights."""
    n = len(products)
    weights = np.zeros((n, n + 1))
    for j, sums in enumerate(products):
        mean = sums[0] / sums[0, 0]
        spread = (sums / sums[0, 0] - np.outer(mean, mean))[1:, 1:]
        others = [k for k in range(n) if k != j]
        w = np.linalg.solve(spread[np.ix_(others, others)] + np.eye(n - 1), spread[others, j])
        weights[j, [k + 1 for k in others]] = w
        weights[j, 0] = mean[j + 1] - w @ mean[[k + 1 for k in others]]
    return weights


def fit_gaps(points: DataFrame, n_columns: int, rounds: int = 200) -> np.ndarray:
    """Weights under which every gap equals its prediction; ``points`` has an array ``x`` of scaled values, NaN where missing.

    Taking each round's weights as they are can swing between two states for very long. So the next start is the mixture of the last rounds
    whose moves cancel out best (Anderson acceleration).
    """
    weights = np.zeros((n_columns, n_columns + 1))
    found, moves = [], []
    for _ in range(rounds):
        new = _regressions(_products(points, weights))
        if np.abs(new - weights).sum(axis=1).max() < STILL:
            return new
        found, moves = [*found[-7:], new.ravel()], [*moves[-7:], (new - weights).ravel()]
        weights = new
        if len(moves) > 1:
            share = np.linalg.lstsq(np.diff(moves, axis=0).T, moves[-1], rcond=None)[0]
            weights = new - (share @ np.diff(found, axis=0)).reshape(new.shape)
    raise RuntimeError(f"the regressions still change after {rounds} rounds")


def _scaled(scales: dict[str, Scale]) -> Column:
    return F.array(*[F.coalesce(s.scaled(F.col(quoted(c))), F.lit(float("nan"))) for c, s in scales.items()])


def impute_by_regression(df: DataFrame, columns: list[str], key: str = "stay_id") -> DataFrame:
    """``df`` with the gaps (null or NaN) of ``columns`` predicted from the other columns of the list; all of these become double.

    For the regressions, values are cut to their column's 1st and 99th percentile and scaled to mean 0 and deviation 1. Observed values stay as
    they are. A column with one value after the cut predicts nothing and its gaps get that value. A column without values stays empty.
    """
    shared_root(df.sparkSession)
    n_rows = df.count()
    scales = value_scales(df, columns, n_rows)
    varied = {c: s for c, s in scales.items() if s.deviation > 0}
    fills = {c: F.lit(s.mean) for c, s in scales.items()}
    if varied:
        # Rows are laid out by key, so that the same table gives the same sums.
        points = df.select(key, _scaled(varied).alias("x")).repartition(n_rows // ROWS_PER_PARTITION + 1, key)
        weights = fit_gaps(points.sortWithinPartitions(key).select("x").checkpoint(), len(varied))

        @F.pandas_udf("array<double>")
        def filled(x: pd.Series) -> pd.Series:
            return pd.Series(list(_filled(np.stack(x.to_numpy()), weights)) if len(x) else [], dtype=object)

        df = df.select(F.struct("*").alias("row"), filled(_scaled(varied)).alias("filled"))
        fills |= {c: F.col("filled")[i] * s.deviation + s.mean for i, (c, s) in enumerate(varied.items())}
        names = df.schema["row"].dataType.names
        cells = {c: F.col(f"row.{quoted(c)}") for c in names}
    else:
        names = df.columns
        cells = {c: F.col(quoted(c)) for c in names}
    out = {c: F.coalesce(null_if_nan(cells[c].cast("double")), fills.get(c, F.lit(None))) if c in columns else cells[c] for c in names}
    return df.select(*[value.alias(c) for c, value in out.items()])


def hidden_value_errors(df: DataFrame, columns: list[str], key: str = "stay_id", share: float = 0.1, seed: int = 42) -> DataFrame:
    """(column_name, n_hidden, regression_error, median_error): how well hidden observed values are found again.

    A share of the observed values, chosen by a hash of key and column, is hidden. The errors are mean squares of scaled values, once for gaps filled
    by regression and once for medians. A column with one value or none has no row.
    """
    limit = int(share * 10_000)
    hidden = {c: F.pmod(F.xxhash64(F.col(key), F.lit(c), F.lit(seed)), F.lit(10_000)) < limit for c in columns}
    value = {c: null_if_nan(F.col(quoted(c)).cast("double")) for c in columns}
    known = df.select(
        key, *[F.when(~hidden[c], value[c]).alias(c) for c in columns], F.array(*[F.when(hidden[c], value[c]) for c in columns]).alias("hidden values")
    ).checkpoint()
    n_rows = known.count()
    scales = value_scales(known, columns, n_rows)
    medians = {r.column_name: r.median_value for r in exact_medians(known, columns, n_rows=n_rows).collect()}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), scales[c].scaled(F.col("hidden values")[i]).alias("hidden"),
            scales[c].scaled(F.col(quoted(c))).alias("predicted"), scales[c].scaled(F.lit(medians[c])).alias("median"),
        )
        for i, c in enumerate(columns) if c in scales and scales[c].deviation > 0
    ] or [F.lit(None).cast("struct<column_name:string,hidden:double,predicted:double,median:double>")])
    rows = impute_by_regression(known, columns, key).select(F.inline(cells)).where(is_present(F.col("hidden")))
    return rows.groupBy("column_name").agg(
        F.count("*").alias("n_hidden"), F.avg((F.col("hidden") - F.col("predicted")) ** 2).alias("regression_error"),
        F.avg((F.col("hidden") - F.col("median")) ** 2).alias("median_error"),
    )
