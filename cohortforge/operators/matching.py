"""Propensity scores, and pairs of one member and one other stay with nearly equal scores.

Pairs are found by place instead of by comparing stays. Scores are cut into cells as wide as the largest allowed difference (the caliper):

- Within a cell, any two stays are near enough. The first member takes the first other stay, the second the second, and so on.
- What is left in two neighbouring cells pairs up in the same way, starting on both sides of their border. Differences only grow from there, so once a
  pair is too far apart, no later one can be nearer.

Two stays of one patient must not pair. So each turn splits all patients by one bit of a hash and pairs members of one half with others of the
other half. Any two patients differ in some bit, so no possible pair is left in the end. Mostly a few turns are enough: stays that nobody left could
pair with drop out after each.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.groups import STAYS_PER_PARTITION, compare_groups
from cohortforge.operators.sequences import number_in_key
from cohortforge.session import shared_root

# Scores are compared as whole billionths, so that sums in another order don't change a pair.
UNIT = 1_000_000_000
STAY = ("stay_id", "subject_id", "member", "units")


def propensity_scores(rows: DataFrame, member: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """(stay_id, subject_id, member, score): each stay's probability of having ``member``, by an unpenalised logistic regression.

    Numbers enter as they are and must not be missing. Each different text is a category, a missing one too.
    """
    shared_root(rows.sparkSession)
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("missing")).alias(f"text_{i}") for i, c in enumerate(texts)]
    inputs = rows.select(
        "stay_id", "subject_id", F.col(member).alias("member"), F.col(member).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(f"number_{i}") for i, c in enumerate(numbers)], *marked,
    )
    n_rows = inputs.count()
    if not n_rows:
        return inputs.select("stay_id", "subject_id", "member", F.lit(None).cast("double").alias("score"))
    inputs = inputs.repartition(n_rows // STAYS_PER_PARTITION + 1, "stay_id").sortWithinPartitions("stay_id").checkpoint()
    names = [f"text_{i}" for i in range(len(texts))]
    index = StringIndexer(inputCols=names, outputCols=[f"{c}_index" for c in names])
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_is" for c in names], dropLast=False)
    features = VectorAssembler(inputCols=[f"number_{i}" for i in range(len(numbers))] + encode.getOutputCols(), outputCol="features")
    model = Pipeline(stages=[index, encode, features, LogisticRegression(maxIter=500, tol=1e-10)]).fit(inputs)
    score = F.round(vector_to_array("probability")[1], 9)
    return model.transform(inputs).select("stay_id", "subject_id", "member", score.alias("score"))


def _pair_by_place(stays: DataFrame, cell: Column, order: Column, width: int) -> DataFrame:
    """One row per place in a cell: ``a`` the member there and ``b`` the other stay, either may be null, and whether they are ``near`` enough."""
    placed = number_in_key(stays.select(*STAY, cell.alias("cell"), order.alias("order")), ("cell", "member"), ("order", "stay_id"))
    stay = F.struct(*STAY)
    places = placed.groupBy("cell", "number").agg(F.max(F.when(F.col("member"), stay)).alias("a"), F.max(F.when(~F.col("member"), stay)).alias("b"))
    near = F.coalesce(F.abs(F.col("a.units") - F.col("b.units")) <= width, F.lit(False))
    return places.select("a", "b", near.alias("near")).checkpoint()


def _with_candidates(stays: DataFrame, width: int) -> DataFrame:
    """The stays that could still pair with another one of the table.

    Of every cell, the lowest and highest scores of two different patients tell this for any stay. There are at most 1 / caliper + 1 cells.
    """
    cell = F.floor(F.col("units") / width)
    ends = stays.groupBy(cell.alias("cell"), "member", "subject_id").agg(F.min("units").alias("low"), F.max("units").alias("high"))
    first = ends.groupBy("cell", "member").agg(
        F.min(F.struct("low", "subject_id")).alias("lowest"), F.max(F.struct("high", "subject_id")).alias("highest")
    )
    both = ends.join(F.broadcast(first), ["cell", "member"]).groupBy("cell", "member", "lowest", "highest").agg(
        F.min(F.when(F.col("subject_id") != F.col("lowest.subject_id"), F.col("low"))).alias("next_lowest"),
        F.max(F.when(F.col("subject_id") != F.col("highest.subject_id"), F.col("high"))).alias("next_highest"),
    )
    reach = both.select(F.explode(F.array(*[F.col("cell") + k for k in (-1, 0, 1)])).alias("cell"), (~F.col("member")).alias("member"),
                        F.struct("lowest", "highest", "next_lowest", "next_highest").alias("end"))
    reach = reach.groupBy("cell", "member").agg(F.collect_list("end").alias("ends"))

    def possible(end: Column) -> Column:
        low = F.when(end.lowest.subject_id != F.col("subject_id"), end.lowest.low).otherwise(end.next_lowest)
        high = F.when(end.highest.subject_id != F.col("subject_id"), end.highest.high).otherwise(end.next_highest)
        return F.coalesce((low <= F.col("units") + width) & (high >= F.col("units") - width), F.lit(False))

    return stays.withColumn("cell", cell).join(F.broadcast(reach), ["cell", "member"]).where(F.exists("ends", possible)).select(*STAY)


def match_pairs(scores: DataFrame, caliper: float = 0.02) -> DataFrame:
    """(stay_id, member, score, matched_stay_id): every stay with its partner, null if it has none.

    ``scores`` come from ``propensity_scores``. Partners are a member and another stay, of different patients, whose scores differ by at most
    ``caliper``. No two stays without a partner could still be paired.
    """
    shared_root(scores.sparkSession)
    width = round(caliper * UNIT)
    cell = F.floor(F.col("units") / width)
    scores = scores.checkpoint()
    left = scores.select("stay_id", "subject_id", "member", F.round(F.col("score") * UNIT).cast("long").alias("units"))
    pairs = left.select(F.col("stay_id").alias("a"), F.col("stay_id").alias("b")).limit(0)
    for bit in range(64):
        left = _with_candidates(left, width).checkpoint()
        if left.isEmpty():
            break
        half = F.shiftright(F.xxhash64("subject_id"), bit).bitwiseAND(F.lit(1)) == 1
        lane = half == F.col("member")
        turns = [(F.struct(lane, cell, F.lit(True)), F.col("units"))]
        for shift in (0, 1):
            lower = F.pmod(cell + shift, F.lit(2)) == 0
            border = F.floor((cell + shift) / 2)
            turns.append((F.struct(lane, border, lower == F.col("member")), F.when(lower, -F.col("units")).otherwise(F.col("units"))))
        for group, order in turns:
            places = _pair_by_place(left, group, order, width)
            pairs = pairs.unionByName(places.where("near").select(F.col("a.stay_id").alias("a"), F.col("b.stay_id").alias("b")))
            left = places.where("not near").select(F.inline(F.array_compact(F.array("a", "b"))))
    partners = pairs.toDF("stay_id", "matched_stay_id").unionAll(pairs.select("b", "a"))
    return scores.join(partners, "stay_id", "left").select("stay_id", "member", "score", "matched_stay_id")


def matching_balance(rows: DataFrame, pairs: DataFrame, member: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """(variable, level, difference_before, difference_after): standardised differences between the groups, over all stays and over matched ones."""
    matched = rows.join(pairs.where("matched_stay_id is not null"), "stay_id", "left_semi")
    before, after = (
        compare_groups(r, member, ("member", "other"), numbers, texts).select("variable", "level", F.col("difference").alias(f"difference_{name}"))
        for name, r in (("before", rows), ("after", matched))
    )
    same = before["variable"].eqNullSafe(after["variable"]) & before["level"].eqNullSafe(after["level"])
    return before.join(after, same, "left").select(before["variable"], before["level"], "difference_before", "difference_after")
