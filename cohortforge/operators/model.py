"""In-hospital mortality risk from first-day and admission data, with Spark ML.

The model is a regularised logistic regression over the numeric columns and one-hot encoded
categories. Columns known only at or after discharge are excluded. Patients, not stays, are split
into training and test sets by a seeded hash of subject_id, so all stays of a patient fall on one
side and the split is the same on every run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "hospital_expire_flag"
# Ids and columns known only at or after discharge; they must not predict in-hospital death.
NOT_PREDICTORS = ("stay_id", "subject_id", "hadm_id", "discharge_location", "last_careunit", "icu_los_days",
                  "hospital_los_days", LABEL)


def patient_split(df: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Adds ``in_test``: a seeded hash of subject_id puts about ``1 - train_share`` of patients in the test set."""
    bucket = F.pmod(F.xxhash64(F.col("subject_id"), F.lit(seed)), F.lit(10_000))
    return df.withColumn("in_test", bucket >= F.lit(int(round(train_share * 10_000))))


def mortality_risk(dataset: DataFrame, seed: int = 42, train_share: float = 0.8, reg: float = 0.05) -> DataFrame:
    """(stay_id, in_test, risk): predicted probability of in-hospital death for every stay."""
    texts = [c for c, t in dataset.dtypes if t == "string" and c not in NOT_PREDICTORS]
    nums = [c for c, t in dataset.dtypes if t != "string" and c not in NOT_PREDICTORS]
    prepared = patient_split(dataset, seed, train_share).select(
        "stay_id", "in_test",
        F.col(LABEL).cast("double").alias("label"),
        *[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(f"n_{i}") for i, c in enumerate(nums)],
        *[F.coalesce(F.col(f"`{c}`"), F.lit("null")).alias(f"t_{i}") for i, c in enumerate(texts)],
    )
    t_in = [f"t_{i}" for i in range(len(texts))]
    stages = []
    if t_in:
        stages += [
            StringIndexer(inputCols=t_in, outputCols=[c + "_ix" for c in t_in], handleInvalid="keep"),
            OneHotEncoder(inputCols=[c + "_ix" for c in t_in], outputCols=[c + "_oh" for c in t_in], handleInvalid="keep"),
        ]
    inputs = [f"n_{i}" for i in range(len(nums))] + [c + "_oh" for c in t_in]
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           maxIter=200, standardization=True),
    ]
    train = prepared.where(~F.col("in_test") & F.col("label").isNotNull())
    if not inputs or train.limit(1).count() == 0:
        return prepared.select("stay_id", "in_test", F.lit(None).cast(T.DoubleType()).alias("risk"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepared)
    return scored.select("stay_id", "in_test", vector_to_array(F.col("probability"))[1].alias("risk"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``risk`` against the label, over test stays."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    s = scored.where("in_test").join(labels.select("stay_id", F.col(LABEL).cast("double").alias("label")), "stay_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(s)
