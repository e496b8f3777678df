"""Survival of two groups of patients over time, with the test of whether they differ.

Every patient is reduced to a time and whether it ended in death. Counting those per day gives a table whose length depends on the length
of follow-up, not on the number of patients. All curves and the test follow from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE = r"^\d{4}-\d{2}-\d{2}$"


def follow_up(stays: DataFrame, admissions: DataFrame, patients: DataFrame, days: int = 365) -> DataFrame:
    """Days from each stay's ICU admission to the patient's death or the end of follow-up: (stay_group, day, died).

    ``stays`` has one row per patient: subject_id, intime and stay_group. Follow-up ends ``days`` days after the patient's last hospital
    discharge. A date of death that isn't written YYYY-MM-DD is unknown. Patients who die or leave before the start are left out, as are
    those without a known discharge.
    """
    left = admissions.groupBy("subject_id").agg(F.max(F.col("dischtime").cast("date")).alias("left"))
    death = F.when(F.col("dod").rlike(DATE), F.expr("try_to_date(dod, 'yyyy-MM-dd')"))
    deaths = patients.groupBy("subject_id").agg(F.min(death).alias("death"))
    rows = stays.join(left, "subject_id").join(deaths, "subject_id", "left").withColumn("end", F.date_add("left", days))
    died = F.coalesce(F.col("death") <= F.col("end"), F.lit(False))
    day = F.datediff(F.when(died, F.col("death")).otherwise(F.col("end")), F.col("intime").cast("date")).cast("long")
    return rows.select("stay_group", day.alias("day"), died.alias("died")).where("day >= 0")


def survival_curves(times: DataFrame, groups: tuple[str, str]) -> DataFrame:
    """Kaplan-Meier curves of two groups: (stay_group, day, at_risk, deaths, survival, log_rank), a row per group and day with a death.

    ``log_rank`` is the chi-square statistic of the log-rank test, the same in all rows. It is null where no day with a death has patients
    of both groups at risk. Patients censored on a day are still at risk on it.
    """
    counts = times.groupBy("day").agg(
        *[F.count_if(F.col("stay_group") == g).alias(f"left_{k}") for k, g in enumerate(groups)],
        *[F.count_if((F.col("stay_group") == g) & F.col("died")).alias(f"deaths_{k}") for k, g in enumerate(groups)],
    )
    # One row per day of follow-up from here on.
    later = Window.orderBy(F.desc("day"))
    days = counts.select("day", "deaths_0", "deaths_1", *[F.sum(f"left_{k}").over(later).alias(f"at_risk_{k}") for k in (0, 1)])
    n, deaths = F.col("at_risk_0") + F.col("at_risk_1"), F.col("deaths_0") + F.col("deaths_1")
    share = F.col("at_risk_0") / n
    variance = F.when(n > 1, deaths * share * (1 - share) * (n - deaths) / (n - 1))
    test = days.agg(F.sum(F.col("deaths_0") - deaths * share).alias("excess"), F.sum(variance).alias("variance"))
    log_rank = F.when(F.col("variance") > 0, F.col("excess") ** 2 / F.col("variance"))
    curves = F.inline(F.array(*[
        F.struct(F.lit(g).alias("stay_group"), F.col(f"at_risk_{k}").alias("at_risk"), F.col(f"deaths_{k}").alias("deaths")) for k, g in enumerate(groups)
    ]))
    so_far = Window.partitionBy("stay_group").orderBy("day")
    alive = F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far)
    rows = days.select("day", curves).where("deaths > 0").withColumn("survival", alive)
    return rows.join(F.broadcast(test.select(log_rank.alias("log_rank")))).select("stay_group", "day", "at_risk", "deaths", "survival", "log_rank")
