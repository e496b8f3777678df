"""Cohort selection: join ICU stays to their admission and patient, test eligibility, keep one row per stay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import days_between, hours_after, is_present, lenient_timestamp

STAY_COLUMNS = ("subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime", "outtime", "los")
ADMISSION_COLUMNS = (
    "admittime", "dischtime", "deathtime", "admission_type", "admission_location", "discharge_location",
    "insurance", "language", "marital_status", "race", "hospital_expire_flag",
)
PATIENT_COLUMNS = ("gender", "anchor_age", "anchor_year", "anchor_year_group")

# Survivor rule among rows of one stay: smallest value first, nulls last (NaN sorts after numbers).
STAY_SURVIVOR_ORDER = ("los", "last_careunit", "outtime", "first_careunit", "intime", "hadm_id", "subject_id")


@dataclass(frozen=True)
class Eligibility:
    """Who enters the cohort: cases, adults by anchor age, stays longer than a minimum, discharge known."""

    min_age: int = 18
    min_los_days: float = 1.0
    require_discharge: bool = True
    require_case: bool = True


def keep_first(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``, ascending with nulls last.

    Remaining columns break any further tie, so the survivor does not depend on row order or
    partitioning. Written as a ``min`` over a struct, it aggregates partially on the map side:
    a key with very many rows still sends only one row per partition through the shuffle.
    """
    order_cols = [c for c in order if c in df.columns and c != key]
    rest = [c for c in df.columns if c != key and c not in order_cols]
    cols = order_cols + rest
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("w"))
    return best.select(F.col(key), *[F.col(f"w.v{i}").alias(c) for i, c in enumerate(cols)]).select(*df.columns)


def deduplicate_stays(icustays: DataFrame) -> DataFrame:
    """One ICU stay row per stay_id under the fixed survivor rule."""
    return keep_first(icustays, "stay_id", STAY_SURVIVOR_ORDER)


def join_stays(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """ICU stays paired with their admission (same subject and admission) and, where present, patient.

    Copies of admission and patient rows are collapsed before the joins so they cannot multiply
    stay rows; copies of stay rows are left to the per-stay survivor rule (or a final distinct).
    """
    stays = icustays.select(*[c for c in STAY_COLUMNS if c in icustays.columns])
    adm = admissions.select("subject_id", "hadm_id", *[c for c in ADMISSION_COLUMNS if c in admissions.columns]).distinct()
    pat = patients.select("subject_id", *[c for c in PATIENT_COLUMNS if c in patients.columns]).distinct()
    return stays.join(adm, ["subject_id", "hadm_id"], "inner").join(pat, "subject_id", "left")


def stays_with_admissions(joined: DataFrame) -> DataFrame:
    cols = ["stay_id", "subject_id", "hadm_id", "intime", "los", "last_careunit", "admittime", "dischtime",
            "discharge_location", "anchor_age"]
    return joined.select(*[c for c in cols if c in joined.columns]).distinct()


def eligibility_tests(crit: Eligibility) -> list[tuple[str, object]]:
    """The eligibility tests in order, as (name, column predicate); nulls and NaN fail every test."""
    tests = [
        ("adult", F.coalesce(F.col("anchor_age") >= crit.min_age, F.lit(False))),
        ("longer_than_one_day", F.coalesce(is_present(F.col("los")) & (F.col("los") > crit.min_los_days), F.lit(False))),
    ]
    if crit.require_discharge:
        tests += [
            ("discharge_time", F.col("dischtime").isNotNull()),
            ("discharge_location", F.col("discharge_location").isNotNull()),
        ]
    return tests


def select_cohort(joined: DataFrame, cases: DataFrame, crit: Eligibility = Eligibility(),
                  strict_times: tuple[str, ...] = ()) -> DataFrame:
    """Eligible stays (of case admissions unless ``crit`` admits others), one row per stay; every qualifying stay of a patient is kept.

    Columns named in ``strict_times`` hold time text that is parsed strictly after the eligibility
    tests: bad text on an eligible stay fails the job, bad text on an excluded stay is never read.
    """
    rows = joined.join(cases.select("hadm_id"), "hadm_id", "left_semi") if crit.require_case else joined
    for _, test in eligibility_tests(crit):
        rows = rows.where(test)
    if strict_times:
        rows = parse_times_strictly(rows, strict_times)
    return keep_first(rows, "stay_id", STAY_SURVIVOR_ORDER)


# Time columns of a cohort row: ICU admission and discharge, hospital admission, discharge and death.
COHORT_TIME_COLUMNS = ("intime", "outtime", "admittime", "dischtime", "deathtime")


def parse_times_strictly(df: DataFrame, columns: tuple[str, ...] = COHORT_TIME_COLUMNS) -> DataFrame:
    """Parse ISO time text; non-null text that does not parse raises an error naming the column and text."""
    wanted = set(columns)
    out = []
    for c in df.columns:
        if c in wanted:
            parsed = lenient_timestamp(F.col(c).cast("string"))
            bad = F.col(c).isNotNull() & parsed.isNull()
            out.append(F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {c}: "), F.col(c).cast("string"))))
                       .otherwise(parsed).cast("timestamp_ntz").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def cohort_exclusions(icustays: DataFrame, joined: DataFrame, cases: DataFrame, crit: Eligibility = Eligibility()) -> DataFrame:
    """Stays remaining after each eligibility step, counted on distinct stay_id."""
    marked = joined.join(cases.select("hadm_id").withColumn("_case", F.lit(True)), "hadm_id", "left")
    steps = [("case_admission", F.coalesce(F.col("_case"), F.lit(False)))] + eligibility_tests(crit)
    through, aggs = F.lit(True), []
    for i, (_, test) in enumerate(steps):
        through = through & test
        aggs.append(F.max(through.cast("int")).alias(f"s{i}"))
    per_stay = marked.groupBy("stay_id").agg(*aggs).withColumn("matched", F.lit(1))
    ids = icustays.where(F.col("stay_id").isNotNull()).select("stay_id").distinct()
    names = ["admission_match"] + [n for n, _ in steps]
    totals = ids.join(per_stay, "stay_id", "left").agg(
        F.count("*").alias("c_all"),
        F.sum("matched").alias("c0"),
        *[F.sum(f"s{i}").alias(f"c{i + 1}") for i in range(len(steps))],
    )
    counts = ["c_all"] + [f"c{i}" for i in range(len(names))]
    labels = ["all_stays"] + names
    rows = ", ".join(
        f"{k + 1}L, '{lab}', coalesce({c}, 0L), "
        + (f"coalesce({counts[k - 1]}, 0L) - coalesce({c}, 0L)" if k else "0L")
        for k, (lab, c) in enumerate(zip(labels, counts))
    )
    return totals.select(F.expr(f"stack({len(labels)}, {rows}) as (step, criterion, n_stays, n_removed)")).select(
        F.col("step").cast("long"), "criterion", F.col("n_stays").cast("long"), F.col("n_removed").cast("long")
    )


def duration_columns() -> dict:
    """ICU and hospital length of stay in fractional days, and the constant case flag."""
    return {
        "icu_los_days": F.col("los"),
        "hospital_los_days": days_between(F.col("admittime"), F.col("dischtime")),
        "sepsis_flag": F.lit(1).cast("long"),
    }


def stay_durations(cohort: DataFrame) -> DataFrame:
    return cohort.select("stay_id", *[c.alias(n) for n, c in duration_columns().items()])


def window_bounds(cohort: DataFrame, hours: float = 24) -> DataFrame:
    """Observation window of each stay: [intime, intime + hours], both ends included, outtime ignored."""
    return cohort.select(
        "stay_id", "hadm_id", F.col("intime").alias("window_start"), hours_after(F.col("intime"), hours).alias("window_end")
    )


def cohort_patients(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("subject_id").agg(
        F.count_distinct("stay_id").alias("n_stays"), F.count_distinct("hadm_id").alias("n_admissions")
    )


def stay_gaps(cohort: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each cohort stay with the patient's previous cohort stay (by ICU admission time, then stay id).

    hours_since_previous is the time from the previous stay's ICU discharge to this stay's ICU
    admission: negative when the stays overlap, null for a patient's first stay or an unknown
    discharge. A patient with very many stays is spread over many tasks (see ``previous_in_key``).
    """
    from cohortforge.functions.expressions import seconds_between
    from cohortforge.operators.sequences import previous_in_key

    stays = cohort.select("subject_id", "stay_id", "hadm_id", "intime", "outtime")
    seq = previous_in_key(stays, "subject_id", ("intime", "stay_id"), ("stay_id", "hadm_id", "outtime"), partitions)
    return seq.select(
        "subject_id", "stay_id", "hadm_id", "intime", "outtime", "previous_stay_id",
        (seconds_between(F.col("previous_outtime"), F.col("intime")) / F.lit(3_600.0)).alias("hours_since_previous"),
        F.when(F.col("previous_stay_id").isNotNull(), F.col("previous_hadm_id") == F.col("hadm_id")).alias(
            "same_admission_as_previous"
        ),
    )


def readmitted_patients(gaps: DataFrame) -> DataFrame:
    """Patients with more than one cohort stay: stay and admission counts, span and gaps between stays.

    Every qualifying stay enters the study, so such patients contribute correlated rows; this
    report sizes that. Gaps are between consecutive stays, in hours.
    """
    gap = F.col("hours_since_previous")
    return (
        gaps.groupBy("subject_id")
        .agg(
            F.count("*").alias("n_stays"),
            F.count_distinct("hadm_id").alias("n_admissions"),
            F.min("intime").alias("first_intime"),
            F.max("intime").alias("last_intime"),
            F.min(gap).alias("min_gap_hours"),
            F.max(gap).alias("max_gap_hours"),
            F.count(F.when(gap < 0, 1)).alias("n_overlapping"),
            F.count(F.when(F.col("same_admission_as_previous"), 1)).alias("n_same_admission"),
        )
        .where(F.col("n_stays") > 1)
    )
