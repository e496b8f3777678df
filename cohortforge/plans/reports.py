"""One job per report. Each function takes a session and the folder holding the source tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; nothing is collected here except the
small, bounded tables that decide the shape of the wide dataset.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions import is_present
from cohortforge.operators import cases as C
from cohortforge.operators import catalog as K
from cohortforge.operators import cleaning as CL
from cohortforge.operators import cohort as CO
from cohortforge.operators import events as E
from cohortforge.operators import features as FE
from cohortforge.operators import groups as G
from cohortforge.operators import matching as MA
from cohortforge.operators import monitoring as M
from cohortforge.operators import organ_function as OF
from cohortforge.operators import quality as Q
from cohortforge.operators import survival as SV
from cohortforge.operators.model import mortality_risk
from cohortforge.operators.regression import hidden_value_errors
from cohortforge.plans.study import SEPSIS_STUDY, Study, StudyRun
from cohortforge.session import fresh_folder, shared_root
from cohortforge.sources import versioned as V
from cohortforge.sources.tables import TABLE_NAMES, load_tables, read_table


# The run behind the latest report, by application id: the only one whose stages stay cached.
_LATEST_RUN: dict[str, StudyRun] = {}


def study_run(spark: SparkSession, data_dir: str, study: Study = SEPSIS_STUDY) -> StudyRun:
    """The study's stages for one report. Those cached for the report before it are released, so that a long session doesn't fill up.

    An earlier report that is read again afterwards computes its stages anew.
    """
    release_reports(spark)
    run = _LATEST_RUN[spark.sparkContext.applicationId] = StudyRun(load_tables(spark, data_dir), study)
    return run


def release_reports(spark: SparkSession) -> None:
    """Release the stages cached for the latest report."""
    latest = _LATEST_RUN.pop(spark.sparkContext.applicationId, None)
    if latest:
        latest.close()


# ---- diagnoses and cases ------------------------------------------------------------------------
def normalized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis row with its code reduced to upper-case ASCII letters and digits."""
    return C.normalized_codes(read_table(spark, data_dir, "diagnoses_icd"))


def code_prefix_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows whose normalised code starts with a sepsis code prefix, with that prefix."""
    return C.code_prefix_matches(read_table(spark, data_dir, "diagnoses_icd"))


def title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries whose title mentions sepsis, septicemia or septic shock."""
    return C.title_matches(read_table(spark, data_dir, "d_icd_diagnoses"))


def flagged_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis row with its title and by-code / by-title case flags."""
    return study_run(spark, data_dir).flagged


def case_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct admissions with at least one sepsis diagnosis: the case definition."""
    return study_run(spark, data_dir).cases


def case_match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case admissions counted by code only, title only, or both."""
    return C.case_match_breakdown(study_run(spark, data_dir).flagged)


def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case admission, the codes and titles that made it a case."""
    return C.case_evidence(study_run(spark, data_dir).flagged)


# ---- stays and cohort ---------------------------------------------------------------------------
def deduplicated_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ICU stay row per stay_id under a survivor rule independent of row order."""
    return CO.deduplicate_stays(read_table(spark, data_dir, "icustays"))


def stays_with_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU stays joined with their admission and patient, before any eligibility test."""
    t = load_tables(spark, data_dir, ("icustays", "admissions", "patients"))
    return CO.stays_with_admissions(CO.join_stays(t["icustays"], t["admissions"], t["patients"]))


ELIGIBLE_COLUMNS = ("stay_id", "subject_id", "hadm_id", "intime", "outtime", "los", "first_careunit", "last_careunit",
                    "admittime", "dischtime", "discharge_location", "anchor_age", "hospital_expire_flag")


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort: eligible stays of sepsis admissions, one row per stay."""
    c = study_run(spark, data_dir).cohort
    return c.select(*[x for x in ELIGIBLE_COLUMNS if x in c.columns])


def cohort_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays remaining after each eligibility step."""
    r = study_run(spark, data_dir)
    return CO.cohort_exclusions(r.t["icustays"], r.joined, r.cases, r.study.eligibility)


def cohort_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort patients with their numbers of eligible stays and admissions."""
    return CO.cohort_patients(study_run(spark, data_dir).cohort)


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU and hospital length of stay in fractional days, with the sepsis flag."""
    return study_run(spark, data_dir).cohort.select("stay_id", "icu_los_days", "hospital_los_days", "sepsis_flag")


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation window of each cohort stay."""
    r = study_run(spark, data_dir)
    return CO.window_bounds(r.cohort, r.study.window_hours)


def approx_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of cohort patients, stays and admissions (1% relative standard deviation)."""
    c = study_run(spark, data_dir).cohort
    return c.agg(
        F.approx_count_distinct("subject_id", 0.01).alias("approx_patients"),
        F.approx_count_distinct("stay_id", 0.01).alias("approx_stays"),
        F.approx_count_distinct("hadm_id", 0.01).alias("approx_admissions"),
    )


def stay_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stay columns of the study in their fixed order."""
    return study_run(spark, data_dir).demographics


# ---- catalog ------------------------------------------------------------------------------------
def numeric_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item dictionary rows holding numeric measurements."""
    return K.numeric_items(read_table(spark, data_dir, "d_items")).select("itemid", "label", "param_type", "linksto")


def _catalog(spark: SparkSession, data_dir: str, rules: tuple[K.FeatureRule, ...]) -> DataFrame:
    t = load_tables(spark, data_dir, ("d_items", "d_labitems"))
    return K.build_catalog(t, rules)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items mapped to the study's named features, per source."""
    return _catalog(spark, data_dir, K.SEPSIS_RULES)


def ambiguous_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that map to more than one feature of one source."""
    return K.ambiguous_items(_catalog(spark, data_dir, K.SEPSIS_RULES))


def rule_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items matched by each rule, zero included."""
    return K.rule_item_counts(_catalog(spark, data_dir, K.SEPSIS_RULES), K.SEPSIS_RULES)


# A user-supplied rule set: rules are data, not code.
EXAMPLE_CUSTOM_RULES: tuple[K.FeatureRule, ...] = (
    K.FeatureRule("chart", "heart_rate_any", (K.label_contains("heart rate"),)),
    K.FeatureRule("output", "drain_output", (K.label_contains("drain"), K.label_contains("chest tube"))),
    K.FeatureRule("lab", "lactate_exact", (K.label_equals("lactate"),)),
)


def custom_rule_catalog(spark: SparkSession, data_dir: str, rules: tuple[K.FeatureRule, ...] = EXAMPLE_CUSTOM_RULES) -> DataFrame:
    """The feature catalog built from a caller's rule set instead of the preset."""
    return _catalog(spark, data_dir, rules)


def uncatalogued_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric chart and output items seen in events that no rule maps, with event counts."""
    t = load_tables(spark, data_dir, ("d_items", "d_labitems", "chartevents", "outputevents"))
    cat = K.build_catalog(t, K.SEPSIS_RULES)
    return Q.uncatalogued_items(t["chartevents"], "chart", t["d_items"], cat).unionByName(
        Q.uncatalogued_items(t["outputevents"], "output", t["d_items"], cat)
    )


# ---- events -------------------------------------------------------------------------------------
def coerced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows of the three sources in one long form with usable values and times."""
    r = study_run(spark, data_dir)
    parts = [r.coerced(s) for s in r.study.sources]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalogued_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable event rows of catalogued items, tagged with their features."""
    r = study_run(spark, data_dir)
    parts = [r.catalogued(s) for s in r.study.sources]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued values inside each cohort stay's first 24 hours."""
    return study_run(spark, data_dir).window_events.select("stay_id", "source", "feature_name", "itemid", "charttime", "value")


def _source_means(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Window means of one source; the other sources' tables are not opened."""
    study = SEPSIS_STUDY.with_(
        rules=tuple(r for r in SEPSIS_STUDY.rules if r.source == source),
        sources=tuple(s for s in SEPSIS_STUDY.sources if s.name == source),
    )
    return study_run(spark, data_dir, study).long_means.select("stay_id", "feature_name", "mean_value", "n_values")


def chart_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each chart feature over each cohort stay's first 24 hours."""
    return _source_means(spark, data_dir, "chart")


def output_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean urine output per recorded event over each cohort stay's first 24 hours."""
    return _source_means(spark, data_dir, "output")


def lab_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each lab feature over each cohort stay's first 24 hours, matched through the admission."""
    return _source_means(spark, data_dir, "lab")


def feature_long_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window means of the three sources in long form."""
    return study_run(spark, data_dir).long_means.select("stay_id", "source", "feature_name", "mean_value", "n_values")


def feature_source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source that supplies each feature, and the sources it discards."""
    return study_run(spark, data_dir).choice


def feature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot of chosen means (stays with values only), stated as cells."""
    r = study_run(spark, data_dir)
    return FE.feature_cells(r.pivot, r.feature_names)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix over every cohort stay, stated as cells."""
    r = study_run(spark, data_dir)
    return FE.feature_cells(r.matrix, r.feature_names)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with a first-day value per (source, feature), their share, and whether the source is kept."""
    r = study_run(spark, data_dir)
    return FE.feature_coverage(r.long_means, r.choice, r.cohort_size)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th to 95th percentiles of each feature's first-day means across stays."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    p = F.percentile_approx("mean_value", qs, 10_000)
    out = study_run(spark, data_dir).long_means.groupBy("source", "feature_name").agg(
        F.count("*").alias("n_stays"), p.alias("p")
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return out.select("source", "feature_name", "n_stays", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])


def window_feature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and last value of each feature in each stay's first 24 hours."""
    return E.window_extremes(study_run(spark, data_dir).window_events)


def hourly_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature per hour since ICU admission over the first 24 hours."""
    r = study_run(spark, data_dir)
    return E.hourly_means(r.window_events, math.ceil(r.study.window_hours))


MULTI_WINDOW_HOURS: tuple[float, ...] = (6, 12, 24, 48)


def multi_window_means(spark: SparkSession, data_dir: str, hours: tuple[float, ...] = MULTI_WINDOW_HOURS) -> DataFrame:
    """Feature means over several windows from ICU admission, computed in one pass over the events."""
    r = study_run(spark, data_dir)
    return E.multi_window_means(r.longest_window_events(max(hours)), hours)


def shared_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results counted for more than one cohort stay of the same admission."""
    r = study_run(spark, data_dir)
    lab = next(s for s in r.study.sources if s.name == "lab")
    items = r.source_catalog("lab").select("itemid").distinct()
    ev = r.t["labevents"].where(is_present(F.col(lab.value)) & F.col("charttime").isNotNull())
    w = r.windows.select("stay_id", "hadm_id", "window_start", "window_end")
    hits = (
        ev.select("labevent_id", "hadm_id", "itemid", "charttime")
        .join(items, "itemid", "left_semi")
        .join(w, "hadm_id")
        .where((F.col("charttime") >= F.col("window_start")) & (F.col("charttime") <= F.col("window_end")))
    )
    return (
        hits.groupBy("labevent_id")
        .agg(F.min("hadm_id").alias("hadm_id"), F.min("itemid").alias("itemid"), F.min("charttime").alias("charttime"),
             F.count_distinct("stay_id").alias("n_stays"))
        .where(F.col("n_stays") >= 2)
    )


def event_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row of each source accounted for: used, or the first reason it is not."""
    r = study_run(spark, data_dir)
    out = None
    for s in r.study.sources:
        items = r.source_catalog(s.name).select("itemid").distinct()
        part = Q.outcome_counts(r.t[s.table], s, items, r.windows)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_inputs(r: StudyRun):
    """Per source: (source spec, known stay ids, item flags) for the quarantine check."""
    stays = r._small(r.t["icustays"].select("stay_id").where(F.col("stay_id").isNotNull()).distinct())
    flags = {"d_items": r._small(Q.item_numeric_flags(r.t["d_items"])),
             "d_labitems": r._small(Q.item_numeric_flags(r.t["d_labitems"]))}
    return [(s, stays, flags[s.dictionary]) for s in r.study.sources]


def event_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Event rows with a defect and the first defect found, written to a quarantine table and read back.

    ``table`` is a new folder for the table; by default one under the shared root. ``usable_events`` gives the other rows.
    """
    r = study_run(spark, data_dir)
    table = table or fresh_folder(spark, "quarantine")
    parts = [Q.quarantine_rows(Q.quarantine_reasons(r.t[s.table], s, stays, flags), s) for s, stays, flags in quarantine_inputs(r)]
    reduce(DataFrame.unionByName, parts).write.parquet(table)
    return spark.read.parquet(table)


def usable_events(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The rows of one event source that the quarantine leaves, with all their columns."""
    r = study_run(spark, data_dir)
    s, stays, flags = next(x for x in quarantine_inputs(r) if x[0].name == source)
    columns = r.t[s.table].columns
    return Q.quarantine_reasons(r.t[s.table], s, stays, flags).where("reason is null").select(*columns)


# ---- the wide table and cleaning ----------------------------------------------------------------
def study_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay columns joined with the feature matrix, before cleaning, stated as cells."""
    return CL.wide_cells(study_run(spark, data_dir).wide)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of each non-id column of the wide table."""
    return CL.missing_rates(study_run(spark, data_dir).wide)


def dense_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns the missing-value threshold keeps."""
    r = study_run(spark, data_dir)
    return CL.dense_report(r.wide, CL.missing_rates(r.wide), r.study.missing_threshold)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each kept numeric column."""
    return study_run(spark, data_dir).medians_frame(exact=True)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of each kept numeric column from quantile sketches."""
    return study_run(spark, data_dir).medians_frame(exact=False)


def median_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with exact medians, stated as cells of the kept table."""
    return CL.wide_cells(study_run(spark, data_dir).median_imputed(exact=True))


def approx_median_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with approximate medians, stated as cells of the kept table."""
    return CL.wide_cells(study_run(spark, data_dir).median_imputed(exact=False))


def category_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text gaps filled with the text 'null', stated as cells of the kept table."""
    return CL.wide_cells(study_run(spark, data_dir).category_imputed)


# ---- the study ----------------------------------------------------------------------------------
def study_dataset(spark: SparkSession, data_dir: str, root: str | None = None, study: Study = SEPSIS_STUDY) -> DataFrame:
    """Build and write the study dataset (two versioned copies and the summary); returns it as cells."""
    r = study_run(spark, data_dir, study)
    r.write(root or fresh_folder(spark, "study"))
    return CL.wide_cells(r.dataset)


def regression_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study dataset as cells, with gaps of features filled from the stay's other features instead of by medians."""
    return CL.wide_cells(study_run(spark, data_dir, SEPSIS_STUDY.with_(regress_features=True)).dataset)


def imputation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well regression and medians find hidden feature values again: mean squared errors per feature, in squared deviations."""
    r = study_run(spark, data_dir)
    return hidden_value_errors(r.dense, r.dense_features)


def study_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the study, write its output, and return the one-row summary."""
    r = study_run(spark, data_dir)
    r.write(root or fresh_folder(spark, "study"))
    return r.summary


# The study with every main choice changed, to show they are arguments.
STUDY_WITH_ARGUMENTS = SEPSIS_STUDY.with_(
    window_hours=48, eligibility=CO.Eligibility(min_age=16, min_los_days=2.0), missing_threshold=0.5,
    preprocessing_version="v2", filtered_version="v2",
)


def study_with_arguments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The study with a 48-hour window, age 16, stays over two days, threshold 0.5, versions v2."""
    return study_dataset(spark, data_dir, root, STUDY_WITH_ARGUMENTS)


def versioned_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the dataset and summary to versioned folders, read the filtered copy back, as cells."""
    r = study_run(spark, data_dir)
    paths = r.write(root or fresh_folder(spark, "roundtrip"))
    back = V.read_dataset(spark, paths["filtered"], r.dataset.schema)
    return CL.wide_cells(back)


# The smallest end-to-end slice: heart rate from the chart only.
HEART_RATE_STUDY = SEPSIS_STUDY.with_(
    rules=(K.FeatureRule("chart", "heart_rate", (K.label_equals("heart rate"), K.label_equals("hr"))),),
    sources=tuple(s for s in E.STUDY_SOURCES if s.name == "chart"),
)


def first_day_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charted heart rate over the first 24 hours of each eligible sepsis stay."""
    means = study_run(spark, data_dir, HEART_RATE_STUDY).long_means
    return means.where(F.col("feature_name") == "heart_rate").select("stay_id", F.col("mean_value").alias("heart_rate"))


def mortality_risk_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train an in-hospital mortality model on the study dataset and score every cohort stay."""
    return mortality_risk(study_run(spark, data_dir).dataset, seed=seed)


# ---- whole-table checks -------------------------------------------------------------------------
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every source table, repeated rows included."""
    t = load_tables(spark, data_dir)
    out = None
    for n in TABLE_NAMES:
        part = t[n].agg(F.count("*").alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def input_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of every source table."""
    t = load_tables(spark, data_dir)
    out = None
    for n in TABLE_NAMES:
        part = Q.missing_profile(t[n], n)
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the chart event table in a repeatable order."""
    return Q.table_preview(read_table(spark, data_dir, "chartevents"), n)


# ---- further reports ----------------------------------------------------------------------------
def feature_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units recorded per (source, feature) over all usable catalogued events, to expose pooled units.

    A mean that pools Fahrenheit with Celsius, or mg/dL with mmol/L, shows up here as two units of one feature.
    """
    r = study_run(spark, data_dir)
    out = None
    for s in r.study.sources:
        ev = r.t[s.table].where(is_present(F.col(s.value).cast("double")) & F.col(s.time).isNotNull())
        part = (
            ev.select("itemid", "valueuom")
            .join(r.source_catalog(s.name).select("itemid", "feature_name"), "itemid")
            .groupBy("feature_name", F.col("valueuom").alias("unit"))
            .agg(F.count("*").alias("n_events"), F.count_distinct("itemid").alias("n_items"))
            .select(F.lit(s.name).alias("source"), "feature_name", "unit", "n_events", "n_items")
        )
        out = part if out is None else out.unionByName(part)
    return out


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after charting each source's rows are stored: the lateness a streaming job must absorb."""
    from cohortforge.functions.expressions import seconds_between

    r = study_run(spark, data_dir)
    out = None
    for s in r.study.sources:
        hours = seconds_between(F.col(s.time), F.col("storetime")) / F.lit(3600.0)
        ev = r.t[s.table].select(hours.alias("h"))
        part = ev.agg(
            F.count("*").alias("n_rows"),
            F.count("h").alias("n_timed"),
            F.count(F.when(F.col("h") > 24, 1)).alias("n_over_one_day"),
            F.percentile_approx("h", [0.5, 0.95, 0.99], 10_000).alias("q"),
            F.max("h").alias("max_delay_hours"),
        ).select(
            F.lit(s.name).alias("source"), "n_rows", "n_timed", "n_over_one_day",
            F.col("q")[0].alias("p50_delay_hours"), F.col("q")[1].alias("p95_delay_hours"),
            F.col("q")[2].alias("p99_delay_hours"), "max_delay_hours",
        )
        out = part if out is None else out.unionByName(part)
    return out


def stay_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay, how many feature columns have a first-day value before cleaning (0 when none)."""
    r = study_run(spark, data_dir)
    kept = FE.chosen_means(r.long_means, r.choice)
    per = kept.groupBy("stay_id").agg(F.count("*").alias("n_features"), F.sum("n_values").alias("n_values"))
    total = len(r.feature_names)
    return (
        r.cohort.select("stay_id")
        .join(per, "stay_id", "left")
        .select(
            "stay_id",
            F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            (F.coalesce("n_features", F.lit(0)) / F.lit(float(total)) if total else F.lit(None).cast("double")).alias(
                "share_features"
            ),
        )
    )


def cohort_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays, patients and in-hospital deaths per anchor year group."""
    c = study_run(spark, data_dir).cohort
    return c.groupBy("anchor_year_group").agg(
        F.count("*").alias("n_stays"),
        F.count_distinct("subject_id").alias("n_patients"),
        F.count(F.when(F.col("hospital_expire_flag") == 1, 1)).alias("n_deaths"),
        F.avg((F.col("hospital_expire_flag") == 1).cast("double")).alias("death_rate"),
    )


def stay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort stay with the patient's previous cohort stay and the hours between them."""
    return CO.stay_gaps(study_run(spark, data_dir).cohort)


def readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort patients with more than one eligible stay, their counts and the gaps between stays."""
    return CO.readmitted_patients(CO.stay_gaps(study_run(spark, data_dir).cohort))


def feature_value_ranges_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-day means split by recorded unit, for the features whose in-window values carry more than one unit.

    The study's mean pools every unit of a feature (Celsius with Fahrenheit, say); this report
    shows each unit's share of stays and the range of its per-stay means, so the effect of pooling
    can be sized. An unrecorded unit (null) counts as a unit of its own.
    """
    shared_root(spark)
    r = study_run(spark, data_dir)
    parts = [r.in_window(s, extra=("valueuom",)) for s in r.study.sources]
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    per_stay = ev.groupBy("stay_id", "source", "feature_name", F.col("valueuom").alias("unit")).agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_values")
    ).checkpoint()  # read twice below, the events once
    # At most one row per (source, feature) of the rule set, so broadcasting it is bounded by the rules.
    mixed = (
        per_stay.groupBy("source", "feature_name")
        .agg(F.count_distinct(F.struct("unit")).alias("n_units"))
        .where(F.col("n_units") > 1)
    )
    return (
        per_stay.join(F.broadcast(mixed), ["source", "feature_name"])
        .groupBy("source", "feature_name", "n_units", "unit")
        .agg(
            F.count("*").alias("n_stays"),
            F.sum("n_values").alias("n_values"),
            F.avg("mean_value").alias("mean_of_stay_means"),
            F.min("mean_value").alias("min_stay_mean"),
            F.max("mean_value").alias("max_stay_mean"),
        )
    )


def cohort_first_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with only each patient's first eligible stay (earliest ICU admission, then lowest stay id).

    The study keeps every qualifying stay; one stay per patient is the usual alternative when
    rows must be independent.
    """
    c = study_run(spark, data_dir).cohort
    return CO.keep_first(c, "subject_id", ("intime", "stay_id")).select(*[x for x in ELIGIBLE_COLUMNS if x in c.columns])


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, feature), how many first-day values fall below or above their recorded normal range.

    Lab rows carry their own reference range; chart and output values take the normal range of
    their item in the item dictionary. A range counts only when both bounds are numbers. The
    study's means pool normal and abnormal values alike, so this shows how much of each feature
    is abnormal and where a range is missing altogether.
    """
    r = study_run(spark, data_dir)
    lo, hi = F.col("lownormalvalue").cast("double"), F.col("highnormalvalue").cast("double")
    # One row per item: a repeated item id keeps the range that sorts first, known bounds before missing ones.
    best = F.min(F.struct(is_present(lo).alias("has_low"), lo.alias("low"), is_present(hi).alias("has_high"),
                          hi.alias("high")))
    normal = r._small(
        r.t["d_items"].groupBy(F.col("itemid").cast("long").alias("itemid"))
        .agg(best.alias("r"))
        .select("itemid", F.col("r.low").alias("low"), F.col("r.high").alias("high"))
    )
    parts = []
    for s in r.study.sources:
        if "ref_range_lower" in r.t[s.table].columns and "ref_range_upper" in r.t[s.table].columns:
            ev = r.in_window(s, extra=("ref_range_lower", "ref_range_upper")).select(
                "source", "feature_name", "value", F.col("ref_range_lower").alias("low"),
                F.col("ref_range_upper").alias("high"),
            )
        else:
            ev = r.in_window(s).join(normal, "itemid", "left").select("source", "feature_name", "value", "low", "high")
        parts.append(ev)
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    ranged = is_present(F.col("low")) & is_present(F.col("high"))
    return (
        ev.groupBy("source", "feature_name")
        .agg(
            F.count("*").alias("n_values"),
            F.count(F.when(ranged, 1)).alias("n_with_range"),
            F.count(F.when(ranged & (F.col("value") < F.col("low")), 1)).alias("n_below"),
            F.count(F.when(ranged & (F.col("value") > F.col("high")), 1)).alias("n_above"),
        )
        .withColumn(
            "share_outside",
            F.when(F.col("n_with_range") > 0, (F.col("n_below") + F.col("n_above")) / F.col("n_with_range")),
        )
    )


# ---- clinical scores ----------------------------------------------------------------------------
def _coma_scale(r: StudyRun) -> DataFrame:
    return OF.coma_scale(r.cohort, r.windows, r.t["chartevents"], r.t["d_items"])


def first_day_coma_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glasgow Coma Scale of each cohort stay's first 24 hours, from charted text answers that the study's means leave out."""
    return _coma_scale(study_run(spark, data_dir))


def sepsis3_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """SOFA points of each cohort stay's first 24 hours, and whether they reach the two points of Sepsis-3."""
    r = study_run(spark, data_dir)
    pressure = r.source_catalog("chart").where("feature_name = 'mean_arterial_pressure'")
    urine = r.source_catalog("output").where("feature_name = 'urine_output'")
    return OF.sofa_points(r.cohort, r.windows, _coma_scale(r), r.t, pressure, urine)


def kidney_injury_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acute kidney injury in each cohort stay's first seven days, against the patient's own earlier creatinine."""
    r = study_run(spark, data_dir)
    return OF.kidney_injury(r.cohort, r.t["labevents"], r.t["d_labitems"])


def stay_monitoring_episodes(spark: SparkSession, data_dir: str, gap_hours: float = 4) -> DataFrame:
    """Stretches of each ICU stay without a gap of more than ``gap_hours`` between charted readings: what lies between went unmonitored."""
    r = study_run(spark, data_dir)
    (chart,) = [s for s in r.study.sources if s.name == "chart"]
    return M.monitoring_episodes(M.episodes_by_stay(M.stay_readings(r.catalogued(chart), r.t["icustays"]), gap_hours))


# ---- groups of stays ----------------------------------------------------------------------------
# Eligible stays whether or not their admission is a case.
COMPARISON_STUDY = SEPSIS_STUDY.with_(eligibility=CO.Eligibility(require_case=False))


def _with_case_flag(r: StudyRun, stays: DataFrame) -> DataFrame:
    cases = r.cases.select("hadm_id", F.lit(True).alias("is_case"))
    return stays.join(cases, "hadm_id", "left").withColumn("is_case", F.coalesce("is_case", F.lit(False)))


def sepsis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay columns and first-day features of eligible stays with and without sepsis: the study's table of controls."""
    r = study_run(spark, data_dir, COMPARISON_STUDY)
    rows = _with_case_flag(r, r.wide)
    used = [(c, t) for c, t in r.wide.dtypes if c not in (*CL.ID_COLUMNS, "sepsis_flag")]
    texts = [c for c, t in used if t == "string"]
    return G.compare_groups(rows, "is_case", ("sepsis", "other"), [c for c, t in used if t != "string"], texts)


MATCHED_ON = (["anchor_age"], ["gender", "race", "insurance", "admission_type", "admission_location", "first_careunit"])


def _stays_and_pairs(spark: SparkSession, data_dir: str, caliper: float) -> tuple[DataFrame, DataFrame]:
    r = study_run(spark, data_dir, COMPARISON_STUDY)
    stays = _with_case_flag(r, r.cohort)
    return stays, MA.match_pairs(MA.propensity_scores(stays, "is_case", *MATCHED_ON), caliper)


def matched_controls(spark: SparkSession, data_dir: str, caliper: float = 0.02) -> DataFrame:
    """Eligible stays with sepsis, each paired with a like stay of another patient without it, so that outcomes can be compared."""
    return _stays_and_pairs(spark, data_dir, caliper)[1].withColumnRenamed("member", "sepsis").select("stay_id", "sepsis", "score", "matched_stay_id")


def matched_control_balance(spark: SparkSession, data_dir: str, caliper: float = 0.02) -> DataFrame:
    """How far stays with and without sepsis differ in what they are matched on, before and after matching."""
    stays, pairs = _stays_and_pairs(spark, data_dir, caliper)
    return MA.matching_balance(stays, pairs, "is_case", *MATCHED_ON)


def sepsis_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of patients with and without sepsis from their first eligible stay on, with a log-rank test of the difference."""
    r = study_run(spark, data_dir, COMPARISON_STUDY)
    first = _with_case_flag(r, CO.keep_first(r.cohort, "subject_id", ("intime", "stay_id")))
    stays = first.select("subject_id", "intime", F.when(F.col("is_case"), "sepsis").otherwise("other").alias("stay_group"))
    times = SV.follow_up(stays, r.t["admissions"], r.t["patients"])
    return SV.survival_curves(times, ("sepsis", "other"))


def sepsis_phenotypes(spark: SparkSession, data_dir: str, groups: int = 4, seed: int = 42) -> DataFrame:
    """Cohort stays in four clusters by their first-day features, to look for kinds of sepsis that run a different course."""
    r = study_run(spark, data_dir)
    return G.phenotypes(r.dataset, [c for c in r.feature_names if c in r.dataset.columns], groups, seed)


def dataset_version_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What changed, column by column, between the written study dataset and the one written with other arguments."""
    root = root or fresh_folder(spark, "versions")
    written = []
    for study in (SEPSIS_STUDY, STUDY_WITH_ARGUMENTS):
        r = study_run(spark, data_dir, study)
        written.append(V.read_dataset(spark, r.write(root)["filtered"], r.dataset.schema))
        r.close()
    return V.version_changes(*written)
