"""The study: from source tables to a cleaned, versioned, one-row-per-stay dataset.

``Study`` holds every choice as an argument (case definition, feature rules, event sources and
their precedence, window length, eligibility, missing threshold, versions). ``SEPSIS_STUDY`` is the
first-24-hours ICU sepsis preset. ``StudyRun`` evaluates the stages lazily and keeps the ones that
several later stages reuse (the cohort, the long means, the wide table).

Known limits of the preset, kept on purpose: cases come from diagnosis codes and titles only (no
clinical score), every feature is a plain mean without unit handling, the feature rules are loose
(see ``cohortforge.operators.catalog``), and ``hospital_expire_flag`` plus columns known only at
discharge stay in the dataset; drop them before training a model of in-hospital outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.operators import cases as C
from cohortforge.operators import catalog as K
from cohortforge.operators import cleaning as CL
from cohortforge.operators import cohort as CO
from cohortforge.operators import events as E
from cohortforge.operators import features as FE
from cohortforge.operators.regression import impute_by_regression
from cohortforge.operators.sizing import DEFAULT_BROADCAST_ROWS
from cohortforge.session import shared_root
from cohortforge.sources import versioned as V

# The stay columns of the dataset, in output order; absent inputs are skipped.
STAY_COLUMNS: tuple[str, ...] = (
    "stay_id", "subject_id", "hadm_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "race",
    "marital_status", "insurance", "language", "admission_type", "admission_location", "discharge_location",
    "first_careunit", "last_careunit", "icu_los_days", "hospital_los_days", "hospital_expire_flag", "sepsis_flag",
)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("preprocessing_version", T.StringType()),
    T.StructField("filtered_version", T.StringType()),
    T.StructField("sepsis_patients", T.LongType()),
    T.StructField("sepsis_stays", T.LongType()),
    T.StructField("retained_rows", T.LongType()),
    T.StructField("retained_columns", T.LongType()),
    T.StructField("dropped_columns_missing_threshold", T.ArrayType(T.StringType())),
    T.StructField("missing_threshold", T.DoubleType()),
    T.StructField("feature_count_before_filter", T.LongType()),
])


@dataclass(frozen=True)
class Study:
    code_prefixes: tuple[str, ...] = C.SEPSIS_CODE_PREFIXES
    title_terms: tuple[str, ...] = C.SEPSIS_TITLE_TERMS
    rules: tuple[K.FeatureRule, ...] = K.SEPSIS_RULES
    sources: tuple[E.EventSource, ...] = E.STUDY_SOURCES
    source_order: tuple[str, ...] = FE.SOURCE_ORDER
    window_hours: float = 24
    eligibility: CO.Eligibility = field(default_factory=CO.Eligibility)
    missing_threshold: float = 0.70
    preprocessing_version: str = "v1"
    filtered_version: str = "v1"
    categorical_columns: tuple[str, ...] = CL.CATEGORICAL_COLUMNS
    # "feed_all": an item matching two features feeds both; "error": fail and name such items.
    on_ambiguous: str = "feed_all"
    exact_medians: bool = True
    median_accuracy: int = 10_000
    # Fill gaps of features from a stay's other features instead of by medians.
    regress_features: bool = False
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)


SEPSIS_STUDY = Study()


def _fits(df: DataFrame, max_rows: int) -> bool:
    """Persist ``df`` and tell whether it has at most ``max_rows`` rows."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.count() <= max_rows


class StudyRun:
    """Lazily evaluated stages of one study over one set of source tables."""

    def __init__(self, tables: dict[str, DataFrame], study: Study = SEPSIS_STUDY):
        self.t = tables
        self.study = study
        self.spark: SparkSession = getattr(tables, "spark", None) or next(iter(tables.values())).sparkSession
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def close(self) -> None:
        """Release cached stages."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ---- cases and cohort -------------------------------------------------------------------
    @cached_property
    def flagged(self) -> DataFrame:
        s = self.study
        return C.flag_diagnoses(self.t["diagnoses_icd"], self.t["d_icd_diagnoses"], s.code_prefixes, s.title_terms)

    @cached_property
    def cases(self) -> DataFrame:
        return C.case_admissions(self.flagged)

    @cached_property
    def joined(self) -> DataFrame:
        return CO.join_stays(self.t["icustays"], self.t["admissions"], self.t["patients"])

    @cached_property
    def cohort(self) -> DataFrame:
        """Eligible stays, one row per stay, with the derived duration columns; persisted."""
        # Tables read from text keep these times as text until eligibility is known.
        text = tuple(f.name for f in self.joined.schema if f.name in CO.COHORT_TIME_COLUMNS and f.dataType.typeName() == "string")
        c = CO.select_cohort(self.joined, self.cases, self.study.eligibility, text)
        return self._keep(c.withColumns(CO.duration_columns()))

    @cached_property
    def cohort_size(self) -> int:
        return self.cohort.count()

    @cached_property
    def windows(self) -> DataFrame:
        w = CO.window_bounds(self.cohort, self.study.window_hours)
        return self._small(w)

    def _small(self, df: DataFrame) -> DataFrame:
        """``df`` marked for broadcast when a count shows it small; otherwise left to a shuffle join."""
        df = self._keep(df)
        return F.broadcast(df) if _fits(df, self.study.broadcast_rows) else df

    # ---- catalog and events -----------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        cat = K.build_catalog(self.t, self.study.rules, self.study.sources)
        if self.study.on_ambiguous == "error":
            K.check_unambiguous(cat)
        return self._keep(cat)

    @cached_property
    def catalog_fits(self) -> bool:
        return _fits(self.catalog, self.study.broadcast_rows)

    def source_catalog(self, source: str) -> DataFrame:
        """The catalog rows of one source, broadcast when one bounded count showed the catalog small."""
        rows = self.catalog.where(F.col("source") == source)
        return F.broadcast(rows) if self.catalog_fits else rows

    def coerced(self, src: E.EventSource, extra: tuple[str, ...] = ()) -> DataFrame:
        return E.coerce_events(self.t[src.table], src, extra)

    def catalogued(self, src: E.EventSource, extra: tuple[str, ...] = ()) -> DataFrame:
        return E.catalogued_events(self.coerced(src, extra), self.source_catalog(src.name), src.name, extra)

    def in_window(self, src: E.EventSource, windows: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        w = self.windows if windows is None else windows
        return E.window_events(self.catalogued(src, extra), w, src, extra)

    @cached_property
    def window_events(self) -> DataFrame:
        parts = [self.in_window(s) for s in self.study.sources]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def long_means(self) -> DataFrame:
        """Window means per (stay, source, feature); checkpointed so later stages never rescan the events."""
        shared_root(self.spark)
        return E.window_means(self.window_events).checkpoint(eager=True)

    def longest_window_events(self, hours: float) -> DataFrame:
        """In-window rows for a window of ``hours`` (for multi-window reports)."""
        w = self._small(CO.window_bounds(self.cohort, hours))
        parts = [self.in_window(s, w) for s in self.study.sources]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---- features ---------------------------------------------------------------------------
    @cached_property
    def choice(self) -> DataFrame:
        return self._keep(FE.source_choice(self.long_means, self.study.source_order))

    @cached_property
    def feature_names(self) -> list[str]:
        return FE.feature_order(self.choice, self.study.source_order)

    @cached_property
    def pivot(self) -> DataFrame:
        return FE.pivot_features(FE.chosen_means(self.long_means, self.choice), self.feature_names)

    @cached_property
    def matrix(self) -> DataFrame:
        return FE.feature_matrix(self.cohort, self.pivot)

    # ---- the wide table and cleaning --------------------------------------------------------
    @cached_property
    def demographics(self) -> DataFrame:
        return self.cohort.select(*[c for c in STAY_COLUMNS if c in self.cohort.columns])

    @cached_property
    def wide(self) -> DataFrame:
        w = self.demographics.join(self.pivot, "stay_id", "left")
        return self._keep(w.select(*self.demographics.columns, *self.feature_names))

    @cached_property
    def rates(self) -> dict[str, float | None]:
        """Missing share per non-id column; one aggregate row, bounded by the column count."""
        row = CL.missing_rate_row(self.wide).collect()[0].asDict()
        return row

    @cached_property
    def kept_columns(self) -> list[str]:
        return CL.dense_columns(self.wide, self.rates, self.study.missing_threshold)

    @cached_property
    def dropped_columns(self) -> list[str]:
        kept = set(self.kept_columns)
        return [c for c in self.wide.columns if c not in kept]

    @cached_property
    def dense(self) -> DataFrame:
        return self.wide.select(*[F.col(f"`{c}`") for c in self.kept_columns])

    @cached_property
    def text_columns(self) -> list[str]:
        return CL.text_columns(self.dense, CL.ID_COLUMNS, self.study.categorical_columns)

    @cached_property
    def numeric_columns(self) -> list[str]:
        return CL.numeric_columns(self.dense, CL.ID_COLUMNS, self.study.categorical_columns)

    def medians_frame(self, exact: bool | None = None) -> DataFrame:
        exact = self.study.exact_medians if exact is None else exact
        if not exact:
            return CL.approx_medians(self.dense, self.numeric_columns, self.study.median_accuracy)
        return CL.exact_medians(self.dense, self.numeric_columns, self.study.median_accuracy, n_rows=self.cohort_size)

    def medians(self, exact: bool | None = None) -> dict[str, float | None]:
        """Fill value per numeric column; one value per column, so the collect is bounded."""
        return {r.column_name: r.median_value for r in self.medians_frame(exact).collect()}

    @cached_property
    def gapped(self) -> set[str]:
        return {c for c in self.numeric_columns if (self.rates.get(c) or 0) > 0}

    def median_imputed(self, exact: bool | None = None) -> DataFrame:
        return CL.impute_numeric(self.dense, self.medians(exact), self.gapped)

    @cached_property
    def category_imputed(self) -> DataFrame:
        return CL.impute_text(self.dense, self.text_columns)

    @cached_property
    def dense_features(self) -> list[str]:
        return [c for c in self.feature_names if c in self.kept_columns]

    def regression_imputed(self) -> DataFrame:
        """Gaps of features predicted from the stay's other features, those of other numeric columns as medians."""
        features = [c for c in self.dense_features if c in self.gapped]
        medians = {c: m for c, m in self.medians().items() if c not in features}
        filled = impute_by_regression(CL.impute_numeric(self.dense, medians, self.gapped), self.dense_features)
        return filled.select(*[F.col(CL.quoted(c)) for c in self.kept_columns])

    @cached_property
    def dataset(self) -> DataFrame:
        """The cleaned dataset: dense columns, text gaps as 'null', numeric gaps as exact medians or, if the study says so, by regression."""
        numeric = self.regression_imputed() if self.study.regress_features else self.median_imputed()
        return self._keep(CL.impute_text(numeric, self.text_columns))

    @cached_property
    def summary(self) -> DataFrame:
        s = self.study
        counts = self.cohort.agg(
            F.count_distinct("subject_id").alias("p"), F.count_distinct("stay_id").alias("s"), F.count("*").alias("n")
        ).collect()[0]
        row = (
            s.preprocessing_version, s.filtered_version, int(counts.p), int(counts.s), int(counts.n),
            len(self.dataset.columns), list(self.dropped_columns), float(s.missing_threshold), len(self.feature_names),
        )
        return self.spark.createDataFrame([row], SUMMARY_SCHEMA)

    def write(self, root: str) -> dict[str, str]:
        """Write both versioned copies and the summary under ``root``."""
        s = self.study
        return V.write_study_output(self.dataset, self.summary, root, s.preprocessing_version, s.filtered_version)


def run_study(spark: SparkSession, data_dir: str, root: str, study: Study = SEPSIS_STUDY,
              tables: dict[str, DataFrame] | None = None) -> StudyRun:
    """One entry point: read the sources in ``data_dir``, build the dataset and write it under ``root``."""
    from cohortforge.sources.tables import load_tables

    run = StudyRun(tables or load_tables(spark, data_dir), study)
    run.write(root)
    return run
