"""cohortforge: turn hospital records into model-ready ICU cohort datasets on Apache Spark.

The library is a set of DataFrame operators (case finding, cohort selection, feature catalogs,
time-window aggregation, pivoting, sparse-column filtering, imputation and versioned output)
plus a first-24-hours ICU sepsis study preset built from them. See ``cohortforge.plans.study``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
