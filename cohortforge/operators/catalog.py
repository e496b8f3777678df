"""Feature catalogs: which dictionary items measure which named feature.

A rule names a source (chart, output or lab), a feature and a list of regular expressions. An item
belongs to the feature when its label matches any of the expressions, searched anywhere in the
label with case ignored (ASCII letters only; no Unicode folding, no trimming). Rules are data:
pass any tuple of ``FeatureRule`` to the functions here.

Matching is a projection, not a join: each rule becomes one ``rlike`` test with a constant
pattern, so the dictionary is read once and every pattern is compiled once per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.operators.events import STUDY_SOURCES, EventSource


@dataclass(frozen=True)
class FeatureRule:
    source: str
    feature: str
    patterns: tuple[str, ...]

    @property
    def regex(self) -> str:
        return "(?i)" + "|".join(f"(?:{p})" for p in self.patterns)


def label_equals(text: str) -> str:
    """Pattern for a label that is exactly ``text`` (case ignored)."""
    return r"^\Q" + text + r"\E$"


def label_contains(*texts: str) -> str:
    """Pattern for a label that contains the texts, one after another (case ignored)."""
    return ".*".join(r"\Q" + text + r"\E" for text in texts)


def _rules(source: str, table: dict[str, tuple[list, list]]) -> tuple[FeatureRule, ...]:
    """A rule per feature from the labels it equals and the texts (or texts in order) that its labels contain."""
    contains = lambda t: label_contains(*([t] if isinstance(t, str) else t))
    return tuple(FeatureRule(source, f, (*map(label_equals, whole), *map(contains, parts))) for f, (whole, parts) in table.items())


# First-day sepsis study rules, per event source: feature -> (labels it equals, texts its labels contain).
# Their looseness is kept on purpose: Celsius and Fahrenheit temperatures pool, "APACHE III"
# matches APACHE II, "Lactate Dehydrogenase" matches lactate, "Platelet Count" matches nothing,
# "ABP" feeds both pressures, every SAPS label also matches "APS" and every PaCO2 label "co2".
SEPSIS_CHART_LABELS = {
    "heart_rate": (["heart rate", "hr"], []),
    "systolic_bp": (["arterial blood pressure systolic", "abp", "abps"], ["systolic blood pressure"]),
    "diastolic_bp": (["arterial blood pressure diastolic", "abp", "abpd"], ["diastolic blood pressure"]),
    "mean_arterial_pressure": (["map"], ["mean arterial pressure", "arterial blood pressure mean"]),
    "respiratory_rate": (["rr"], ["respiratory rate"]),
    "oxygen_saturation": (["spo2", "o2 saturation"], ["oxygen saturation"]),
    "temperature": (["temp"], ["temperature"]),
    "glucose": (["glucose"], ["finger stick glucose"]),
    "sofa_score": (["sofa score"], []),
    "apache_ii_score": ([], ["apache ii"]),
    "apache_iv_score": ([], ["apache iv", "apacheiv", "aps"]),
    "saps_score": ([], ["saps"]),
}
SEPSIS_LAB_LABELS = {
    "lactate": ([], ["lactate"]),
    "creatinine": ([], ["creatinine"]),
    "bilirubin_total": ([], ["total bilirubin", ("bilirubin", "total")]),
    "hemoglobin": (["hemoglobin", "hgb"], []),
    "hematocrit": (["hematocrit", "hct"], []),
    "platelets": ([], ["platelets"]),
    "wbc": (["wbc"], ["white blood cell"]),
    "sodium": (["sodium"], []),
    "potassium": (["potassium"], []),
    "chloride": (["chloride"], []),
    "bicarbonate": ([], ["bicarbonate", "co2"]),
    "anion_gap": ([], ["anion gap"]),
    "glucose": (["glucose"], []),
    "bun": (["bun"], ["blood urea nitrogen"]),
    "albumin": (["albumin"], []),
    "ast": (["ast"], ["aspartate aminotransferase"]),
    "alt": (["alt"], ["alanine aminotransferase"]),
    "inr": (["inr"], ["international normalized ratio"]),
    "pt": (["pt"], ["prothrombin time"]),
    "ptt": (["ptt"], ["partial thromboplastin time"]),
    "calcium": (["calcium"], []),
    "magnesium": (["magnesium"], []),
    "phosphate": ([], ["phosphate"]),
    "ph": (["ph"], []),
    "paco2": ([], ["paco2", "co2 arterial"]),
    "pao2": ([], ["pao2"]),
    "base_excess": ([], ["base excess"]),
}
SEPSIS_OUTPUT_LABELS = {
    "urine_output": ([], ["urine", "void", "foley", "condom cath", "straight cath", "suprapubic", "nephrostomy"]),
}

SEPSIS_RULES: tuple[FeatureRule, ...] = (
    _rules("chart", SEPSIS_CHART_LABELS) + _rules("lab", SEPSIS_LAB_LABELS) + _rules("output", SEPSIS_OUTPUT_LABELS)
)

CATALOG_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [("source", T.StringType()), ("itemid", T.LongType()),
                                      ("feature_name", T.StringType()), ("label", T.StringType())]]
)


def numeric_items(dictionary: DataFrame) -> DataFrame:
    """Rows whose param_type contains 'numeric' in any case; a dictionary without that column keeps all rows."""
    if "param_type" not in dictionary.columns:
        return dictionary
    return dictionary.where(F.coalesce(F.lower(F.col("param_type")).contains("numeric"), F.lit(False)))


def match_items(dictionary: DataFrame, rules: tuple[FeatureRule, ...], source: str, label: str = "label") -> DataFrame:
    """(source, itemid, feature_name, label) for every numeric item whose ``label`` column matches a rule of ``source``."""
    mine = [r for r in rules if r.source == source]
    items = numeric_items(dictionary)
    if not mine:
        return items.sparkSession.createDataFrame([], CATALOG_SCHEMA)
    text = F.col(label)
    hits = F.array_compact(F.array(*[F.when(text.rlike(r.regex), F.lit(r.feature)) for r in mine]))
    return (
        items.select("itemid", text.alias("label"), F.explode(hits).alias("feature_name"))
        .groupBy("itemid", "feature_name")
        .agg(F.min("label").alias("label"))
        .select(F.lit(source).alias("source"), "itemid", "feature_name", "label")
    )


def build_catalog(tables: Mapping[str, DataFrame], rules: tuple[FeatureRule, ...] = SEPSIS_RULES,
                  sources: tuple[EventSource, ...] = STUDY_SOURCES) -> DataFrame:
    """One catalog for all sources that have rules; only those sources' dictionaries are opened."""
    used = {r.source for r in rules}
    parts = [match_items(tables[s.dictionary], rules, s.name, s.label) for s in sources if s.name in used]
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame([], CATALOG_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def ambiguous_items(catalog: DataFrame) -> DataFrame:
    """Items mapped to two or more features of one source."""
    return (
        catalog.groupBy("source", "itemid")
        .agg(
            F.min("label").alias("label"),
            F.count("*").alias("n_features"),
            F.array_sort(F.collect_list("feature_name")).alias("feature_names"),
        )
        .where(F.col("n_features") >= 2)
    )


class AmbiguousItemsError(ValueError):
    """Raised by the strict option when an item maps to more than one feature."""


def check_unambiguous(catalog: DataFrame) -> None:
    """Fail, naming every such item, when any item maps to two features of one source."""
    bad = ambiguous_items(catalog).orderBy("source", "itemid").collect()
    if bad:
        names = "; ".join(f"{r.source} {r.itemid} '{r.label}' -> {', '.join(r.feature_names)}" for r in bad)
        raise AmbiguousItemsError(f"items map to more than one feature: {names}")


def rules_frame(spark: SparkSession, rules: tuple[FeatureRule, ...]) -> DataFrame:
    return spark.createDataFrame([(r.source, r.feature) for r in rules], "source string, feature_name string")


def rule_item_counts(catalog: DataFrame, rules: tuple[FeatureRule, ...]) -> DataFrame:
    """Items matched per rule, zero for rules that match nothing."""
    counts = catalog.groupBy("source", "feature_name").agg(F.count_distinct("itemid").alias("n_items"))
    return (
        rules_frame(catalog.sparkSession, rules)
        .join(counts, ["source", "feature_name"], "left")
        .select("source", "feature_name", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"))
    )
