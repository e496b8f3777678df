"""Case finding: which admissions carry a diagnosis of the condition under study.

A diagnosis row marks a case when its normalised code starts with one of the code prefixes, or
when its dictionary title, lower-cased, contains one of the title terms. The prefix test ignores
the code version and the diagnosis priority, so a secondary diagnosis counts like a principal one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import normalize_code

# Sepsis case definition: ICD-9 and ICD-10 code prefixes (septicemia 038, severe sepsis 99591/99592,
# septic shock 78552, A40/A41 sepsis families, R6520/R6521 severe sepsis) and title terms.
SEPSIS_CODE_PREFIXES: tuple[str, ...] = ("038", "99591", "99592", "78552", "A40", "A41", "R6520", "R6521")
SEPSIS_TITLE_TERMS: tuple[str, ...] = ("sepsis", "septicemia", "septic shock")


def matched_prefix(normalized: Column, prefixes: tuple[str, ...]) -> Column:
    """The first prefix the normalised code starts with, else null.

    One pattern holds all prefixes, as Spark would normalise the code again for each separate test.
    """
    if not prefixes:
        return F.lit(None).cast("string")
    pattern = "^(" + "|".join(re.escape(p) for p in prefixes) + ")"
    return F.when(normalized.rlike(pattern), F.regexp_extract(normalized, pattern, 1))


def matched_term(title: Column, terms: tuple[str, ...]) -> Column:
    """The first term, in the given order, that the lower-cased title contains, else null."""
    low = F.lower(title)
    return F.coalesce(*[F.when(low.contains(t), F.lit(t)) for t in terms], F.lit(None).cast("string"))


def normalized_codes(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.select("hadm_id", "seq_num", "icd_code", normalize_code(F.col("icd_code")).alias("normalized_code"))


def code_prefix_matches(diagnoses: DataFrame, prefixes: tuple[str, ...] = SEPSIS_CODE_PREFIXES) -> DataFrame:
    norm = normalize_code(F.col("icd_code"))
    return (
        diagnoses.select("hadm_id", "seq_num", "icd_code", norm.alias("normalized_code"))
        .withColumn("matched_prefix", matched_prefix(F.col("normalized_code"), prefixes))
        .where(F.col("matched_prefix").isNotNull())
    )


def title_matches(dictionary: DataFrame, terms: tuple[str, ...] = SEPSIS_TITLE_TERMS) -> DataFrame:
    return (
        dictionary.select("icd_code", "icd_version", "long_title")
        .withColumn("matched_term", matched_term(F.col("long_title"), terms))
        .where(F.col("matched_term").isNotNull())
    )


def flag_diagnoses(
    diagnoses: DataFrame,
    dictionary: DataFrame,
    prefixes: tuple[str, ...] = SEPSIS_CODE_PREFIXES,
    terms: tuple[str, ...] = SEPSIS_TITLE_TERMS,
) -> DataFrame:
    """Every diagnosis row with its title and the by_code / by_title / is_case flags.

    The title comes from the dictionary row with the same raw code and version; SQL equality
    means a null code or version finds no title. The dictionary is a fixed-size code list, so the
    planner broadcasts it when its file statistics are under the broadcast threshold and falls
    back to a sort-merge join otherwise.
    """
    by_title = matched_term(F.col("long_title"), terms).isNotNull()
    titles = dictionary.select("icd_code", "icd_version", "long_title").distinct().withColumn("by_title", by_title)
    joined = diagnoses.select("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version").join(
        titles, ["icd_code", "icd_version"], "left"
    )
    by_code = matched_prefix(normalize_code(F.col("icd_code")), prefixes).isNotNull()
    return joined.select(
        "subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "long_title",
        by_code.alias("by_code"), F.coalesce("by_title", F.lit(False)).alias("by_title"),
    ).withColumn("is_case", F.col("by_code") | F.col("by_title"))


def case_admissions(flagged: DataFrame) -> DataFrame:
    """Distinct admissions with at least one case-marking diagnosis."""
    return flagged.where(F.col("is_case") & F.col("hadm_id").isNotNull()).select("hadm_id").distinct()


def case_match_breakdown(flagged: DataFrame) -> DataFrame:
    """Case admissions counted by how they qualify: code only, title only, or both."""
    per_adm = (
        flagged.where(F.col("is_case") & F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.max("by_code").alias("c"), F.max("by_title").alias("t"))
    )
    counts = per_adm.agg(
        F.count(F.when(F.col("c") & ~F.col("t"), 1)).alias("code_only"),
        F.count(F.when(~F.col("c") & F.col("t"), 1)).alias("title_only"),
        F.count(F.when(F.col("c") & F.col("t"), 1)).alias("both"),
    )
    return counts.select(
        F.expr("stack(3, 'code_only', code_only, 'title_only', title_only, 'both', both) as (match_kind, n_admissions)")
    ).select("match_kind", F.col("n_admissions").cast("long"))


def case_evidence(flagged: DataFrame) -> DataFrame:
    """Per case admission: the distinct normalised codes and titles that made it a case.

    The sets hold distinct values only, so their size is bounded by the code dictionary however many
    diagnosis rows an admission has, and they are merged partially on the map side.
    """
    return (
        flagged.where(F.col("is_case") & F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(
            F.array_sort(F.collect_set(normalize_code(F.col("icd_code")))).alias("evidence_codes"),
            F.array_sort(F.collect_set("long_title")).alias("evidence_titles"),
            F.min("seq_num").alias("first_seq_num"),
        )
    )
