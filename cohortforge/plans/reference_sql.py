"""Reference SQL (DuckDB dialect) for reports whose result plain SQL states exactly.

Each constant computes one report over views named after the source tables; the tests run it
with DuckDB on the same Parquet files and compare the result with the Spark job's. The SQL is
written independently of the Spark code: joins, filters and window functions, no shared logic
beyond the study's parameters (code prefixes, title terms and feature rules, which are data).
"""

from __future__ import annotations

from cohortforge.operators.catalog import SEPSIS_RULES, FeatureRule
from cohortforge.operators.cases import SEPSIS_CODE_PREFIXES, SEPSIS_TITLE_TERMS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _rules_values(rules: tuple[FeatureRule, ...]) -> str:
    rows = ", ".join(
        f"({_lit(r.source)}, {_lit(r.feature)}, {_lit('|'.join(f'(?:{p})' for p in r.patterns))})" for r in rules
    )
    return f"rules(source, feature_name, pattern) AS (VALUES {rows})"


NORM = "upper(regexp_replace(coalesce({c}, ''), '[^A-Za-z0-9]', '', 'g'))"
PREFIX_CASE = "CASE " + " ".join(f"WHEN starts_with({{n}}, {_lit(p)}) THEN {_lit(p)}" for p in SEPSIS_CODE_PREFIXES) + " END"
TERM_CASE = "CASE " + " ".join(f"WHEN contains(lower({{t}}), {_lit(t)}) THEN {_lit(t)}" for t in SEPSIS_TITLE_TERMS) + " END"

FLAGGED_CTE = f"""
flagged AS (
  SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, t.long_title,
         ({PREFIX_CASE.format(n=NORM.format(c='d.icd_code'))}) IS NOT NULL AS by_code,
         coalesce(({TERM_CASE.format(t='t.long_title')}) IS NOT NULL, false) AS by_title
  FROM diagnoses_icd d
  LEFT JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM d_icd_diagnoses) t
    ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
),
flags AS (SELECT *, by_code OR by_title AS is_case FROM flagged),
cases AS (SELECT DISTINCT hadm_id FROM flags WHERE is_case AND hadm_id IS NOT NULL)"""

COHORT_CTE = FLAGGED_CTE + """,
joined AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.first_careunit, s.last_careunit, s.intime, s.outtime, s.los,
         a.admittime, a.dischtime, a.discharge_location, a.hospital_expire_flag, a.race, a.marital_status,
         a.insurance, a.language, a.admission_type, a.admission_location,
         p.gender, p.anchor_age, p.anchor_year, p.anchor_year_group
  FROM (SELECT DISTINCT subject_id, hadm_id, stay_id, first_careunit, last_careunit, intime, outtime, los FROM icustays) s
  JOIN (SELECT DISTINCT subject_id, hadm_id, admittime, dischtime, discharge_location, hospital_expire_flag, race,
               marital_status, insurance, language, admission_type, admission_location FROM admissions) a
    ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  LEFT JOIN (SELECT DISTINCT subject_id, gender, anchor_age, anchor_year, anchor_year_group FROM patients) p
    ON s.subject_id = p.subject_id
),
cohort AS (
  SELECT * FROM joined
  WHERE hadm_id IN (SELECT hadm_id FROM cases) AND anchor_age >= 18 AND los > 1 AND NOT isnan(los)
    AND dischtime IS NOT NULL AND discharge_location IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY los ASC NULLS LAST, last_careunit ASC NULLS LAST,
          outtime ASC NULLS LAST, first_careunit ASC NULLS LAST, intime ASC NULLS LAST, hadm_id, subject_id) = 1
),
windows AS (SELECT stay_id, hadm_id, intime AS window_start, intime + INTERVAL 24 HOUR AS window_end FROM cohort)"""


def catalog_cte(rules: tuple[FeatureRule, ...] = SEPSIS_RULES) -> str:
    return _rules_values(rules) + """,
dict_rows AS (
  SELECT itemid, label, 'items' AS dict FROM d_items WHERE contains(lower(param_type), 'numeric')
  UNION ALL SELECT itemid, label, 'labitems' FROM d_labitems
),
catalog AS (
  SELECT r.source, d.itemid, r.feature_name, min(d.label) AS label
  FROM rules r JOIN dict_rows d
    ON d.dict = CASE WHEN r.source = 'lab' THEN 'labitems' ELSE 'items' END AND regexp_matches(d.label, r.pattern, 'i')
  GROUP BY r.source, d.itemid, r.feature_name
)"""


EVENTS_CTE = """
ev AS (
  SELECT 'chart' AS source, stay_id AS key_id, charttime, itemid, valuenum AS value FROM chartevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
  UNION ALL
  SELECT 'output', stay_id, charttime, itemid, value FROM outputevents
    WHERE value IS NOT NULL AND NOT isnan(value) AND charttime IS NOT NULL
  UNION ALL
  SELECT 'lab', hadm_id, charttime, itemid, valuenum FROM labevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
),
cat_ev AS (
  SELECT e.source, e.key_id, e.charttime, e.itemid, c.feature_name, e.value
  FROM ev e JOIN catalog c ON e.source = c.source AND e.itemid = c.itemid
),
win_ev AS (
  SELECT w.stay_id, e.source, e.feature_name, e.itemid, e.charttime, e.value, w.window_start
  FROM cat_ev e JOIN windows w ON e.key_id = w.stay_id
  WHERE e.source <> 'lab' AND e.charttime BETWEEN w.window_start AND w.window_end
  UNION ALL
  SELECT w.stay_id, e.source, e.feature_name, e.itemid, e.charttime, e.value, w.window_start
  FROM cat_ev e JOIN windows w ON e.key_id = w.hadm_id
  WHERE e.source = 'lab' AND e.charttime BETWEEN w.window_start AND w.window_end
),
long_means AS (
  SELECT stay_id, source, feature_name, avg(value) AS mean_value, count(value) AS n_values
  FROM win_ev GROUP BY stay_id, source, feature_name
),
choice AS (
  SELECT feature_name,
         CASE WHEN bool_or(source = 'chart') THEN 'chart' WHEN bool_or(source = 'output') THEN 'output' ELSE 'lab' END AS chosen_source,
         list_sort(list(DISTINCT source)) AS all_sources
  FROM long_means GROUP BY feature_name
)"""

STUDY_CTE = "WITH " + COHORT_CTE + ",\n" + catalog_cte() + "," + EVENTS_CTE


NORMALIZED_CODES = f"SELECT hadm_id, seq_num, icd_code, {NORM.format(c='icd_code')} AS normalized_code FROM diagnoses_icd"

CODE_PREFIX_MATCHES = f"""
SELECT * FROM (
  SELECT hadm_id, seq_num, icd_code, {NORM.format(c='icd_code')} AS normalized_code,
         {PREFIX_CASE.format(n=NORM.format(c='icd_code'))} AS matched_prefix
  FROM diagnoses_icd) WHERE matched_prefix IS NOT NULL"""

TITLE_MATCHES = f"""
SELECT * FROM (SELECT icd_code, icd_version, long_title, {TERM_CASE.format(t='long_title')} AS matched_term FROM d_icd_diagnoses)
WHERE matched_term IS NOT NULL"""

FLAGGED_DIAGNOSES = "WITH " + FLAGGED_CTE + """
SELECT subject_id, hadm_id, seq_num, icd_code, icd_version, long_title, by_code, by_title, is_case FROM flags"""

CASE_ADMISSIONS = "WITH " + FLAGGED_CTE + "\nSELECT hadm_id FROM cases"

CASE_MATCH_BREAKDOWN = "WITH " + FLAGGED_CTE + """,
per AS (SELECT hadm_id, bool_or(by_code) AS c, bool_or(by_title) AS t FROM flags WHERE is_case AND hadm_id IS NOT NULL GROUP BY hadm_id),
kinds(match_kind) AS (VALUES ('code_only'), ('title_only'), ('both'))
SELECT k.match_kind, count(p.hadm_id) AS n_admissions
FROM kinds k LEFT JOIN per p ON k.match_kind = CASE WHEN p.c AND p.t THEN 'both' WHEN p.c THEN 'code_only' ELSE 'title_only' END
GROUP BY k.match_kind"""

CASE_EVIDENCE = "WITH " + FLAGGED_CTE + f"""
SELECT hadm_id, list_sort(list(DISTINCT {NORM.format(c='icd_code')})) AS evidence_codes,
       coalesce(list_sort(list(DISTINCT long_title) FILTER (WHERE long_title IS NOT NULL)), []) AS evidence_titles,
       min(seq_num) AS first_seq_num
FROM flags WHERE is_case AND hadm_id IS NOT NULL GROUP BY hadm_id"""

STAYS_WITH_ADMISSIONS = "WITH " + COHORT_CTE + """
SELECT DISTINCT stay_id, subject_id, hadm_id, intime, los, last_careunit, admittime, dischtime, discharge_location, anchor_age
FROM joined"""

DEDUPLICATED_STAYS = """
SELECT subject_id, hadm_id, stay_id, first_careunit, last_careunit, intime, outtime, los FROM icustays
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY los ASC NULLS LAST, last_careunit ASC NULLS LAST,
        outtime ASC NULLS LAST, first_careunit ASC NULLS LAST, intime ASC NULLS LAST, hadm_id ASC NULLS LAST,
        subject_id ASC NULLS LAST) = 1"""

ELIGIBLE_COHORT = "WITH " + COHORT_CTE + """
SELECT stay_id, subject_id, hadm_id, intime, outtime, los, first_careunit, last_careunit, admittime, dischtime,
       discharge_location, anchor_age, hospital_expire_flag FROM cohort"""

COHORT_PATIENTS = "WITH " + COHORT_CTE + """
SELECT subject_id, count(DISTINCT stay_id) AS n_stays, count(DISTINCT hadm_id) AS n_admissions FROM cohort GROUP BY subject_id"""

STAY_DURATIONS = "WITH " + COHORT_CTE + """
SELECT stay_id, los AS icu_los_days, (epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0 AS hospital_los_days,
       CAST(1 AS BIGINT) AS sepsis_flag FROM cohort"""

WINDOW_BOUNDS = "WITH " + COHORT_CTE + "\nSELECT stay_id, hadm_id, window_start, window_end FROM windows"

COHORT_EXCLUSIONS = "WITH " + COHORT_CTE + """,
marked AS (
  SELECT stay_id,
    bool_or(hadm_id IN (SELECT hadm_id FROM cases)) AS s3,
    bool_or(hadm_id IN (SELECT hadm_id FROM cases) AND coalesce(anchor_age >= 18, false)) AS s4,
    bool_or(hadm_id IN (SELECT hadm_id FROM cases) AND coalesce(anchor_age >= 18, false)
            AND coalesce(los > 1 AND NOT isnan(los), false)) AS s5,
    bool_or(hadm_id IN (SELECT hadm_id FROM cases) AND coalesce(anchor_age >= 18, false)
            AND coalesce(los > 1 AND NOT isnan(los), false) AND dischtime IS NOT NULL) AS s6,
    bool_or(hadm_id IN (SELECT hadm_id FROM cases) AND coalesce(anchor_age >= 18, false)
            AND coalesce(los > 1 AND NOT isnan(los), false) AND dischtime IS NOT NULL AND discharge_location IS NOT NULL) AS s7
  FROM joined GROUP BY stay_id
),
counts AS (
  SELECT 1 AS step, 'all_stays' AS criterion, (SELECT count(DISTINCT stay_id) FROM icustays) AS n_stays
  UNION ALL SELECT 2, 'admission_match', count(*) FROM marked
  UNION ALL SELECT 3, 'case_admission', count(*) FILTER (WHERE s3) FROM marked
  UNION ALL SELECT 4, 'adult', count(*) FILTER (WHERE s4) FROM marked
  UNION ALL SELECT 5, 'longer_than_one_day', count(*) FILTER (WHERE s5) FROM marked
  UNION ALL SELECT 6, 'discharge_time', count(*) FILTER (WHERE s6) FROM marked
  UNION ALL SELECT 7, 'discharge_location', count(*) FILTER (WHERE s7) FROM marked
)
SELECT step, criterion, n_stays, coalesce(lag(n_stays) OVER (ORDER BY step) - n_stays, 0) AS n_removed FROM counts"""

NUMERIC_ITEMS = "SELECT itemid, label, param_type, linksto FROM d_items WHERE contains(lower(param_type), 'numeric')"

FEATURE_CATALOG = "WITH " + catalog_cte() + "\nSELECT source, itemid, feature_name, label FROM catalog"

AMBIGUOUS_ITEMS = "WITH " + catalog_cte() + """
SELECT source, itemid, min(label) AS label, count(*) AS n_features, list_sort(list(feature_name)) AS feature_names
FROM catalog GROUP BY source, itemid HAVING count(*) >= 2"""

RULE_ITEM_COUNTS = "WITH " + catalog_cte() + """
SELECT r.source, r.feature_name, count(DISTINCT c.itemid) AS n_items
FROM rules r LEFT JOIN catalog c ON r.source = c.source AND r.feature_name = c.feature_name
GROUP BY r.source, r.feature_name"""

UNCATALOGUED_ITEMS = "WITH " + catalog_cte() + """,
seen AS (
  SELECT 'chart' AS source, itemid, count(*) AS n_events FROM chartevents GROUP BY itemid
  UNION ALL SELECT 'output', itemid, count(*) FROM outputevents GROUP BY itemid
)
SELECT s.source, s.itemid, d.label, s.n_events
FROM seen s JOIN (SELECT itemid, min(label) AS label FROM d_items WHERE contains(lower(param_type), 'numeric') GROUP BY itemid) d
  ON s.itemid = d.itemid
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.source = s.source AND c.itemid = s.itemid)"""

COERCED_EVENTS = "WITH " + EVENTS_CTE.split("cat_ev AS")[0].rstrip().rstrip(",") + "\nSELECT source, key_id, charttime, itemid, value FROM ev"

CATALOGUED_EVENTS = "WITH " + catalog_cte() + "," + EVENTS_CTE.split("win_ev AS")[0].rstrip().rstrip(",") + """
SELECT source, key_id, charttime, itemid, feature_name, value FROM cat_ev"""

WINDOW_EVENTS = STUDY_CTE + "\nSELECT stay_id, source, feature_name, itemid, charttime, value FROM win_ev"

CHART_WINDOW_MEANS = STUDY_CTE + "\nSELECT stay_id, feature_name, mean_value, n_values FROM long_means WHERE source = 'chart'"
OUTPUT_WINDOW_MEANS = STUDY_CTE + "\nSELECT stay_id, feature_name, mean_value, n_values FROM long_means WHERE source = 'output'"
LAB_WINDOW_MEANS = STUDY_CTE + "\nSELECT stay_id, feature_name, mean_value, n_values FROM long_means WHERE source = 'lab'"
FEATURE_LONG_MEANS = STUDY_CTE + "\nSELECT stay_id, source, feature_name, mean_value, n_values FROM long_means"

FEATURE_SOURCE_CHOICE = STUDY_CTE + """
SELECT feature_name, chosen_source, list_sort(list_filter(all_sources, lambda x: x <> chosen_source)) AS discarded_sources FROM choice"""

FEATURE_ORDER_CTE = """,
feature_pos AS (
  SELECT feature_name, chosen_source, 1 + row_number() OVER (
    ORDER BY CASE chosen_source WHEN 'chart' THEN 0 WHEN 'output' THEN 1 ELSE 2 END, feature_name) AS position
  FROM choice
),
kept AS (SELECT m.stay_id, m.feature_name, m.mean_value FROM long_means m JOIN choice c
         ON m.feature_name = c.feature_name AND m.source = c.chosen_source)"""

FEATURE_PIVOT = STUDY_CTE + FEATURE_ORDER_CTE + """
SELECT s.stay_id, f.feature_name, f.position, k.mean_value
FROM (SELECT DISTINCT stay_id FROM kept) s CROSS JOIN feature_pos f
LEFT JOIN kept k ON k.stay_id = s.stay_id AND k.feature_name = f.feature_name"""

FEATURE_MATRIX = STUDY_CTE + FEATURE_ORDER_CTE + """
SELECT s.stay_id, f.feature_name, f.position, k.mean_value
FROM cohort s CROSS JOIN feature_pos f
LEFT JOIN kept k ON k.stay_id = s.stay_id AND k.feature_name = f.feature_name"""

FEATURE_COVERAGE = STUDY_CTE + """
SELECT m.source, m.feature_name, count(DISTINCT m.stay_id) AS n_stays,
       count(DISTINCT m.stay_id) / (SELECT count(*) FROM cohort) AS share_stays,
       sum(m.n_values) AS n_values, bool_or(m.source = c.chosen_source) AS kept
FROM long_means m JOIN choice c ON m.feature_name = c.feature_name
GROUP BY m.source, m.feature_name"""

FIRST_DAY_HEART_RATE = "WITH " + COHORT_CTE + """
SELECT w.stay_id, avg(e.valuenum) AS heart_rate
FROM chartevents e
JOIN (SELECT itemid FROM d_items WHERE contains(lower(param_type), 'numeric') AND lower(label) IN ('heart rate', 'hr')) i
  ON e.itemid = i.itemid
JOIN windows w ON e.stay_id = w.stay_id
WHERE e.charttime BETWEEN w.window_start AND w.window_end AND e.valuenum IS NOT NULL AND NOT isnan(e.valuenum)
GROUP BY w.stay_id"""

WINDOW_FEATURE_EXTREMES = STUDY_CTE + """
SELECT stay_id, source, feature_name, min(value) AS min_value, max(value) AS max_value,
       arg_max(value, (charttime, value)) AS last_value
FROM win_ev GROUP BY stay_id, source, feature_name"""

HOURLY_FEATURE_MEANS = STUDY_CTE + """
SELECT stay_id, source, feature_name,
       least(CAST(floor((epoch_us(charttime) - epoch_us(window_start)) / 3600000000.0) AS BIGINT), 23) AS hour,
       avg(value) AS mean_value, count(value) AS n_values
FROM win_ev GROUP BY ALL"""

SHARED_LAB_EVENTS = STUDY_CTE + """
SELECT l.labevent_id, min(l.hadm_id) AS hadm_id, min(l.itemid) AS itemid, min(l.charttime) AS charttime,
       count(DISTINCT w.stay_id) AS n_stays
FROM labevents l JOIN windows w ON l.hadm_id = w.hadm_id
WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum) AND l.charttime IS NOT NULL
  AND l.itemid IN (SELECT itemid FROM catalog WHERE source = 'lab')
  AND l.charttime BETWEEN w.window_start AND w.window_end
GROUP BY l.labevent_id HAVING count(DISTINCT w.stay_id) >= 2"""

EVENT_OUTCOME_COUNTS = STUDY_CTE + """,
raw AS (
  SELECT 'chart' AS source, stay_id AS key_id, charttime, itemid, valuenum AS v FROM chartevents
  UNION ALL SELECT 'output', stay_id, charttime, itemid, value FROM outputevents
  UNION ALL SELECT 'lab', hadm_id, charttime, itemid, valuenum FROM labevents
),
wk AS (
  SELECT 'chart' AS source, stay_id AS key_id, window_start, window_end FROM windows
  UNION ALL SELECT 'output', stay_id, window_start, window_end FROM windows
  UNION ALL SELECT 'lab', hadm_id, window_start, window_end FROM windows
),
classified AS (
  SELECT r.source, CASE
    WHEN r.key_id IS NULL THEN 'no_key'
    WHEN r.charttime IS NULL THEN 'bad_time'
    WHEN r.v IS NULL OR isnan(r.v) THEN 'bad_value'
    WHEN NOT EXISTS (SELECT 1 FROM catalog c WHERE c.source = r.source AND c.itemid = r.itemid) THEN 'uncatalogued'
    WHEN NOT EXISTS (SELECT 1 FROM wk WHERE wk.source = r.source AND wk.key_id = r.key_id) THEN 'no_cohort_stay'
    WHEN NOT EXISTS (SELECT 1 FROM wk WHERE wk.source = r.source AND wk.key_id = r.key_id
                     AND r.charttime BETWEEN wk.window_start AND wk.window_end) THEN 'outside_window'
    ELSE 'used' END AS outcome
  FROM raw r
),
grid AS (
  SELECT s.source, o.outcome FROM (VALUES ('chart'), ('output'), ('lab')) s(source)
  CROSS JOIN (VALUES ('no_key'), ('bad_time'), ('bad_value'), ('uncatalogued'), ('no_cohort_stay'),
                     ('outside_window'), ('used')) o(outcome)
)
SELECT g.source, g.outcome, count(c.outcome) AS n_rows
FROM grid g LEFT JOIN classified c ON g.source = c.source AND g.outcome = c.outcome
GROUP BY g.source, g.outcome"""

EVENT_QUARANTINE = """
WITH stays AS (SELECT DISTINCT stay_id FROM icustays),
items AS (SELECT itemid, bool_or(coalesce(contains(lower(param_type), 'numeric'), false)) AS numeric FROM d_items GROUP BY itemid),
labitems AS (SELECT DISTINCT itemid FROM d_labitems),
chart AS (
  SELECT 'chart' AS source, CASE
      WHEN e.stay_id IS NULL THEN 'no_stay'
      WHEN e.stay_id NOT IN (SELECT stay_id FROM stays) THEN 'unknown_stay'
      WHEN e.charttime IS NULL THEN 'bad_time'
      WHEN i.itemid IS NULL THEN 'unknown_item'
      WHEN i.numeric AND (e.valuenum IS NULL OR isnan(e.valuenum)) THEN 'bad_value' END AS reason,
    e.stay_id, e.hadm_id, e.itemid, e.charttime
  FROM chartevents e LEFT JOIN items i ON e.itemid = i.itemid
),
output AS (
  SELECT 'output' AS source, CASE
      WHEN e.stay_id IS NULL THEN 'no_stay'
      WHEN e.stay_id NOT IN (SELECT stay_id FROM stays) THEN 'unknown_stay'
      WHEN e.charttime IS NULL THEN 'bad_time'
      WHEN i.itemid IS NULL THEN 'unknown_item'
      WHEN i.numeric AND (e.value IS NULL OR isnan(e.value)) THEN 'bad_value' END AS reason,
    e.stay_id, e.hadm_id, e.itemid, e.charttime
  FROM outputevents e LEFT JOIN items i ON e.itemid = i.itemid
),
lab AS (
  SELECT 'lab' AS source, CASE
      WHEN e.charttime IS NULL THEN 'bad_time'
      WHEN e.itemid NOT IN (SELECT itemid FROM labitems) THEN 'unknown_item'
      WHEN e.valuenum IS NULL OR isnan(e.valuenum) THEN 'bad_value' END AS reason,
    CAST(NULL AS BIGINT) AS stay_id, e.hadm_id, e.itemid, e.charttime
  FROM labevents e
)
SELECT * FROM (SELECT * FROM chart UNION ALL SELECT * FROM output UNION ALL SELECT * FROM lab) WHERE reason IS NOT NULL"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}"
    for t in ("patients", "admissions", "icustays", "diagnoses_icd", "d_icd_diagnoses", "d_items", "d_labitems",
              "chartevents", "outputevents", "labevents")
)

TABLE_PREVIEW = """
SELECT * FROM chartevents ORDER BY subject_id NULLS LAST, hadm_id NULLS LAST, stay_id NULLS LAST,
  caregiver_id NULLS LAST, charttime NULLS LAST, storetime NULLS LAST, itemid NULLS LAST, value NULLS LAST,
  valuenum NULLS LAST, valueuom NULLS LAST, warning NULLS LAST LIMIT 5"""

MULTI_WINDOW_MEANS = STUDY_CTE.replace("INTERVAL 24 HOUR", "INTERVAL 48 HOUR") + """
SELECT stay_id, h AS window_hours, source, feature_name, avg(value) AS mean_value, count(value) AS n_values
FROM win_ev CROSS JOIN (VALUES (6), (12), (24), (48)) hs(h)
WHERE charttime <= window_start + h * INTERVAL 1 HOUR
GROUP BY ALL"""

# The stay columns of the study table: (name, position, type, expression over the cohort row).
STAY_CELLS = [
    ("gender", 4, "string", "gender"), ("anchor_age", 5, "bigint", "anchor_age"),
    ("anchor_year", 6, "bigint", "anchor_year"), ("anchor_year_group", 7, "string", "anchor_year_group"),
    ("race", 8, "string", "race"), ("marital_status", 9, "string", "marital_status"),
    ("insurance", 10, "string", "insurance"), ("language", 11, "string", "language"),
    ("admission_type", 12, "string", "admission_type"), ("admission_location", 13, "string", "admission_location"),
    ("discharge_location", 14, "string", "discharge_location"), ("first_careunit", 15, "string", "first_careunit"),
    ("last_careunit", 16, "string", "last_careunit"), ("icu_los_days", 17, "double", "los"),
    ("hospital_los_days", 18, "double", "(epoch_us(dischtime) - epoch_us(admittime)) / 86400000000.0"),
    ("hospital_expire_flag", 19, "bigint", "hospital_expire_flag"), ("sepsis_flag", 20, "bigint", "1"),
]

STAY_DEMOGRAPHICS = "WITH " + COHORT_CTE + "\nSELECT stay_id, subject_id, hadm_id, " + ", ".join(
    f"CAST({e} AS {'VARCHAR' if t == 'string' else 'BIGINT' if t == 'bigint' else 'DOUBLE'}) AS {n}" for n, _, t, e in STAY_CELLS
) + " FROM cohort"

WIDE_CTE = STUDY_CTE + FEATURE_ORDER_CTE + ",\nstay_cells AS (\n" + "\n  UNION ALL ".join(
    f"SELECT stay_id, subject_id, hadm_id, '{n}' AS column_name, {p} AS position, '{t}' AS column_type, "
    + (f"CAST({e} AS VARCHAR) AS text_value, CAST(NULL AS DOUBLE) AS number_value" if t == "string"
       else f"CAST(NULL AS VARCHAR) AS text_value, CAST({e} AS DOUBLE) AS number_value")
    + " FROM cohort"
    for n, p, t, e in STAY_CELLS
) + """
),
feature_cells AS (
  SELECT s.stay_id, s.subject_id, s.hadm_id, f.feature_name AS column_name, 19 + f.position AS position,
         'double' AS column_type, CAST(NULL AS VARCHAR) AS text_value, k.mean_value AS number_value
  FROM cohort s CROSS JOIN feature_pos f
  LEFT JOIN kept k ON k.stay_id = s.stay_id AND k.feature_name = f.feature_name
),
wide AS (SELECT * FROM stay_cells UNION ALL SELECT * FROM feature_cells),
rates AS (
  SELECT column_name, position, column_type,
         avg(CASE WHEN text_value IS NULL AND number_value IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate
  FROM wide GROUP BY column_name, position, column_type
),
dense AS (
  SELECT *, 3 + row_number() OVER (ORDER BY position) AS new_position FROM rates
  WHERE missing_rate IS NULL OR missing_rate < 0.7
),
medians AS (
  SELECT d.column_name, median(w.number_value) AS median_value
  FROM dense d LEFT JOIN wide w ON w.column_name = d.column_name
  WHERE d.column_type <> 'string' GROUP BY d.column_name
)"""

STUDY_WIDE_TABLE = WIDE_CTE + "\nSELECT * FROM wide"
MISSING_RATES = WIDE_CTE + "\nSELECT column_name, position, missing_rate FROM rates"
DENSE_COLUMNS = WIDE_CTE + """
SELECT column_name, position, missing_rate, missing_rate IS NULL OR missing_rate < 0.7 AS kept FROM rates
UNION ALL SELECT * FROM (VALUES ('stay_id', 1, CAST(NULL AS DOUBLE), true), ('subject_id', 2, NULL, true),
                                ('hadm_id', 3, NULL, true)) ids(column_name, position, missing_rate, kept)"""
COLUMN_MEDIANS = WIDE_CTE + "\nSELECT column_name, median_value FROM medians"

_IMPUTED = WIDE_CTE + """
SELECT w.stay_id, w.subject_id, w.hadm_id, w.column_name, d.new_position AS position,
       CASE WHEN {num} AND d.column_type <> 'string' AND d.missing_rate > 0 THEN 'double' ELSE d.column_type END AS column_type,
       CASE WHEN {txt} AND d.column_type = 'string' THEN coalesce(w.text_value, 'null') ELSE w.text_value END AS text_value,
       CASE WHEN {num} AND d.column_type <> 'string' THEN coalesce(w.number_value, m.median_value) ELSE w.number_value END
         AS number_value
FROM wide w JOIN dense d ON w.column_name = d.column_name LEFT JOIN medians m ON m.column_name = d.column_name"""
MEDIAN_IMPUTED = _IMPUTED.format(num="true", txt="false")
CATEGORY_IMPUTED = _IMPUTED.format(num="false", txt="true")
STUDY_DATASET = _IMPUTED.format(num="true", txt="true")

STUDY_SUMMARY = WIDE_CTE + """
SELECT 'v1' AS preprocessing_version, 'v1' AS filtered_version,
       (SELECT count(DISTINCT subject_id) FROM cohort) AS sepsis_patients,
       (SELECT count(DISTINCT stay_id) FROM cohort) AS sepsis_stays,
       (SELECT count(*) FROM cohort) AS retained_rows,
       3 + (SELECT count(*) FROM dense) AS retained_columns,
       coalesce((SELECT list(column_name ORDER BY position) FROM rates WHERE missing_rate >= 0.7), []) AS dropped_columns_missing_threshold,
       CAST(0.7 AS DOUBLE) AS missing_threshold,
       (SELECT count(*) FROM feature_pos) AS feature_count_before_filter"""

# The study with a 48-hour window, minimum age 16, stays over two days and threshold 0.5.
STUDY_WITH_ARGUMENTS = (
    STUDY_DATASET.replace("INTERVAL 24 HOUR", "INTERVAL 48 HOUR")
    .replace("anchor_age >= 18", "anchor_age >= 16")
    .replace("los > 1 AND", "los > 2 AND")
    .replace("missing_rate < 0.7", "missing_rate < 0.5")
)


def _profile_sql() -> str:
    from cohortforge.sources.tables import SCHEMAS

    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            nan = f" OR isnan({f.name})" if f.dataType.typeName() == "double" else ""
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL{nan}) AS n_missing, "
                f"count(*) FILTER (WHERE {f.name} IS NULL{nan}) / count(*) AS missing_rate FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


INPUT_MISSING_PROFILE = _profile_sql()


def _custom_catalog_sql() -> str:
    from cohortforge.plans.reports import EXAMPLE_CUSTOM_RULES

    return "WITH " + catalog_cte(EXAMPLE_CUSTOM_RULES) + "\nSELECT source, itemid, feature_name, label FROM catalog"


FEATURE_UNITS = "WITH " + catalog_cte() + """,
u AS (
  SELECT 'chart' AS source, itemid, valueuom FROM chartevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
  UNION ALL SELECT 'output', itemid, valueuom FROM outputevents
    WHERE value IS NOT NULL AND NOT isnan(value) AND charttime IS NOT NULL
  UNION ALL SELECT 'lab', itemid, valueuom FROM labevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
)
SELECT u.source, c.feature_name, u.valueuom AS unit, count(*) AS n_events, count(DISTINCT u.itemid) AS n_items
FROM u JOIN catalog c ON u.source = c.source AND u.itemid = c.itemid
GROUP BY u.source, c.feature_name, u.valueuom"""

STAY_FEATURE_COUNTS = STUDY_CTE + FEATURE_ORDER_CTE + """
SELECT c.stay_id, count(k.feature_name) AS n_features, coalesce(sum(m.n_values), 0) AS n_values,
       count(k.feature_name) / (SELECT count(*) FROM feature_pos) AS share_features
FROM cohort c
LEFT JOIN kept k ON k.stay_id = c.stay_id
LEFT JOIN long_means m ON m.stay_id = k.stay_id AND m.feature_name = k.feature_name
  AND m.source = (SELECT chosen_source FROM choice WHERE choice.feature_name = k.feature_name)
GROUP BY c.stay_id"""

COHORT_BY_YEAR_GROUP = "WITH " + COHORT_CTE + """
SELECT anchor_year_group, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients,
       count(*) FILTER (WHERE hospital_expire_flag = 1) AS n_deaths,
       avg(CASE WHEN hospital_expire_flag = 1 THEN 1.0 ELSE 0.0 END) AS death_rate
FROM cohort GROUP BY anchor_year_group"""

STAY_GAPS_CTE = COHORT_CTE + """,
seq AS (
  SELECT subject_id, stay_id, hadm_id, intime, outtime,
         lag(stay_id) OVER w AS previous_stay_id, lag(hadm_id) OVER w AS previous_hadm_id,
         lag(outtime) OVER w AS previous_outtime
  FROM cohort WINDOW w AS (PARTITION BY subject_id ORDER BY intime, stay_id)
),
gaps AS (
  SELECT subject_id, stay_id, hadm_id, intime, outtime, previous_stay_id,
         (epoch_us(intime) - epoch_us(previous_outtime)) / 3600000000.0 AS hours_since_previous,
         CASE WHEN previous_stay_id IS NOT NULL THEN previous_hadm_id = hadm_id END AS same_admission_as_previous
  FROM seq
)"""

STAY_GAPS = "WITH " + STAY_GAPS_CTE + "\nSELECT * FROM gaps"

READMITTED_PATIENTS = "WITH " + STAY_GAPS_CTE + """
SELECT subject_id, count(*) AS n_stays, count(DISTINCT hadm_id) AS n_admissions,
       min(intime) AS first_intime, max(intime) AS last_intime,
       min(hours_since_previous) AS min_gap_hours, max(hours_since_previous) AS max_gap_hours,
       count(*) FILTER (WHERE hours_since_previous < 0) AS n_overlapping,
       count(*) FILTER (WHERE same_admission_as_previous) AS n_same_admission
FROM gaps GROUP BY subject_id HAVING count(*) > 1"""

FEATURE_VALUE_RANGES_BY_UNIT = "WITH " + COHORT_CTE + ",\n" + catalog_cte() + """,
unit_ev AS (
  SELECT 'chart' AS source, stay_id AS key_id, charttime, itemid, valuenum AS value, valueuom AS unit FROM chartevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
  UNION ALL
  SELECT 'output', stay_id, charttime, itemid, value, valueuom FROM outputevents
    WHERE value IS NOT NULL AND NOT isnan(value) AND charttime IS NOT NULL
  UNION ALL
  SELECT 'lab', hadm_id, charttime, itemid, valuenum, valueuom FROM labevents
    WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
),
unit_win AS (
  SELECT w.stay_id, e.source, c.feature_name, e.value, e.unit
  FROM unit_ev e
  JOIN catalog c ON e.source = c.source AND e.itemid = c.itemid
  JOIN windows w ON e.key_id = CASE WHEN e.source = 'lab' THEN w.hadm_id ELSE w.stay_id END
  WHERE e.charttime BETWEEN w.window_start AND w.window_end
),
per_stay AS (
  SELECT stay_id, source, feature_name, unit, avg(value) AS mean_value, count(value) AS n_values
  FROM unit_win GROUP BY stay_id, source, feature_name, unit
),
mixed AS (
  SELECT source, feature_name, count(DISTINCT [unit]) AS n_units FROM per_stay
  GROUP BY source, feature_name HAVING count(DISTINCT [unit]) > 1
)
SELECT p.source, p.feature_name, m.n_units, p.unit, count(*) AS n_stays, sum(p.n_values) AS n_values,
       avg(p.mean_value) AS mean_of_stay_means, min(p.mean_value) AS min_stay_mean, max(p.mean_value) AS max_stay_mean
FROM per_stay p JOIN mixed m ON p.source = m.source AND p.feature_name = m.feature_name
GROUP BY p.source, p.feature_name, m.n_units, p.unit"""

COHORT_FIRST_STAYS = "WITH " + COHORT_CTE + """
SELECT stay_id, subject_id, hadm_id, intime, outtime, los, first_careunit, last_careunit, admittime, dischtime,
       discharge_location, anchor_age, hospital_expire_flag
FROM cohort QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) = 1"""

OUT_OF_RANGE_VALUES = "WITH " + COHORT_CTE + ",\n" + catalog_cte() + """,
range_ev AS (
  SELECT 'chart' AS source, c.stay_id AS key_id, c.charttime, c.itemid, c.valuenum AS value,
         d.lownormalvalue AS low, d.highnormalvalue AS high
  FROM chartevents c LEFT JOIN d_items d ON c.itemid = d.itemid
  WHERE c.valuenum IS NOT NULL AND NOT isnan(c.valuenum) AND c.charttime IS NOT NULL
  UNION ALL
  SELECT 'output', o.stay_id, o.charttime, o.itemid, o.value, d.lownormalvalue, d.highnormalvalue
  FROM outputevents o LEFT JOIN d_items d ON o.itemid = d.itemid
  WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND o.charttime IS NOT NULL
  UNION ALL
  SELECT 'lab', hadm_id, charttime, itemid, valuenum, ref_range_lower, ref_range_upper FROM labevents
  WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND charttime IS NOT NULL
),
range_win AS (
  SELECT e.source, c.feature_name, e.value,
         (e.low IS NOT NULL AND NOT isnan(e.low) AND e.high IS NOT NULL AND NOT isnan(e.high)) AS ranged,
         e.low, e.high
  FROM range_ev e
  JOIN catalog c ON e.source = c.source AND e.itemid = c.itemid
  JOIN windows w ON e.key_id = CASE WHEN e.source = 'lab' THEN w.hadm_id ELSE w.stay_id END
  WHERE e.charttime BETWEEN w.window_start AND w.window_end
)
SELECT source, feature_name, count(*) AS n_values,
       count(*) FILTER (WHERE ranged) AS n_with_range,
       count(*) FILTER (WHERE ranged AND value < low) AS n_below,
       count(*) FILTER (WHERE ranged AND value > high) AS n_above,
       CASE WHEN count(*) FILTER (WHERE ranged) > 0 THEN
         (count(*) FILTER (WHERE ranged AND value < low) + count(*) FILTER (WHERE ranged AND value > high))
         / count(*) FILTER (WHERE ranged) END AS share_outside
FROM range_win GROUP BY source, feature_name"""

FIRST_DAY_COMA_SCALE_CTE = """
answers(item, answer, points) AS (VALUES
  ('eye', 'spontaneously', 4), ('eye', 'to speech', 3), ('eye', 'to pain', 2), ('eye', 'no response', 1),
  ('verbal', 'oriented', 5), ('verbal', 'confused', 4), ('verbal', 'inappropriate words', 3),
  ('verbal', 'incomprehensible sounds', 2), ('verbal', 'no response', 1), ('verbal', 'no response-ett', 1),
  ('motor', 'obeys commands', 6), ('motor', 'localizes pain', 5), ('motor', 'flex-withdraws', 4),
  ('motor', 'abnormal flexion', 3), ('motor', 'abnormal extension', 2), ('motor', 'no response', 1)),
coma_parts AS (
  SELECT w.stay_id, min(points) FILTER (WHERE item = 'eye') AS eye, min(points) FILTER (WHERE item = 'verbal') AS verbal,
         min(points) FILTER (WHERE item = 'motor') AS motor
  FROM windows w
  LEFT JOIN (chartevents e JOIN d_items i ON e.itemid = i.itemid
             JOIN answers a ON lower(trim(i.label)) = 'glasgow ' || a.item || ' response' AND lower(trim(e.value)) = a.answer)
    ON e.stay_id = w.stay_id AND e.charttime BETWEEN w.window_start AND w.window_end
  GROUP BY w.stay_id),
coma AS (SELECT *, CASE WHEN coalesce(eye, verbal, motor) IS NOT NULL
                   THEN coalesce(eye, 4) + coalesce(verbal, 5) + coalesce(motor, 6) END AS coma_scale FROM coma_parts)"""

FIRST_DAY_COMA_SCALE = "WITH " + COHORT_CTE + "," + FIRST_DAY_COMA_SCALE_CTE + "\nSELECT * FROM coma"

SEPSIS3_STAYS = STUDY_CTE + "," + FIRST_DAY_COMA_SCALE_CTE + """,
sofa_lab AS (
  SELECT w.stay_id, lower(i.label) AS label, e.charttime, e.valuenum AS v
  FROM labevents e JOIN d_labitems i ON e.itemid = i.itemid JOIN windows w ON e.hadm_id = w.hadm_id
  WHERE lower(i.fluid) = 'blood' AND e.valuenum >= 0 AND NOT isnan(e.valuenum) AND e.charttime BETWEEN w.window_start AND w.window_end),
oxygen AS (
  SELECT e.stay_id, e.charttime, e.valuenum AS v
  FROM chartevents e JOIN d_items i ON e.itemid = i.itemid JOIN windows w ON e.stay_id = w.stay_id
  WHERE lower(i.label) = 'fraction of inspired o2' AND e.valuenum > 0 AND NOT isnan(e.valuenum)
    AND e.charttime BETWEEN w.window_start AND w.window_end),
ratio AS (
  SELECT stay_id, min(100 * v / (SELECT o.v FROM oxygen o WHERE o.stay_id = l.stay_id AND o.charttime <= l.charttime
                                 ORDER BY o.charttime DESC, o.v DESC LIMIT 1)) AS r
  FROM sofa_lab l WHERE label IN ('po2', 'pao2') GROUP BY stay_id),
tests AS (
  SELECT stay_id, min(v) FILTER (WHERE label IN ('platelet count', 'platelets')) AS plt,
         max(v) FILTER (WHERE label = 'bilirubin, total') AS bili, max(v) FILTER (WHERE label = 'creatinine') AS crea
  FROM sofa_lab GROUP BY stay_id),
pressure AS (SELECT stay_id, min(value) AS map FROM win_ev WHERE source = 'chart' AND feature_name = 'mean_arterial_pressure' AND value >= 0 GROUP BY stay_id),
urine AS (
  SELECT w.stay_id, sum(o.value) AS total
  FROM (SELECT DISTINCT * FROM outputevents) o JOIN windows w ON o.stay_id = w.stay_id
  WHERE o.value >= 0 AND NOT isnan(o.value) AND o.charttime BETWEEN w.window_start AND w.window_end
    AND o.itemid IN (SELECT itemid FROM catalog WHERE source = 'output' AND feature_name = 'urine_output')
  GROUP BY w.stay_id),
points AS (
  SELECT c.stay_id,
    CASE WHEN r < 100 THEN 4 WHEN r < 200 THEN 3 WHEN r < 300 THEN 2 WHEN r < 400 THEN 1 ELSE 0 END AS respiration,
    CASE WHEN plt < 20 THEN 4 WHEN plt < 50 THEN 3 WHEN plt < 100 THEN 2 WHEN plt < 150 THEN 1 ELSE 0 END AS coagulation,
    CASE WHEN bili >= 12 THEN 4 WHEN bili >= 6 THEN 3 WHEN bili >= 2 THEN 2 WHEN bili >= 1.2 THEN 1 ELSE 0 END AS liver,
    CASE WHEN map < 70 THEN 1 ELSE 0 END AS circulation,
    CASE WHEN coma_scale < 6 THEN 4 WHEN coma_scale < 10 THEN 3 WHEN coma_scale < 13 THEN 2 WHEN coma_scale < 15 THEN 1 ELSE 0 END AS consciousness,
    greatest(CASE WHEN crea >= 5 THEN 4 WHEN crea >= 3.5 THEN 3 WHEN crea >= 2 THEN 2 WHEN crea >= 1.2 THEN 1 ELSE 0 END,
             CASE WHEN total < 200 THEN 4 WHEN total < 500 THEN 3 ELSE 0 END) AS kidneys
  FROM coma c LEFT JOIN ratio USING (stay_id) LEFT JOIN tests USING (stay_id) LEFT JOIN pressure USING (stay_id) LEFT JOIN urine USING (stay_id))
SELECT *, respiration + coagulation + liver + circulation + consciousness + kidneys AS sofa_total,
       respiration + coagulation + liver + circulation + consciousness + kidneys >= 2 AS sepsis3 FROM points"""

KIDNEY_INJURY_STAGES = "WITH " + COHORT_CTE + """,
crea AS (
  SELECT DISTINCT e.subject_id, e.charttime AS t, e.valuenum AS v FROM labevents e JOIN d_labitems i ON e.itemid = i.itemid
  WHERE lower(i.label) = 'creatinine' AND lower(i.fluid) = 'blood' AND e.valuenum > 0 AND NOT isnan(e.valuenum) AND e.charttime IS NOT NULL),
lows AS (
  SELECT a.subject_id, a.t, a.v, min(b.v) AS low7, min(b.v) FILTER (WHERE b.t >= a.t - INTERVAL 48 HOUR) AS low48
  FROM crea a JOIN crea b ON a.subject_id = b.subject_id AND b.t BETWEEN a.t - INTERVAL 7 DAY AND a.t GROUP BY ALL),
rises AS (SELECT *, round(v - low48, 6) >= 0.3 OR round(v, 6) >= round(1.5 * low7, 6) AS rise FROM lows),
staged AS (
  SELECT *, CASE WHEN round(v, 6) >= round(3 * low7, 6) OR (round(v, 6) >= 4 AND rise) THEN 3
                 WHEN round(v, 6) >= round(2 * low7, 6) THEN 2 WHEN rise THEN 1 ELSE 0 END AS stage FROM rises)
SELECT c.stay_id, max(stage) AS stage, min(t) FILTER (WHERE stage > 0) AS onset_time, max(v) AS peak_creatinine
FROM cohort c LEFT JOIN staged s ON s.subject_id = c.subject_id AND s.t BETWEEN c.intime AND c.intime + INTERVAL 7 DAY
GROUP BY c.stay_id"""

REFERENCE_SQL: dict[str, str] = {
    "first_day_coma_scale": FIRST_DAY_COMA_SCALE,
    "sepsis3_stays": SEPSIS3_STAYS,
    "kidney_injury_stages": KIDNEY_INJURY_STAGES,
    "out_of_range_values": OUT_OF_RANGE_VALUES,
    "cohort_first_stays": COHORT_FIRST_STAYS,
    "feature_value_ranges_by_unit": FEATURE_VALUE_RANGES_BY_UNIT,
    "stay_gaps": STAY_GAPS,
    "readmitted_patients": READMITTED_PATIENTS,
    "feature_units": FEATURE_UNITS,
    "stay_feature_counts": STAY_FEATURE_COUNTS,
    "cohort_by_year_group": COHORT_BY_YEAR_GROUP,
    "study_summary": STUDY_SUMMARY,
    "study_with_arguments": STUDY_WITH_ARGUMENTS,
    "input_missing_profile": INPUT_MISSING_PROFILE,
    "custom_rule_catalog": _custom_catalog_sql(),
    "multi_window_means": MULTI_WINDOW_MEANS,
    "stay_demographics": STAY_DEMOGRAPHICS,
    "study_wide_table": STUDY_WIDE_TABLE,
    "missing_rates": MISSING_RATES,
    "dense_columns": DENSE_COLUMNS,
    "column_medians": COLUMN_MEDIANS,
    "median_imputed": MEDIAN_IMPUTED,
    "category_imputed": CATEGORY_IMPUTED,
    "study_dataset": STUDY_DATASET,
    "versioned_roundtrip": STUDY_DATASET,
    "normalized_codes": NORMALIZED_CODES,
    "code_prefix_matches": CODE_PREFIX_MATCHES,
    "title_matches": TITLE_MATCHES,
    "flagged_diagnoses": FLAGGED_DIAGNOSES,
    "case_admissions": CASE_ADMISSIONS,
    "case_match_breakdown": CASE_MATCH_BREAKDOWN,
    "case_evidence": CASE_EVIDENCE,
    "stays_with_admissions": STAYS_WITH_ADMISSIONS,
    "deduplicated_stays": DEDUPLICATED_STAYS,
    "eligible_cohort": ELIGIBLE_COHORT,
    "cohort_patients": COHORT_PATIENTS,
    "stay_durations": STAY_DURATIONS,
    "window_bounds": WINDOW_BOUNDS,
    "cohort_exclusions": COHORT_EXCLUSIONS,
    "numeric_items": NUMERIC_ITEMS,
    "feature_catalog": FEATURE_CATALOG,
    "ambiguous_items": AMBIGUOUS_ITEMS,
    "rule_item_counts": RULE_ITEM_COUNTS,
    "uncatalogued_items": UNCATALOGUED_ITEMS,
    "coerced_events": COERCED_EVENTS,
    "catalogued_events": CATALOGUED_EVENTS,
    "window_events": WINDOW_EVENTS,
    "chart_window_means": CHART_WINDOW_MEANS,
    "output_window_means": OUTPUT_WINDOW_MEANS,
    "lab_window_means": LAB_WINDOW_MEANS,
    "feature_long_means": FEATURE_LONG_MEANS,
    "feature_source_choice": FEATURE_SOURCE_CHOICE,
    "feature_pivot": FEATURE_PIVOT,
    "feature_matrix": FEATURE_MATRIX,
    "feature_coverage": FEATURE_COVERAGE,
    "first_day_heart_rate": FIRST_DAY_HEART_RATE,
    "window_feature_extremes": WINDOW_FEATURE_EXTREMES,
    "hourly_feature_means": HOURLY_FEATURE_MEANS,
    "shared_lab_events": SHARED_LAB_EVENTS,
    "event_outcome_counts": EVENT_OUTCOME_COUNTS,
    "event_quarantine": EVENT_QUARANTINE,
    "table_row_counts": TABLE_ROW_COUNTS,
    "table_preview": TABLE_PREVIEW,
}
