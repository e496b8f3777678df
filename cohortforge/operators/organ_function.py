"""Clinical scores of organ function for cohort stays: coma scale, SOFA points and kidney injury stages.

Dictionary labels are compared whole with case ignored. Every score joins the events it needs to the stays' windows first and
aggregates before anything is ordered. What is then ordered are a stay's distinct times within its window, so no task holds a
patient's or an item's whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions import hours_after, is_present
from cohortforge.functions.expressions import seconds_between

# Charted answers of the Glasgow Coma Scale and their points, by part: (item label, answers).
COMA_ANSWERS = {
    "eye": ("Glasgow Eye Response", {"Spontaneously": 4, "To Speech": 3, "To Pain": 2, "No Response": 1}),
    "verbal": (
        "Glasgow Verbal Response",
        {"Oriented": 5, "Confused": 4, "Inappropriate Words": 3, "Incomprehensible sounds": 2, "No Response": 1, "No Response-ETT": 1},
    ),
    "motor": (
        "Glasgow Motor Response",
        {"Obeys Commands": 6, "Localizes Pain": 5, "Flex-withdraws": 4, "Abnormal Flexion": 3, "Abnormal extension": 2, "No response": 1},
    ),
}

# Blood tests behind the SOFA points, by item label.
SOFA_LABS = {
    "pO2": "arterial_oxygen", "PaO2": "arterial_oxygen", "Platelet Count": "platelets", "Platelets": "platelets",
    "Bilirubin, Total": "bilirubin", "Creatinine": "creatinine",
}
INSPIRED_OXYGEN = {"Fraction of Inspired O2": "inspired_oxygen"}


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def labelled_items(dictionary: DataFrame, kinds: dict[str, str], fluid: str | None = None) -> DataFrame:
    """(itemid, kind) of items with one of the labels, for laboratory items only those of ``fluid``."""
    rows = dictionary if fluid is None else dictionary.where(F.lower("fluid") == fluid.lower())
    kind = F.coalesce(*[F.when(F.lower("label") == label.lower(), F.lit(k)) for label, k in kinds.items()])
    return rows.select("itemid", kind.alias("kind")).where("kind is not null").distinct()


def _in_windows(events: DataFrame, items: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """Events of the items inside the windows that share ``key``, with their ``kind`` and ``stay_id``."""
    bounds = windows.select(F.col(key).alias("_key"), F.col("stay_id").alias("_stay"), "window_start", "window_end")
    inside = F.col("charttime").between(F.col("window_start"), F.col("window_end"))
    rows = events.join(items, "itemid").withColumn("_key", F.col(key)).drop("stay_id").join(bounds, "_key").where(inside)
    return rows.withColumnRenamed("_stay", "stay_id").drop("_key", "window_start", "window_end")


def coma_scale(cohort: DataFrame, windows: DataFrame, chart_events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lowest points of each part of the coma scale within the window, and their sum, for every cohort stay.

    A part without an answer is null and counts as its best answer in the sum; without any answer the sum is null.
    """
    points = {f"{part} {answer.lower()}": n for part, (_, answers) in COMA_ANSWERS.items() for answer, n in answers.items()}
    table = F.create_map(*[F.lit(x) for pair in points.items() for x in pair])
    part = F.coalesce(*[F.when(_plain(F.col("label")) == label.lower(), F.lit(p)) for p, (label, _) in COMA_ANSWERS.items()])
    items = dictionary.select("itemid", part.alias("kind")).where("kind is not null").distinct()
    answers = _in_windows(chart_events.select("stay_id", "itemid", "charttime", "value"), items, windows, "stay_id")
    answers = answers.withColumn("points", F.try_element_at(table, F.concat_ws(" ", "kind", _plain(F.col("value")))))
    lowest = answers.groupBy("stay_id").agg(
        *[F.min(F.when(F.col("kind") == p, F.col("points"))).cast("long").alias(p) for p in COMA_ANSWERS]
    )
    total = sum(F.coalesce(p, F.lit(max(answers.values()))) for p, (_, answers) in COMA_ANSWERS.items())
    return cohort.select("stay_id").join(lowest, "stay_id", "left").select(
        "stay_id", *COMA_ANSWERS, F.when(F.coalesce(*COMA_ANSWERS).isNotNull(), total).cast("long").alias("coma_scale")
    )


def _passed(*tests: Column) -> Column:
    """How many of the tests hold; a missing value passes none."""
    return reduce(Column.__add__, [F.when(t, 1).otherwise(0) for t in tests]).cast("long")


def _below(value: str, *cuts: float) -> Column:
    return _passed(*[F.col(value) < c for c in cuts])


def _from(value: str, *cuts: float) -> Column:
    return _passed(*[F.col(value) >= c for c in cuts])


def sofa_points(cohort: DataFrame, windows: DataFrame, coma: DataFrame, tables, pressure_items: DataFrame,
                urine_items: DataFrame) -> DataFrame:
    """SOFA points of six organ systems from each stay's worst values within its window, and whether they reach Sepsis-3.

    ``pressure_items`` and ``urine_items`` hold the itemid of charted mean arterial pressures and of urine outputs. Missing and
    negative values don't count, and exact copies of a row count once. A system without a value has no points.
    """
    def usable(events: DataFrame, value: str) -> DataFrame:
        return events.where(is_present(F.col(value)) & (F.col(value) >= 0))

    labs = usable(tables["labevents"], "valuenum").select("hadm_id", "itemid", "charttime", "valuenum")
    labs = _in_windows(labs, labelled_items(tables["d_labitems"], SOFA_LABS, "blood"), windows, "hadm_id")
    items = pressure_items.select("itemid", F.lit("pressure").alias("kind")).distinct()
    items = items.unionByName(labelled_items(tables["d_items"], INSPIRED_OXYGEN))
    chart = usable(tables["chartevents"], "valuenum").select("stay_id", "itemid", "charttime", "valuenum")
    columns = ["stay_id", "charttime", "kind", "valuenum"]
    values = labs.select(columns).unionByName(_in_windows(chart, items, windows, "stay_id").select(columns))

    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("valuenum"))

    at_time = values.groupBy("stay_id", "charttime").agg(
        F.min(of("arterial_oxygen")).alias("arterial"),
        F.max(F.when(F.col("valuenum") > 0, of("inspired_oxygen"))).alias("inspired"),
        F.min(of("platelets")).alias("platelets"), F.max(of("bilirubin")).alias("bilirubin"),
        F.max(of("creatinine")).alias("creatinine"), F.min(of("pressure")).alias("pressure"),
    )
    so_far = Window.partitionBy("stay_id").orderBy("charttime").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    worst = at_time.withColumn("inspired", F.last("inspired", ignorenulls=True).over(so_far)).groupBy("stay_id").agg(
        F.min(100 * F.col("arterial") / F.col("inspired")).alias("oxygen_ratio"), F.min("platelets").alias("platelets"),
        F.max("bilirubin").alias("bilirubin"), F.max("creatinine").alias("creatinine"), F.min("pressure").alias("pressure"),
    )
    urine_items = urine_items.select("itemid", F.lit("urine").alias("kind")).distinct()
    # All columns stay until the copies are gone: rows that differ in any of them are separate measurements.
    urine = _in_windows(usable(tables["outputevents"], "value"), urine_items, windows, "stay_id").distinct()
    urine = urine.groupBy("stay_id").agg(F.sum("value").alias("urine"))
    stays = cohort.select("stay_id").join(worst, "stay_id", "left").join(urine, "stay_id", "left")
    little_urine = F.when(F.col("urine") < 200, 4).when(F.col("urine") < 500, 3).otherwise(0)
    points = {
        "respiration": _below("oxygen_ratio", 400, 300, 200, 100),
        "coagulation": _below("platelets", 150, 100, 50, 20),
        "liver": _from("bilirubin", 1.2, 2, 6, 12),
        "circulation": _below("pressure", 70),
        "consciousness": _below("coma_scale", 15, 13, 10, 6),
        "kidneys": F.greatest(_from("creatinine", 1.2, 2, 3.5, 5), little_urine.cast("long")),
    }
    scored = stays.join(coma.select("stay_id", "coma_scale"), "stay_id", "left").select(
        "stay_id", *[p.alias(system) for system, p in points.items()]
    )
    total = reduce(Column.__add__, map(F.col, points))
    return scored.withColumn("sofa_total", total).withColumn("sepsis3", total >= 2)


def kidney_injury(cohort: DataFrame, lab_events: DataFrame, dictionary: DataFrame, days: int = 7) -> DataFrame:
    """Highest stage of acute kidney injury in the first ``days`` days of each stay, its onset and the highest creatinine.

    Each blood creatinine is compared with the patient's lowest one in the 7 days and the 48 hours before it, both ends and the
    result itself included. Results belong to the patient, so those without an admission count. A stay without a result has nulls.

    Stays and results meet on the patient and the week, so that a patient with very many results is spread over many tasks.
    """
    items = labelled_items(dictionary, {"Creatinine": "creatinine"}, "blood").select("itemid")
    week = lambda time: F.floor(F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")) / 7)
    first, last = hours_after(F.col("intime"), -7 * 24), hours_after(F.col("intime"), days * 24)
    stays = cohort.select("stay_id", "subject_id", "intime", first.alias("first"), last.alias("last"))
    weeks = stays.withColumn("week", F.explode(F.sequence(week(F.col("first")), week(F.col("last")))))
    results = (
        lab_events.where(is_present(F.col("valuenum")) & (F.col("valuenum") > 0) & F.col("charttime").isNotNull())
        .select("subject_id", "itemid", "charttime", "valuenum").join(items, "itemid", "left_semi")
        .withColumn("week", week(F.col("charttime")))
        .join(weeks, ["subject_id", "week"]).where(F.col("charttime").between(F.col("first"), F.col("last")))
    )
    times = results.groupBy("stay_id", "intime", "charttime").agg(F.min("valuenum").alias("low"), F.max("valuenum").alias("value"))
    times = times.withColumn("at", F.round(seconds_between(F.col("intime"), F.col("charttime")) * 1_000_000).cast("long"))
    by_time = Window.partitionBy("stay_id").orderBy("at")
    hour = 3_600_000_000
    for name, hours in (("low7", 7 * 24), ("low48", 48)):
        times = times.withColumn(name, F.min("low").over(by_time.rangeBetween(-hours * hour, 0)))
    value = F.round("value", 6)

    def times_low(factor: float) -> Column:
        return value >= F.round(F.col("low7") * factor, 6)

    rise = (F.round(F.col("value") - F.col("low48"), 6) >= 0.3) | times_low(1.5)
    stage = F.when(times_low(3) | ((value >= 4) & rise), 3).when(times_low(2), 2).when(rise, 1).otherwise(0)
    found = times.where("at >= 0").withColumn("stage", stage).groupBy("stay_id").agg(
        F.max("stage").cast("long").alias("stage"), F.min(F.when(F.col("stage") > 0, F.col("charttime"))).alias("onset_time"),
        F.max("value").alias("peak_creatinine"),
    )
    return cohort.select("stay_id").join(found, "stay_id", "left")
