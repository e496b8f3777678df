"""Monitoring episodes against hand-worked and random readings. All readings are made up for the tests."""

import random
from datetime import datetime, timedelta

from cohortforge.operators.monitoring import episodes_by_stay, monitoring_episodes, stay_readings
from cohortforge.streaming import jobs as S
from tests.helpers import rows_of

START = datetime(2150, 3, 1, 22)
SCHEMA = "stay_id long, charttime timestamp_ntz"


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def test_hand_worked_episodes(spark):
    """A gap of exactly four hours goes on, one a second longer doesn't; repeated rows and rows without a time don't count."""
    hours = {1: [0, 4, 8 + 1 / 3600, 9, 9], 2: [5], 3: [30, 0]}
    rows = [(stay, at(h)) for stay, list_ in hours.items() for h in list_] + [(1, None), (4, None)]
    found = monitoring_episodes(episodes_by_stay(spark.createDataFrame(rows, SCHEMA)))
    assert rows_of(found) == [
        (1, at(0), at(4), 2), (1, at(8 + 1 / 3600), at(9), 2), (2, at(5), at(5), 1), (3, at(0), at(0), 1), (3, at(30), at(30), 1),
    ]


def test_random_readings_equal_a_plain_walk(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 6), at(rng.randint(0, 400) / 2)) for _ in range(300)]
    want = []
    for stay in {s for s, _ in rows}:
        times = sorted({t for s, t in rows if s == stay})
        part = [times[0]]
        for t in times[1:]:
            if t - part[-1] > timedelta(hours=1.5):
                want.append((stay, part[0], part[-1], len(part)))
                part = []
            part.append(t)
        want.append((stay, part[0], part[-1], len(part)))
    found = monitoring_episodes(episodes_by_stay(spark.createDataFrame(rows, SCHEMA).repartition(7), 1.5))
    assert rows_of(found) == sorted(want)


def test_only_known_stays_count(spark):
    readings = spark.createDataFrame([(1, at(0)), (2, at(0)), (None, at(0))], "key_id long, charttime timestamp_ntz")
    assert rows_of(stay_readings(readings, spark.createDataFrame([(1,), (1,)], "stay_id long"))) == [(1, at(0))]


def test_a_late_reading_joins_episodes_of_a_restarted_stream(spark, tmp_path):
    arrivals, table, checkpoint = (str(tmp_path / n) for n in ("arrivals", "episodes", "checkpoint"))
    want = [[(1, at(0), at(0), 1), (1, at(8), at(8), 1), (2, at(1), at(1), 1)], [(1, at(0), at(8), 3), (2, at(1), at(1), 1)]]
    for rows, expected in zip([[(1, at(0)), (1, at(8)), (2, at(1))], [(1, at(4))]], want):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(SCHEMA).parquet(arrivals)
        S.write_changes(episodes_by_stay(stream), table, checkpoint).awaitTermination()
        assert rows_of(monitoring_episodes(S.current_rows(spark, table, ("stay_id",)))) == expected
