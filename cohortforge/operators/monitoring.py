"""Episodes of monitoring: stretches of a stay in which readings follow one another without a long gap.

A stay's state is the set of its reading times. The set doesn't depend on the order in which rows come or on how often one comes, and its size is
bounded by the length of the stay, not by its rows. Sets are merged on the map side, so a stay with very many rows sends one set per partition.
The same aggregate runs on a finished table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.expressions import seconds_between


def _split(times: Column, gap_hours: float) -> Column:
    """Sorted times as an array of episodes; a gap of exactly ``gap_hours`` doesn't end one."""

    def begins(i: Column) -> Column:
        return (i == 0) | (seconds_between(F.get(times, i - 1), F.get(times, i)) > gap_hours * 3600)

    first = F.filter(F.sequence(F.lit(0), F.size(times) - 1), begins)
    after = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(times)))
    return F.zip_with(first, after, lambda i, j: F.struct(
        F.get(times, i).alias("episode_start"), F.get(times, j - 1).alias("episode_end"), (j - i).cast("long").alias("n_times")
    ))


def episodes_by_stay(readings: DataFrame, gap_hours: float = 4) -> DataFrame:
    """(stay_id, episodes): all episodes of each stay, for a table or a stream of readings with stay_id and charttime.

    On a stream in update mode, a stay with new rows comes again with all of its episodes, so that joined ones replace their parts.
    """
    times = readings.where("charttime is not null").groupBy("stay_id").agg(F.array_sort(F.collect_set("charttime")).alias("times"))
    return times.select("stay_id", _split(F.col("times"), gap_hours).alias("episodes"))


def monitoring_episodes(by_stay: DataFrame) -> DataFrame:
    """(stay_id, episode_start, episode_end, n_times): one row per episode, n_times its number of different reading times."""
    return by_stay.select("stay_id", F.inline("episodes"))


def stay_readings(catalogued: DataFrame, icustays: DataFrame) -> DataFrame:
    """(stay_id, charttime) of the catalogued rows that name a known stay, also those outside its ICU times."""
    stays = icustays.select(F.col("stay_id").alias("key_id")).distinct()
    return catalogued.join(stays, "key_id", "left_semi").select(F.col("key_id").alias("stay_id"), "charttime")
