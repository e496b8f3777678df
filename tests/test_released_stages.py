"""Reports leave no more cached than the latest one needs."""

from cohortforge.plans import reports as R


def _cached(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_reports_release_the_stages_of_those_before(spark, data_root):
    data_dir, counts = f"{data_root}/sf0.001", []
    R.release_reports(spark)
    before = _cached(spark)
    for _ in range(3):
        for report in (R.study_dataset, R.event_outcome_counts, R.out_of_range_values):
            report(spark, data_dir).collect()
        counts.append(_cached(spark))
    assert len(set(counts)) == 1
    R.release_reports(spark)
    assert _cached(spark) == before
