"""Tests for the sort order of resampled records."""

from stridelake.analytics.workouts.sampling import resample_records
from tests.support.recordings import make_store_with_recordings


def test_resampled_records_are_sorted_by_activity_athlete_and_timestamp(
    spark, tmp_path
):
    resampled_df = resample_records(make_store_with_recordings(spark, tmp_path).records)
    keys = resampled_df.select("activity_id", "athlete_id", "timestamp").collect()
    assert len(keys) == 40 * 1999 and keys == sorted(set(keys))
