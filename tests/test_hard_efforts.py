from datetime import datetime, timedelta

from stridelake.analytics.workouts.hard_efforts import hard_effort_intervals
from stridelake.operators.timeline import BLOCK_SECONDS
from stridelake.schemas import RECORDS
from tests.support.compare import assert_same_rows
from tests.support.tables import activity, make_df, samples


def test_intervals_are_merged_and_numbered_across_blocks(spark):
    midnight = datetime(2024, 3, 1)
    block = BLOCK_SECONDS
    intervals = [
        (100, 200),
        # Both cross a block boundary. Once merged, only the first meets the minimum duration.
        (block - 30, block + 30),
        (2 * block - 20, 2 * block + 20),
        # Spans an entire block.
        (3 * block - 100, 4 * block + 100),
        (4 * block + 500, 4 * block + 600),
    ]
    seconds = range(0, 5 * block, 10)
    heart_rates = [
        180 if any(a <= second <= b for a, b in intervals) else 120
        for second in seconds
    ]
    records_df = make_df(
        spark, RECORDS, samples(activity(midnight), seconds, heart_rate=heart_rates)
    )
    expected = [
        (1, 100, 100, 11, None),
        (2, block - 30, 60, 7, block - 230),
        (3, 3 * block - 100, block + 200, block // 10 + 21, 2 * block - 130),
        (4, 4 * block + 500, 100, 11, 400),
    ]
    columns = ("interval_number", "start_time", "duration_s", "samples", "recovery_s")
    assert_same_rows(
        hard_effort_intervals(records_df).select(*columns),
        [
            (number, midnight + timedelta(seconds=offset), *rest)
            for number, offset, *rest in expected
        ],
    )
