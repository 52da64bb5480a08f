"""Power curve: an athlete's best mean power over fixed durations.

A sample's power is held constant until the next sample or the start of a pause, so cumulative work
is piecewise linear in time. The best window starts or ends at a power change point, so only those
points are evaluated and recordings are never exploded to one row per second.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    highest,
    lowest,
    preceding_rows,
)
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.operators.timeline import (
    MAX_GAP_SECONDS,
    time_ordered_window,
    time_block,
    assign_overlapping_time_blocks,
)
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

POWER_SPORTS = ("running", "cycling")
DURATIONS_S = (5, 60, 300, 1200)

# A sample covers its own second and is carried forward for at most MAX_GAP_SECONDS more.
_HOLD_SECONDS = MAX_GAP_SECONDS + 1


def power_curve(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the best positive mean power per athlete, sport and duration.

    Each row includes the id of the earliest activity that achieved it.
    """
    second, work = col("second"), col("work")

    def cumulative_work_at(offset: int) -> Column:
        window = time_ordered_window().rangeBetween(Window.unboundedPreceding, offset)
        last_point = {
            name: last(name).over(window) for name in ("second", "power", "work")
        }
        total_work = last_point["work"] + last_point["power"] * (
            second + offset - last_point["second"]
        )
        return coalesce(total_work, lit(0))

    def max_window_work(duration: int) -> Column:
        forward_work = when(
            second + duration <= col("closes"), cumulative_work_at(duration) - work
        )
        backward_work = when(
            second - duration >= col("opens"), work - cumulative_work_at(-duration)
        )
        return greatest(forward_work, backward_work)

    work_by_duration = {
        str(duration): max_window_work(duration) for duration in DURATIONS_S
    }
    sort_key = struct((-work).alias("less"), "activity_id")
    return (
        _find_power_change_points(activities, records)
        .withColumns(work_by_duration)
        .filter(time_block() == col(BLOCK))
        .groupBy(*ACTIVITY_KEY, BLOCK, "sport")
        .agg(*[F.max(name).alias(name) for name in work_by_duration])
        .unpivot([*ACTIVITY_KEY, "sport"], list(work_by_duration), "duration_s", "work")
        .filter(work > 0)
        .groupBy(
            *ATHLETE_KEY, "sport", col("duration_s").cast("int").alias("duration_s")
        )
        .agg(
            F.max(work).alias("work"),
            F.min(sort_key)["activity_id"].alias("activity_id"),
        )
        .withColumn("best_power", work / col("duration_s"))
        .select(*ATHLETE_KEY, "sport", "duration_s", "best_power", "activity_id")
    )


def _find_power_change_points(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Return each power change point with its new ``power`` and the block's cumulative ``work``.

    ``opens`` (inclusive) and ``closes`` (exclusive) are the bounds of the whole recording.
    """
    second = col("second")
    max_duration = max(DURATIONS_S)
    power_activities = activities.filter(col("sport").isin(*POWER_SPORTS)).select(
        *ACTIVITY_KEY, "sport"
    )
    records = prune_by_activity_keys(records, power_activities)
    samples = with_group_aggregates(
        assign_overlapping_time_blocks(
            records, look_back=max_duration + _HOLD_SECONDS, look_ahead=max_duration
        ),
        ACTIVITY_KEY,
        second,
        overall={
            "opens": lowest(second),
            "closes": highest(second + 1),
            "peak": highest(col("power")),
        },
        groups=power_activities,
    ).filter(col("peak") > 0)

    sample_end = least("following", second + _HOLD_SECONDS, "closes")
    power = zeroifnull("power")
    sample_work = power * (sample_end - second)
    sample_point = struct(
        second, power.alias("power"), col("work_before").alias("work")
    )
    pause_point = struct(
        sample_end.alias("second"),
        lit(0).alias("power"),
        (col("work_before") + sample_work).alias("work"),
    )
    is_contiguous = sample_end == col("following")
    change_points = when(is_contiguous, array(sample_point)).otherwise(
        array(sample_point, pause_point)
    )
    work_before = coalesce(
        F.sum(sample_work).over(preceding_rows(time_ordered_window())), lit(0)
    )
    return (
        samples.withColumn("following", lead(second).over(time_ordered_window()))
        .withColumn("work_before", work_before)
        .select(*ACTIVITY_KEY, BLOCK, "sport", "opens", "closes", inline(change_points))
    )


def query_power_curve(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each athlete's best mean running and cycling power over 5 seconds to 20 minutes."""
    store = Store(spark, store_dir).snapshot()
    return power_curve(store.activities, store.records)
