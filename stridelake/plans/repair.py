"""Write a repaired copy of a store, with a log of every change.

Orphan laps are relinked to their activity, laps and records with no matching activity are
quarantined, and implausible heart rates and running speeds are set to null.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from stridelake import schemas
from stridelake.functions.dates import activity_id_from_timestamp
from stridelake.functions.numbers import speed_kmh
from stridelake.functions.zones import MAX_RUNNING_KMH, has_plausible_hr
from stridelake.operators.asof import asof_join
from stridelake.operators.bloom import bloom_might_contain
from stridelake.operators.lookups import left_join_salted
from stridelake.operators.pruning import SPORT, sport_group
from stridelake.operators.timeline import RECORDS_PER_BLOCK
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY, LAPS, RECORDS, Table
from stridelake.session import run_concurrently
from stridelake.sources.filing import repartition_and_left_join
from stridelake.sources.folders import (
    child_names,
    checkpoint_with_metrics,
    new_scratch_path,
    staging_area,
)
from stridelake.sources.store import Change, Store

REPAIR_LOG = Table(
    "repair_log",
    {
        "table_name": "string",
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "row_id": "bigint",
        "action": "string",
        "old_value": "double",
    },
)
QUARANTINE_TABLES = {
    table.name: Table(f"quarantined_{table.name}", {**table.types, "reason": "string"})
    for table in (LAPS, RECORDS)
}

_PASSTHROUGH_TABLES = (
    schemas.ACTIVITIES,
    schemas.SLEEP,
    schemas.ZONE_PROFILES,
    schemas.PROFILE_EDITS,
    schemas.LAB_TESTS,
    schemas.IMPORT_LOG,
    schemas.REJECTED_FILES,
    *schemas.DERIVED_TABLES,
)
# Size of the activity ID range that covers one day.
_IDS_PER_DAY = 10**6


def repair_store(store: Store, output_dir: str) -> DataFrame:
    """Write a repaired copy, its ``QUARANTINE_TABLES`` and its ``REPAIR_LOG`` to a new folder.

    The write is one atomic commit, so reports never see a partial copy. Returns the repair log.
    """
    if child_names(store.spark, str(output_dir)):
        raise FileExistsError(f"{output_dir} is not empty")
    store, repaired_store = store.snapshot(), Store(store.spark, output_dir)
    activities = store.activities
    sports = activities.select(*ACTIVITY_KEY, sport_group().alias(SPORT))
    laps = _relink_orphan_laps(store.laps, activities)
    passthrough_tables = filter(store.has, _PASSTHROUGH_TABLES)
    with repaired_store.change() as change:
        run_concurrently(
            store.spark,
            lambda: _repair_laps(change, laps, sports),
            lambda: _repair_records(change, store.records.drop(SPORT), sports),
            *[
                partial(change.append, table, store.read(table))
                for table in passthrough_tables
            ],
        )
    return repaired_store.read(REPAIR_LOG)


def _relink_orphan_laps(laps: DataFrame, activities: DataFrame) -> DataFrame:
    """Return all laps, linking each orphan to the latest undated activity in the prior 24 hours."""
    laps = laps.select(*LAPS.columns)
    is_orphan = col("activity_id").isNull() & col("start_time_gmt").isNotNull()
    orphans = laps.filter(is_orphan).withColumn(
        "moment", activity_id_from_timestamp("start_time_gmt")
    )
    undated_activities = activities.filter(col("start_time_gmt").isNull())
    candidates = undated_activities.select(*ACTIVITY_KEY, "activity_id").toDF(
        *ATHLETE_KEY, "moment", "candidate"
    )
    min_activity_id = activity_id_from_timestamp(
        col("start_time_gmt") - expr("INTERVAL 24 HOURS")
    )
    matched_id = when(col("candidate") >= min_activity_id, col("candidate"))
    joined = asof_join(
        orphans, candidates, ATHLETE_KEY, "moment", "candidate", _IDS_PER_DAY
    )
    joined = joined.withColumns(
        {"activity_id": matched_id, "is_relinked": matched_id.isNotNull()}
    )
    return laps.filter(~is_orphan).unionByName(joined, allowMissingColumns=True)


def _repair_laps(change: Change, laps: DataFrame, sports: DataFrame) -> None:
    with staging_area(change.spark) as stage:
        laps = stage(_join_activity_sports(laps, sports, "id"))
        change.append(LAPS, laps.filter(isnotnull(SPORT)))
        _write_quarantine_and_log(change, LAPS, laps, "id", {})


def _repair_records(change: Change, records: DataFrame, sports: DataFrame) -> None:
    """Clean the records, shuffling and writing them once. Only repair candidates are also staged."""
    is_invalid_speed = ~((speed_kmh() >= 0) & (speed_kmh() < MAX_RUNNING_KMH))
    repair_rules = {
        "hr_cleared": ("heart_rate", ~has_plausible_hr()),
        "speed_cleared": ("speed", (col(SPORT) == "running") & is_invalid_speed),
    }
    cleaned_cols = {
        name: when(is_invalid, None).otherwise(col(name))
        for name, is_invalid in repair_rules.values()
    }
    matched_records = repartition_and_left_join(records, sports).filter(
        isnotnull(SPORT)
    )
    change.append(RECORDS, matched_records.withColumns(cleaned_cols))

    orphan_keys = (
        records.select(*ACTIVITY_KEY).distinct().join(sports, ACTIVITY_KEY, "left")
    )
    orphan_keys, metrics = checkpoint_with_metrics(
        orphan_keys.filter(isnull(SPORT)), count=count("*")
    )
    may_be_orphan = bloom_might_contain(orphan_keys, ACTIVITY_KEY, metrics["count"])
    candidates = records.filter(~has_plausible_hr() | is_invalid_speed | may_be_orphan)
    needs_repair = reduce(
        Column.__or__,
        [is_invalid for _, is_invalid in repair_rules.values()],
        isnull(SPORT),
    )
    with staging_area(change.spark) as stage:
        invalid_records = stage(
            _join_activity_sports(candidates, sports, "record_number").filter(
                needs_repair
            )
        )
        _write_quarantine_and_log(
            change, RECORDS, invalid_records, "record_number", repair_rules
        )


def _join_activity_sports(
    df: DataFrame, sports: DataFrame, row_id_col: str
) -> DataFrame:
    salt = zeroifnull(floor(col(row_id_col) / RECORDS_PER_BLOCK))
    return left_join_salted(df, sports, ACTIVITY_KEY, salt)


def _write_quarantine_and_log(
    change: Change,
    table: Table,
    df: DataFrame,
    row_id_col: str,
    repair_rules: dict[str, tuple[str, Column]],
) -> None:
    """Quarantine orphan rows and append to the repair log.

    ``repair_rules`` maps each action to the column it sets to null and the condition for doing so.
    """

    def build_log_entries(
        affected_rows: DataFrame, action: str, old_value: Column
    ) -> DataFrame:
        entry_cols = (
            col(row_id_col).cast("bigint"),
            lit(action),
            old_value.cast("double"),
        )
        return affected_rows.select(lit(table.name), *ACTIVITY_KEY, *entry_cols).toDF(
            *REPAIR_LOG.columns
        )

    orphans = df.filter(isnull(SPORT))
    matched_rows = df.filter(isnotnull(SPORT))
    reason = when(isnull("activity_id"), "no activity id").otherwise("no such activity")
    change.append(QUARANTINE_TABLES[table.name], orphans.withColumn("reason", reason))
    entries = [build_log_entries(orphans, "quarantined", lit(None))]
    for action, (name, is_invalid) in repair_rules.items():
        entries.append(
            build_log_entries(matched_rows.filter(is_invalid), action, col(name))
        )
    if table == LAPS:
        entries.append(
            build_log_entries(matched_rows.filter("is_relinked"), "relinked", lit(None))
        )
    change.append(REPAIR_LOG, reduce(DataFrame.union, entries))


def query_repair_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write a repaired copy of the store to scratch space; return the repair log."""
    return repair_store(Store(spark, store_dir), new_scratch_path(spark, "repaired"))
