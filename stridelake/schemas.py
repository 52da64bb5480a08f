"""Schemas and keys of the store's tables.

Timestamps are timezone-naive GMT with second precision. Two athletes who start in the same second
share an ``activity_id``, so an activity is always identified by the composite ``ACTIVITY_KEY``.
"""

from dataclasses import dataclass, replace

ATHLETE_KEY = ["athlete_id"]
ACTIVITY_KEY = ["athlete_id", "activity_id"]
NIGHT_KEY = ["athlete_id", "sleep_id"]
FILE_KEY = ["athlete_id", "file_name"]


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    The table is partitioned by the month derived from ``filed_by``, which names an activity ID,
    date or timestamp column. ``numbered_by`` names the sequence column within an activity.
    A missing ``optional`` table is read as empty.
    """

    name: str
    types: dict[str, str]
    filed_by: str | None = None
    numbered_by: str | None = None
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def by_activity(self) -> bool:
        return self.filed_by == "activity_id"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


ACTIVITIES = Table(
    "activities",
    {
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "sport": "string",
        "start_time_gmt": "timestamp_ntz",
        "distance_m": "double",
        "total_elapsed_time_s": "double",
        "total_timer_time_s": "double",
        "calories": "double",
        "avg_hr": "double",
        "max_hr": "double",
        "avg_cadence": "double",
        "num_laps": "int",
        "total_ascent": "double",
        "total_descent": "double",
        "workout_rpe": "int",
        "workout_feel": "int",
    },
    filed_by="activity_id",
)

LAPS = Table(
    "laps",
    {
        "id": "bigint",
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "lap_number": "int",
        "start_time_gmt": "timestamp_ntz",
        "distance_m": "double",
        "total_elapsed_time_s": "double",
        "total_timer_time_s": "double",
        "avg_hr": "double",
        "max_hr": "double",
        "calories": "double",
        "lap_trigger": "string",
    },
    filed_by="activity_id",
    numbered_by="lap_number",
)

# One row per sensor sample. Distance is cumulative metres and speed is metres per second.
RECORDS = Table(
    "records",
    {
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "timestamp": "timestamp_ntz",
        "record_number": "int",
        "heart_rate": "int",
        "cadence": "int",
        "distance": "double",
        "power": "int",
        "speed": "double",
        "altitude": "double",
    },
    filed_by="activity_id",
    numbered_by="record_number",
)

# One row per night; sleep_id is the wake-up date.
SLEEP = Table(
    "sleep",
    {
        "athlete_id": "bigint",
        "sleep_id": "date",
        "total_sleep_seconds": "int",
        "deep_sleep_seconds": "int",
        "light_sleep_seconds": "int",
        "rem_sleep_seconds": "int",
        "awake_sleep_seconds": "int",
        "avg_sleep_stress": "double",
        "overall_score": "int",
        "avg_overnight_hrv": "double",
        "resting_heart_rate": "int",
    },
    filed_by="sleep_id",
)
SLEEP_MEASURES = [column for column in SLEEP.columns if column not in NIGHT_KEY]

_PROFILE_COLUMN_TYPES = {
    "full_name": "string",
    "hr_edges": "array<int>",
    "speed_edges_kmh": "array<double>",
    "weights": "array<int>",
}
PROFILE_SETTINGS = list(_PROFILE_COLUMN_TYPES)
ZONE_PROFILES = Table(
    "zone_profiles", {"athlete_id": "bigint", **_PROFILE_COLUMN_TYPES}, optional=True
)
PROFILE_EDITS = Table(
    "profile_edits",
    {
        "edit_id": "bigint",
        "athlete_id": "bigint",
        "edited_at": "timestamp_ntz",
        **_PROFILE_COLUMN_TYPES,
    },
    optional=True,
)

# Profiles with all accepted edits applied, and the rejected edits.
CURRENT_PROFILES = Table(
    "current_profiles", {**ZONE_PROFILES.types, "edit_id": "bigint", "action": "string"}
)
REFUSED_EDITS = Table(
    "refused_edits", {**PROFILE_EDITS.types, "reason": "string"}, optional=True
)

# One row per treadmill test: speed and heart rate at both ventilatory thresholds and at maximum.
LAB_TESTS = Table(
    "lab_tests",
    {
        "test_id": "bigint",
        "athlete_id": "bigint",
        "test_date": "date",
        "vt1_speed_kmh": "double",
        "vt1_hr": "int",
        "vt2_speed_kmh": "double",
        "vt2_hr": "int",
        "mas_kmh": "double",
        "max_hr": "int",
    },
    optional=True,
)

# Landed input stored as tables: raw file contents, or externally decoded messages.
_LANDED_FILE_COLUMN_TYPES = {
    "athlete_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
}
ACTIVITY_FILES = Table(
    "activity_files", {**_LANDED_FILE_COLUMN_TYPES, "content": "binary"}
)
SLEEP_FILES = Table("sleep_files", {**_LANDED_FILE_COLUMN_TYPES, "content": "string"})
ACTIVITY_MESSAGES = Table(
    "activity_messages",
    {
        "athlete_id": "bigint",
        "file_name": "string",
        "message_index": "bigint",
        "message_type": "string",
        "fields": "array<struct<name: string, value: string>>",
        "error": "string",
    },
)

# The import outcome of each landed file, and the raw content of rejected files.
IMPORT_LOG = Table(
    "import_log",
    {
        **_LANDED_FILE_COLUMN_TYPES,
        "kind": "string",
        "item": "string",
        "status": "string",
        "reason": "string",
    },
    filed_by="landed_at",
    optional=True,
)
REJECTED_FILES = Table(
    "rejected_files",
    {
        **_LANDED_FILE_COLUMN_TYPES,
        "kind": "string",
        "reason": "string",
        "content": "binary",
    },
    filed_by="landed_at",
    optional=True,
)

# The status of every file in the landing directories as of the last reconciliation.
LANDING_AUDIT = Table(
    "landing_account",
    {
        "kind": "string",
        "path": "string",
        "athlete_id": "bigint",
        "status": "string",
        "size_bytes": "bigint",
        "stored_rows": "bigint",
    },
)

# One row per table in each single-athlete database file opened by a migration.
MIGRATION_LOG = Table(
    "migration_log",
    {
        **_LANDED_FILE_COLUMN_TYPES,
        "table_name": "string",
        "status": "string",
        "reason": "string",
        "rows_in_file": "bigint",
        "rows_added": "bigint",
        "rows_skipped": "bigint",
    },
    optional=True,
)

TRAINING_TABLES = (ACTIVITIES, LAPS, RECORDS, SLEEP)

# Files that superseded a stored activity or night, and the rows each one replaced.
REVISIONS = Table(
    "revisions",
    {**_LANDED_FILE_COLUMN_TYPES, "kind": "string", "item": "string"},
    optional=True,
)
REPLACED_TABLES = {
    table.name: replace(
        table,
        name=f"replaced_{table.name}",
        types=table.types | _LANDED_FILE_COLUMN_TYPES,
        optional=True,
    )
    for table in TRAINING_TABLES
}

ALL_TABLES = (
    *TRAINING_TABLES,
    ZONE_PROFILES,
    PROFILE_EDITS,
    LAB_TESTS,
    ACTIVITY_FILES,
    SLEEP_FILES,
    ACTIVITY_MESSAGES,
    IMPORT_LOG,
    REJECTED_FILES,
)
DERIVED_TABLES = (
    CURRENT_PROFILES,
    REFUSED_EDITS,
    LANDING_AUDIT,
    MIGRATION_LOG,
    REVISIONS,
    *REPLACED_TABLES.values(),
)
