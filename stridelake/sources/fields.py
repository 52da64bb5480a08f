"""The FIT messages and fields to extract, and their mapping to table columns."""

from dataclasses import dataclass
from datetime import datetime

from stridelake.schemas import ACTIVITIES, LAPS, RECORDS, Table

# Enum names by code. Unknown codes fall back to the number as a string.
SPORTS = {
    0: "generic",
    1: "running",
    2: "cycling",
    5: "swimming",
    10: "training",
    11: "walking",
    17: "hiking",
}
LAP_TRIGGERS = {0: "manual", 1: "time", 2: "distance", 7: "session_end"}
RUNNING_CODE = 1

# FIT timestamps are seconds since this epoch, in GMT.
FIT_EPOCH = datetime(1989, 12, 31)


@dataclass(frozen=True)
class Field:
    """A FIT field's number, name and target column (None if it is not stored).

    Numeric values are decoded as ``raw / scale - offset``. If ``sport_field`` is set, this
    definition applies only to messages where the field with that number is ``RUNNING_CODE``.
    """

    number: int
    name: str
    column: str | None
    scale: int = 1
    offset: int = 0
    is_time: bool = False
    codes: dict[int, str] | None = None
    sport_field: int | None = None

    @property
    def is_number(self) -> bool:
        return not (self.is_time or self.codes)


@dataclass(frozen=True)
class MessageType:
    number: int
    name: str
    table: Table
    fields: tuple[Field, ...]

    @property
    def stored_fields(self) -> list[Field]:
        return [field for field in self.fields if field.column]


_SUMMARY_FIELDS = (
    Field(2, "start_time", "start_time_gmt", is_time=True),
    Field(7, "total_elapsed_time", "total_elapsed_time_s", scale=1000),
    Field(8, "total_timer_time", "total_timer_time_s", scale=1000),
    Field(9, "total_distance", "distance_m", scale=100),
    Field(11, "total_calories", "calories"),
)

SESSION = MessageType(
    18,
    "session",
    ACTIVITIES,
    (
        *_SUMMARY_FIELDS,
        Field(5, "sport", "sport", codes=SPORTS),
        Field(16, "avg_heart_rate", "avg_hr"),
        Field(17, "max_heart_rate", "max_hr"),
        Field(18, "avg_running_cadence", "avg_cadence", sport_field=5),
        Field(22, "total_ascent", "total_ascent"),
        Field(23, "total_descent", "total_descent"),
        Field(26, "num_laps", "num_laps"),
        Field(192, "unknown_192", "workout_feel"),
        Field(193, "unknown_193", "workout_rpe"),
    ),
)

LAP = MessageType(
    19,
    "lap",
    LAPS,
    (
        *_SUMMARY_FIELDS,
        Field(15, "avg_heart_rate", "avg_hr"),
        Field(16, "max_heart_rate", "max_hr"),
        Field(17, "avg_running_cadence", None, sport_field=25),
        Field(24, "lap_trigger", "lap_trigger", codes=LAP_TRIGGERS),
    ),
)

RECORD = MessageType(
    20,
    "record",
    RECORDS,
    (
        Field(253, "timestamp", "timestamp", is_time=True),
        Field(3, "heart_rate", "heart_rate"),
        Field(4, "cadence", "cadence"),
        Field(5, "distance", "distance", scale=100),
        Field(7, "power", "power"),
        Field(73, "enhanced_speed", "speed", scale=1000),
        Field(78, "enhanced_altitude", "altitude", scale=5, offset=500),
    ),
)

MESSAGE_TYPES = (SESSION, LAP, RECORD)
