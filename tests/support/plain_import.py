"""Plain Python reference implementation of the import rules, used to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.fit import reference_decode
from tests.support.tables import to_activity_id


@dataclass
class LandedFile:
    athlete_id: int
    kind: str
    file_name: str
    landed_at: datetime
    item: int | date | None = None
    session: dict = field(default_factory=dict)
    laps: dict[int, dict] = field(default_factory=dict)
    records: dict[int, dict] = field(default_factory=dict)


def read_table_rows(store_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(store_dir) / f"{table_name}.parquet", columns=list(columns) or None
    )
    return list(zip(*table.to_pydict().values()))


def read_landed_files(store_dir: str) -> list[LandedFile]:
    files = []
    for athlete_id, name, landed_at, content in read_table_rows(
        store_dir, "activity_files"
    ):
        if name.endswith(".fit"):
            files.append(LandedFile(athlete_id, "activity", name, landed_at))
            _read_activity(files[-1], content)
    for athlete_id, name, landed_at, content in read_table_rows(
        store_dir, "sleep_files"
    ):
        if name.startswith("sleep_") and name.endswith(".json"):
            files.append(
                LandedFile(
                    athlete_id, "sleep", name, landed_at, _parse_sleep_date(content)
                )
            )
    return files


def read_stored_keys(store_dir: str) -> set[tuple]:
    activity_keys = read_table_rows(
        store_dir, "activities", "athlete_id", "activity_id"
    )
    return {
        *activity_keys,
        *read_table_rows(store_dir, "sleep", "athlete_id", "sleep_id"),
    }


def run_import(
    files: list[LandedFile], seen_keys: set[tuple], by_arrival: bool = False
) -> list[tuple[LandedFile, str]]:
    """Return each file with its import status, adding the file keys to ``seen_keys`` in place."""
    outcomes = []
    for file in sorted(
        files, key=lambda f: (by_arrival and f.landed_at, f.file_name.encode())
    ):
        key = (file.athlete_id, file.item)
        status = (
            "rejected"
            if file.item is None
            else "duplicate" if key in seen_keys else "imported"
        )
        seen_keys.add(key)
        outcomes.append((file, status))
    return outcomes


def _read_activity(file: LandedFile, content: bytes) -> None:
    seen_timestamps, record_number = set(), 0
    for _, message_type, fields in reference_decode(content) or []:
        if message_type == "session":
            file.session |= fields
        elif message_type == "lap":
            file.laps[len(file.laps) + 1] = fields
        elif fields:
            record_number += 1
            if (
                fields.get("timestamp") is None
                or fields["timestamp"] not in seen_timestamps
            ):
                file.records[record_number] = fields
            seen_timestamps.add(fields.get("timestamp"))
    start = file.session.get("start_time") or file.laps.get(1, {}).get("start_time")
    file.item = start and to_activity_id(start)


def _parse_sleep_date(content: str) -> date | None:
    try:
        day = json.loads(content)["dailySleepDTO"]["calendarDate"]
        return (
            date.fromisoformat(day) if re.fullmatch(r"\d{4}-\d\d-\d\d", day) else None
        )
    except (ValueError, KeyError, TypeError):
        return None
