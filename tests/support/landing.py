"""Landing folder helpers for tests. All workout and sleep data is synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

from stridelake.sources import landing
from stridelake.sources.file_systems import entries


def write_landed_file(
    root: str, path: str, content: bytes, landed: datetime | None = None
) -> None:
    file = Path(f"{root}/{path}")
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    if landed:
        os.utime(file, (landed.timestamp(),) * 2)


def inject_listing_failure(
    monkeypatch, folder_name: str, error_type: type[Exception]
) -> None:
    """Make listing fail for folders with this name. File permissions would not stop a superuser."""

    def failing_entries(filesystem, folder: str):
        if folder.endswith(f"/{folder_name}"):
            raise error_type(folder)
        return entries(filesystem, folder)

    monkeypatch.setattr(landing, "entries", failing_entries)


def make_sleep_document(day: str, resting_heart_rate: float = 46.0) -> bytes:
    document = {
        "dailySleepDTO": {"calendarDate": day},
        "restingHeartRate": resting_heart_rate,
    }
    return json.dumps(document, indent=2).encode()


class Landing:
    """Two landing roots and a store path under one folder. Files get mtimes one minute apart."""

    def __init__(self, folder: Path):
        self.activities = str(folder / "activities")
        self.sleep = str(folder / "sleep")
        self.store = str(folder / "store")
        self._clock = 1_711_000_000
        for root in (self.activities, self.sleep):
            os.mkdir(root)

    def add(
        self, root: str, file_name: str, content: bytes, athlete_id: int = 1
    ) -> Path:
        file = Path(root) / f"athlete_id={athlete_id}" / file_name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        self._clock += 60
        os.utime(file, (self._clock, self._clock))
        return file
