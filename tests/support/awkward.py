"""Generate a small store of edge-case data. All athletes, values and corruption are synthetic.

Recordings start just before time block, day and week boundaries, and their record numbers cross
record block boundaries. Values fall on zone boundaries, gaps fall on the pause threshold, and
nullable fields are randomly set to null.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stridelake import schemas
from stridelake.analytics.workouts.laps import LAPS_PER_BLOCK
from stridelake.operators.timeline import BLOCK_SECONDS, RECORDS_PER_BLOCK
from tests.support import fit
from tests.support.tables import to_activity_id, write_table

ATHLETES = (1, 2, 3, 4)
ATHLETE_WITHOUT_SPEED = 4

# Midnights at the start of a week, month, year or default reporting period.
MIDNIGHTS = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(13)] + [
    datetime(2021, 6, 7),
    datetime(2024, 1, 3),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 14),
]
EDGE_RATES = (-1, 0, 1, 153, 154, 173, 174, 188, 189, 195, 196, 204, 205, 254, 255)
EDGE_SPEEDS = (-0.5, 0.0, *(kmh / 3.6 for kmh in (13, 16, 19, 21, 30)), 12.0)
SPORTS = ("running",) * 8 + ("cycling", "cycling", "Running", "running ", "64", None)
NUMBER_TEXTS = (
    "146",
    "146.0",
    "-3.9",
    "1e2",
    "3000000000",
    "NaN",
    "inf",
    "1e999",
    "",
    "7d",
    None,
)


class EdgeCaseStore:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows = {table.name: [] for table in schemas.ALL_TABLES}
        for athlete_id in ATHLETES:
            start_times = sorted(
                {self._start() for _ in range(45 if athlete_id == 1 else 14)}
            )
            for start in start_times:
                self._add_workout(athlete_id, start)
            self._add_nights(athlete_id)
            self._add_profile(athlete_id, start_times)
            for file_index in range(12):
                self._add_landed_workout(athlete_id, file_index, start_times)
                self._add_sleep_file(athlete_id, file_index)
        self._add_nights(5)
        self._add_profile(6, MIDNIGHTS)

    def write(self, output_dir: Path) -> None:
        for table in schemas.ALL_TABLES:
            self.random.shuffle(self.rows[table.name])
            write_table(output_dir, table, self.rows[table.name])

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _with_nulls(self, values: dict, null_rate: float = 0.08) -> dict:
        return {
            name: None if self._chance(null_rate) else value
            for name, value in values.items()
        }

    def _start(self) -> datetime:
        boundary = self._pick(*MIDNIGHTS) + timedelta(
            seconds=self._pick(0, 0, 0, 1, 6) * BLOCK_SECONDS
        )
        return boundary - timedelta(
            seconds=self._pick(0, 1, 30, 31, 70, 200, 600, 1215, 1500)
        )

    def _add_workout(self, athlete_id: int, start: datetime) -> None:
        key = {"athlete_id": athlete_id, "activity_id": to_activity_id(start)}
        summary = {
            "sport": self._pick(*SPORTS),
            "start_time_gmt": start,
            "distance_m": self._pick(0.0, 1234.567, 10_001.113, 42_196.219),
            "total_elapsed_time_s": self._pick(
                0.0, 0.4, 1.0, 29.0, 30.5, 400.0, 900.0, 200_000.0
            ),
            "total_timer_time_s": self._pick(0.0, 600.013, 3601.7),
            "avg_hr": self._pick(120.0, 165.0),
            "max_hr": self._pick(150.0, 199.0),
            "num_laps": self.random.randrange(4),
            "total_ascent": self._pick(0.0, 120.0),
            "workout_rpe": self._pick(0, 1, 4, 5, 6, 7, 8, 9, 10, 70),
            "workout_feel": self._pick(0, 30, 31, 69, 70, 100),
        }
        if self._chance(0.93):
            self.rows["activities"].append(key | self._with_nulls(summary))
        if self._chance(0.9):
            self._add_records(key, start)
        first_lap = self._pick(1, LAPS_PER_BLOCK - 2)
        for _ in range(self._pick(0, 1, 3, 8)):
            start_offset = timedelta(seconds=self._pick(0, 5, 5, 31, 200, 600, 9000))
            lap = {
                "activity_id": key["activity_id"],
                "start_time_gmt": start + start_offset,
                "distance_m": self._pick(0.0, 400.0, 1000.5),
                "total_timer_time_s": self._pick(0.0, 88.5, 301.0),
                "lap_trigger": self._pick("manual", "distance"),
            }
            ids = {"id": len(self.rows["laps"]) * 37 % 1009, "athlete_id": athlete_id}
            lap_number = {"lap_number": first_lap + self.random.randrange(5)}
            self.rows["laps"].append(ids | lap_number | self._with_nulls(lap))

    def _add_records(self, key: dict, timestamp: datetime) -> None:
        record_number = self._pick(1, RECORDS_PER_BLOCK - 5, RECORDS_PER_BLOCK - 40)
        gaps = self._pick((1,), (1, 2, 7), (5, 29, 30), (10, 30, 31, 32))
        null_columns = self._pick(
            [], [], [], ["heart_rate"], ["power"], ["distance", "altitude"]
        )
        null_columns += ["speed"] * (key["athlete_id"] == ATHLETE_WITHOUT_SPEED)
        distance = 0.0
        altitude = -3.0
        heart_rates = (180, 190, 204)
        for _ in range(self._pick(1, 2, 70, 150, 300)):
            if self._chance(0.04):
                heart_rates = self._pick(
                    (174, 204), (180, 190), (120, 160), (None, 0), EDGE_RATES
                )
            speed = (
                self._pick(*EDGE_SPEEDS)
                if self._chance(0.2)
                else self.random.uniform(2, 6)
            )
            sample = {
                "timestamp": timestamp,
                "heart_rate": self._pick(*heart_rates),
                "cadence": self._pick(0, 85),
                "distance": round(distance, 2),
                "power": self._pick(-40, 0, 200, 200, 350, self.random.randrange(900)),
                "speed": speed,
                "altitude": round(altitude, 1),
            }
            sample = self._with_nulls(sample, 0.02) | dict.fromkeys(null_columns)
            self.rows["records"].append(key | sample | {"record_number": record_number})
            pause = self._pick(61, 1199, 1231, BLOCK_SECONDS, 200_000) * self._chance(
                0.01
            )
            timestamp += timedelta(seconds=self._pick(*gaps) + pause)
            record_number += (
                self._pick(2, RECORDS_PER_BLOCK) if self._chance(0.02) else 1
            )
            distance_jump = self._pick(-2500, -30, 700) * self._chance(0.02)
            distance += self._pick(0, 0.99, 1, 25, 50, 100, 133.33) + distance_jump
            altitude += self._pick(-4, -1, -0.2, 0, 0, 0.2, 1, 4)
        if self._chance(0.3) and self.rows["records"][-2:-1]:
            previous, last = self.rows["records"][-2:]
            if previous["activity_id"] == last["activity_id"]:
                previous["timestamp"], last["timestamp"] = (
                    last["timestamp"],
                    previous["timestamp"],
                )

    def _add_nights(self, athlete_id: int) -> None:
        for day in range(2 if athlete_id == 3 else 80):
            sleep_record = {
                "total_sleep_seconds": self._pick(0, 24_000, 27_000),
                "deep_sleep_seconds": self._pick(0, 6000, 2**31 - 1),
                "light_sleep_seconds": self._pick(0, 15_000),
                "rem_sleep_seconds": self._pick(0, 6000),
                "awake_sleep_seconds": 600,
                "avg_sleep_stress": self._pick(14.0, 20.5),
                "overall_score": self.random.randrange(40, 100),
                "avg_overnight_hrv": (
                    61.7 if athlete_id == 2 else self.random.uniform(40, 90)
                ),
                "resting_heart_rate": 46 if day < 40 else self.random.randrange(44, 55),
            }
            if self._chance(0.85):
                key = {
                    "athlete_id": athlete_id,
                    "sleep_id": date(2023, 12, 28) + timedelta(days=day),
                }
                self.rows["sleep"].append(key | self._with_nulls(sleep_record))

    def _settings(self) -> dict:
        def maybe_corrupt(valid: list):
            invalid = (
                [],
                valid[1:],
                valid + valid[-1:],
                valid[::-1],
                [None, *valid[1:]],
            )
            return (
                self._pick(*invalid)
                if self._chance(0.2)
                else self._pick(valid, valid, None)
            )

        return {
            "full_name": self._pick(" Zoé  Exemple ", "", None),
            "hr_edges": maybe_corrupt([self._pick(0, 1, 120), 153, 160, 180, 190, 254]),
            "speed_edges_kmh": maybe_corrupt(
                [self._pick(0.0, 8.5), 10.0, 13.0, 14.5, 19.0, 43.2]
            ),
            "weights": maybe_corrupt([self._pick(-1, 0, 2), 2, 4, 8, 2**31 - 1]),
        }

    def _add_profile(self, athlete_id: int, timestamps: list[datetime]) -> None:
        if athlete_id not in (3, 6):
            self.rows["zone_profiles"].append(
                {"athlete_id": athlete_id} | self._settings()
            )
        for index, timestamp in enumerate(
            self.random.sample(timestamps[3:], 4) * 2 * (athlete_id != 2)
        ):
            edit = {
                "edit_id": athlete_id * 100 + index * 7 % 11,
                "athlete_id": athlete_id,
            }
            edit["edited_at"] = timestamp + timedelta(seconds=self._pick(0, 0, 1))
            self.rows["profile_edits"] += [edit | self._settings()] * self._pick(1, 2)

    def _add_landed_workout(
        self, athlete_id: int, file_index: int, existing_starts: list[datetime]
    ) -> None:
        start = self._pick(
            self._start(),
            self._start(),
            existing_starts[0],
            datetime(2024, 3, 10, 2, 30),
        )
        stem = self._pick("run", "Run", "côte d'été ", "_") + str(file_index)
        self._add_messages(
            {"athlete_id": athlete_id, "file_name": f"{stem}.fit"}, start
        )
        file_name = stem + self._pick(*[".fit"] * 8, ".FIT", ".fit.tmp")
        metadata = {
            "athlete_id": athlete_id,
            "file_name": file_name,
            "landed_at": self._landing_time(),
        }
        self.rows["activity_files"].append(
            metadata | {"content": self._fit_content(start)}
        )

    def _landing_time(self) -> datetime:
        return datetime(2024, 3, self._pick(18, 24, 25, 31))

    def _message_types(self) -> list[str]:
        types = ["session"] * self._pick(0, 1, 1, 2) + ["lap"] * self._pick(0, 1, 3)
        types += ["record"] * self._pick(0, 25) + ["event"]
        return self.random.sample(types, len(types))

    def _add_messages(self, file_key: dict, start: datetime) -> None:
        def generate_timestamp_string(range_seconds: int) -> str | None:
            timestamp = start + timedelta(seconds=self.random.randrange(range_seconds))
            return self._pick(
                *[str(timestamp)] * 6, None, "2024-02-30 10:00:00", "2024"
            )

        summary_fields = [
            "total_distance",
            "total_calories",
            "num_laps",
            "unknown_192",
            "unknown_193",
        ]
        sensor_fields = [
            "heart_rate",
            "heart_rate",
            "power",
            "enhanced_speed",
            "speed",
            None,
        ]
        first_index = self._pick(0, RECORDS_PER_BLOCK - 9)
        for index, message_type in enumerate(self._message_types(), first_index):
            if message_type == "record":
                pairs = [("timestamp", generate_timestamp_string(20))]
            else:
                pairs = [
                    ("start_time", generate_timestamp_string(2)),
                    ("sport", self._pick(*SPORTS)),
                ]
                pairs += [("lap_trigger", " Manual")]
            names = sensor_fields if message_type == "record" else summary_fields
            pairs += [
                (name, self._pick(*NUMBER_TEXTS))
                for name in self.random.choices(names, k=4)
            ]
            fields = [
                {"name": name, "value": text}
                for name, text in pairs
                if self._chance(0.8)
            ]
            message = self._with_nulls(
                {"message_type": message_type, "fields": fields}, 0.04
            )
            message["error"] = (
                self._pick("cut short", "") if self._chance(0.006) else None
            )
            row = file_key | message | {"message_index": index}
            self.rows["activity_messages"] += [row] * self._pick(1, 1, 1, 2)

    def _fit_content(self, start: datetime) -> bytes:
        message_numbers = {
            "session": fit.SESSION,
            "lap": fit.LAP,
            "record": fit.RECORD,
            "event": fit.EVENT,
        }
        extra_field_numbers = (
            3,
            4,
            7,
            8,
            9,
            11,
            15,
            16,
            17,
            18,
            22,
            23,
            24,
            26,
            73,
            78,
            99,
            192,
            193,
        )
        body = b""
        for message_type in self._message_types():
            timestamp = fit.fit_time(start) + self.random.randrange(
                20 if message_type == "record" else 2
            )
            fields = [
                (2, 4, timestamp),
                (253, 4, timestamp),
                (5, 1, self._pick(1, 1, 2, 64)),
            ]
            fields += [(25, 1, self._pick(1, 2))]
            for field_number in self.random.choices(
                extra_field_numbers, k=self._pick(0, 12)
            ):
                size = self._pick(1, 2, 3, 4)
                fields.append(
                    (field_number, size, self._pick(2, 7, 150, 256**size - 2))
                )
            fields = [
                (n, size, None if self._chance(0.1) else raw) for n, size, raw in fields
            ]
            body += fit.entry(
                message_numbers[message_type],
                [field for field in fields if self._chance(0.8)],
                local_type=self.random.randrange(16),
                order=self._pick("little", "big"),
                developer_bytes=self._pick(0, 0, 3),
            )
        valid = fit.add_header_and_crc(body, self._pick(12, 14))
        overwritten = valid[:20] + b"?" + valid[21:]
        corrupted = (
            b"",
            valid[:-1],
            valid + b"\0",
            overwritten,
            fit.add_header_and_crc(body[:-1]),
        )
        return self._pick(*corrupted) if self._chance(0.2) else valid

    def _add_sleep_file(self, athlete_id: int, file_index: int) -> None:
        def generate_metric():
            return self._pick(
                46, 46.0, 46.9, -0.5, 600, 3e9, "46", True, [46], {"value": 46}, None
            )

        day = self._pick(
            *(f"2024-03-{day}" for day in (10, 11, 19, 20, 21)), "2022-01-01"
        )
        if self._chance(0.15):
            day = self._pick(
                "2024-02-30", "2024-3-9", "2024-03-19T00:00", "", None, 20240319
            )
        scores = self._pick(
            {"overall": {"value": generate_metric()}}, {"overall": None}, [1], "", None
        )
        daily_sleep = {
            "sleepScores": scores,
            "calendarDate": day,
            "levels": list(range(30)),
        }
        daily_sleep |= {
            name: generate_metric() for name in ("sleepTimeSeconds", "avgSleepStress")
        }
        daily_sleep |= {"awakeSleepSeconds": generate_metric(), "restingHeartRate": 99}
        document = {"dailySleepDTO": daily_sleep, "avgOvernightHrv": generate_metric()}
        text = json.dumps(
            document | {"restingHeartRate": generate_metric()},
            indent=self._pick(None, 2),
        )
        if self._chance(0.25):
            malformed = (
                "",
                "null",
                "{}",
                text[:-1],
                f"[{text}]",
                text + text,
                text + "]",
            )
            text = self._pick(*malformed, text.replace('"', "'"))
        pattern = self._pick(
            *["sleep_{}.json"] * 8, "Sleep_{}.json", "sleep_{}.json.tmp"
        )
        file_name = pattern.format(file_index)
        metadata = {
            "athlete_id": athlete_id,
            "file_name": file_name,
            "landed_at": self._landing_time(),
        }
        self.rows["sleep_files"].append(metadata | {"content": text})
