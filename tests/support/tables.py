"""Build small test tables from dictionaries. Omitted columns default to null."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.schemas import Table


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.ddl)))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(table.ddl)
    )


def write_table(store_dir: Path, table: Table, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(table, rows), store_dir / f"{table.name}.parquet")


def to_activity_id(start: datetime) -> int:
    return int(f"{start:%Y%m%d%H%M%S}")


def activity(start: datetime, athlete_id: int = 1, **values) -> dict:
    key = {"athlete_id": athlete_id, "activity_id": to_activity_id(start)}
    return key | {"sport": "running", "start_time_gmt": start} | values


def samples(activity_row: dict, seconds=None, **sensors: list) -> list[dict]:
    """Build an activity's records from one list per sensor, one second apart by default."""
    readings = [
        dict(zip(sensors, values)) for values in zip(*sensors.values(), strict=True)
    ]
    seconds = seconds or range(len(readings))
    return [
        {
            "athlete_id": activity_row["athlete_id"],
            "activity_id": activity_row["activity_id"],
            "record_number": record_number,
            "timestamp": activity_row["start_time_gmt"] + timedelta(seconds=offset),
            **reading,
        }
        for record_number, (offset, reading) in enumerate(zip(seconds, readings), 1)
    ]
