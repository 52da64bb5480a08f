"""Expose a store's four tables as named views to SQL clients that don't use this library.

The store contains one init script for Spark SQL and one for DuckDB. Both are static: given the
store path, they look up the latest commit and define ``activities``, ``laps``, ``records`` and
``sleep`` as views over only the parts it references. No server is needed, superseded and
uncommitted folders are never listed, and all four views reflect the same commit.
"""

from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.schemas import TRAINING_TABLES, Table
from stridelake.sources.commits import COMMITS_FOLDER
from stridelake.sources.folders import create_file_atomically

SPARK_SCRIPT = "tables.spark.sql"
DUCKDB_SCRIPT = "tables.duckdb.sql"

_SPARK_HEADER = """\
-- Defines the store's tables as of its newest commit. Run it again to see later ones.
--     spark-sql --define store=STORE -i STORE/{script}
DECLARE OR REPLACE VARIABLE store_commit STRING;
SET VARIABLE store_commit = (
    SELECT max(_metadata.file_name) FROM binaryFile.`${{store}}/{commits}`
    WHERE _metadata.file_name LIKE '%.json'
);
SET VARIABLE store_commit = (
    SELECT string(content) FROM binaryFile.`${{store}}/{commits}`
    WHERE _metadata.file_name = store_commit
);
"""
_SPARK_VIEW = """
EXECUTE IMMEDIATE 'CREATE OR REPLACE TEMPORARY VIEW {name} ({ddl})'
    || ' USING parquet OPTIONS (recursiveFileLookup true, path "${{store}}/{{'
    || concat_ws(',', '{empty}', json_object_keys(get_json_object(store_commit, '$.tables.{name}')))
    || '}}")';
"""

_DUCKDB_HEADER = """\
-- Defines the store's tables as of its newest commit. Run it again to see later ones.
--     duckdb -cmd "SET VARIABLE store = 'STORE'" -cmd ".read STORE/{script}"
SET VARIABLE store_commit = (
    SELECT max(file) FROM glob(getvariable('store') || '/{commits}/*.json')
);
SET VARIABLE store_commit = (SELECT content FROM read_text(getvariable('store_commit')));
"""
_DUCKDB_VIEW = """
SET VARIABLE {name}_files = (
    SELECT list(DISTINCT file) FROM glob(flatten([
        [getvariable('store') || '/' || part || ending FOR ending IN ['', '/**/*.parquet']]
        FOR part IN json_keys(getvariable('store_commit'), '$.tables.{name}').list_append('{empty}')
    ]))
    WHERE file NOT LIKE '%/_temporary/%'
);
CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns}
FROM read_parquet(getvariable('{name}_files'), union_by_name = true, hive_partitioning = false);
"""


def write_sql_client_files(spark: SparkSession, store_path: str) -> None:
    """Write the init scripts to a store, along with a schema-only Parquet file for each table."""
    files = {
        _schema_file_path(table): _empty_parquet_bytes(table)
        for table in TRAINING_TABLES
    }
    files[SPARK_SCRIPT] = _render_script(SPARK_SCRIPT, _SPARK_HEADER, _SPARK_VIEW)
    files[DUCKDB_SCRIPT] = _render_script(DUCKDB_SCRIPT, _DUCKDB_HEADER, _DUCKDB_VIEW)
    for name, content in files.items():
        with suppress(FileExistsError):
            create_file_atomically(spark, f"{store_path}/{name}", content)


def _render_script(name: str, header_template: str, view_template: str) -> bytes:
    views = [
        view_template.format(
            name=t.name,
            ddl=t.ddl,
            columns=", ".join(t.columns),
            empty=_schema_file_path(t),
        )
        for t in TRAINING_TABLES
    ]
    return "".join(
        [header_template.format(script=name, commits=COMMITS_FOLDER), *views]
    ).encode()


def _schema_file_path(table: Table) -> str:
    return f"{table.name}.parts/columns.parquet"


def _empty_parquet_bytes(table: Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(StructType.fromDDL(table.ddl)).empty_table(), sink)
    return sink.getvalue().to_pybytes()
