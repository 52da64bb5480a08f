"""Command-line interface: ``python -m stridelake <command>``."""

import argparse
import inspect
import logging
import time
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from stridelake.catalog import discover_queries
from stridelake.periods import Period, preset_periods
from stridelake.plans.compaction import compact_store
from stridelake.plans.dashboard import refresh_dashboard
from stridelake.plans.imports import import_folders
from stridelake.plans.migration import migrate_databases
from stridelake.plans.pages import render_page_text
from stridelake.plans.reconciliation import reconcile_landing
from stridelake.plans.repair import repair_store
from stridelake.plans.revisions import revise_from_folders
from stridelake.plans.routine import import_and_publish
from stridelake.schemas import PROFILE_EDITS
from stridelake.session import build_session
from stridelake.sources.folders import BATCH_BYTES
from stridelake.sources.landing import ACTIVITY_KIND, SLEEP_KIND, LandingFolder
from stridelake.sources.store import Store
from stridelake.streaming.imports import stream_import_activities, stream_import_sleep
from stridelake.streaming.replica import replicate
from stridelake.streaming.runner import Trigger


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    args.run(args)


def _import(args: argparse.Namespace) -> None:
    """Import the landing folders into a new or existing store."""
    import_folders(build_session(), args.activities, args.sleep, args.store)


def _watch(args: argparse.Namespace) -> None:
    """Import the landing folders as streams, resuming from the previous run."""
    spark = build_session()
    store = Store(spark, args.store)
    trigger = Trigger(args.every, args.partitions)
    stream_options = {"batch_bytes": args.batch_bytes, "recheck_seconds": args.recheck}
    spark.streams.resetTerminated()
    streams = [
        start_stream(
            LandingFolder(spark, root, kind).stream(**stream_options), store, trigger
        )
        for start_stream, root, kind in (
            (stream_import_activities, args.activities, ACTIVITY_KIND),
            (stream_import_sleep, args.sleep, SLEEP_KIND),
        )
    ]
    spark.streams.awaitAnyTermination()
    for stream in streams:
        stream.query.awaitTermination()


def _reconcile(args: argparse.Namespace) -> None:
    """Import the landing folders and report file counts by kind and status."""
    report = reconcile_landing(build_session(), args.activities, args.sleep, args.store)
    report.groupBy("kind", "status").count().orderBy("kind", "status").show()


def _revise(args: argparse.Namespace) -> None:
    """Replace stored activities and sleep records with their latest landed versions."""
    revisions = revise_from_folders(
        build_session(), args.activities, args.sleep, args.store
    )
    revisions.groupBy("kind").count().show()


def _migrate(args: argparse.Namespace) -> None:
    """Migrate per-athlete database files into the store."""
    report = migrate_databases(build_session(), args.databases, args.store)
    report.groupBy("status", "table_name").sum(
        "rows_in_file", "rows_added", "rows_skipped"
    ).show()


def _replicate(args: argparse.Namespace) -> None:
    """Sync a replica with the store."""
    spark = build_session()
    store = Store(spark, args.store)
    replica = Store(spark, args.replica)
    while True:
        replicate(store, replica, batch_bytes=args.batch_bytes)
        if args.pause is None:
            return
        time.sleep(args.pause)


def _dashboard(args: argparse.Namespace) -> None:
    """Write all dashboard tables."""
    store = Store(build_session(), args.store)
    refresh_dashboard(
        store, args.as_of, args.output, personal_zones=not args.default_zones
    )


def _publish(args: argparse.Namespace) -> None:
    """Import the landing folders, apply zone edits and write the dashboard."""
    store = Store(build_session(), args.store)
    edits = store.spark.read.schema(PROFILE_EDITS.ddl).parquet(*args.edits)
    import_and_publish(
        store, args.activities, args.sleep, edits, args.as_of, args.output
    )


def _page(args: argparse.Namespace) -> None:
    """Print one athlete's page from a published dashboard."""
    for line in render_page_text(
        build_session(), args.dashboard, args.as_of, args.athlete, args.period
    ):
        print(line)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files that imports have left in the store."""
    compact_store(Store(build_session(), args.store))


def _repair(args: argparse.Namespace) -> None:
    """Write a repaired copy of the store and report repair counts."""
    repairs = repair_store(Store(build_session(), args.store), args.output)
    repairs.groupBy("table_name", "action").count().show()


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a query by name."""
    query = discover_queries()[args.name]
    preset = preset_periods(args.as_of)[args.period or "year_to_date"]
    period = Period(args.first or preset.first, args.last or preset.last)
    query_params = inspect.signature(query).parameters
    if (args.first or args.last or args.period) and "period" not in query_params:
        raise SystemExit(f"{args.name} takes no period")
    available_options = {"as_of": args.as_of, "period": period}
    options = {
        name: value for name, value in available_options.items() if name in query_params
    }
    _write_or_show(query(build_session(), args.store, **options), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the store's tables."""
    _write_or_show(Store(build_session(), args.store).sql(args.text), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stridelake", description="Endurance-training analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_cmd = add_command("import", _import)
    watch_cmd = add_command("watch", _watch)
    reconcile_cmd = add_command("reconcile", _reconcile)
    revise_cmd = add_command("revise", _revise)
    migrate_cmd = add_command("migrate", _migrate)
    replicate_cmd = add_command("replicate", _replicate)
    dashboard_cmd = add_command("dashboard", _dashboard)
    publish_cmd = add_command("publish", _publish)
    page_cmd = add_command("page", _page)
    compact_cmd = add_command("compact", _compact)
    repair_cmd = add_command("repair", _repair)
    query_cmd = add_command("query", _query)
    sql_cmd = add_command("sql", _sql)
    add_command("list", _list)

    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    today = datetime.now(UTC).date()
    ingest_cmds = (import_cmd, watch_cmd, reconcile_cmd, revise_cmd, publish_cmd)
    for cmd in (
        *ingest_cmds,
        migrate_cmd,
        replicate_cmd,
        dashboard_cmd,
        compact_cmd,
        repair_cmd,
        query_cmd,
        sql_cmd,
    ):
        cmd.add_argument("--store", required=True, help="the store's folder")
    for cmd in ingest_cmds:
        cmd.add_argument(
            "--activities", required=True, help="landing folder of .fit files"
        )
        cmd.add_argument(
            "--sleep", required=True, help="landing folder of sleep_*.json files"
        )
    for cmd in (dashboard_cmd, publish_cmd, page_cmd, query_cmd):
        cmd.add_argument("--as-of", default=today, help="default: today", **date_kwargs)
    for cmd in (dashboard_cmd, publish_cmd):
        cmd.add_argument("--output", required=True, help="the dashboard's folder")
    for cmd in (query_cmd, sql_cmd):
        cmd.add_argument("--output", help="write the result to this new Parquet folder")
        cmd.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    for cmd in (watch_cmd, replicate_cmd):
        cmd.add_argument(
            "--batch-bytes", type=int, default=BATCH_BYTES, help="input per commit"
        )
    watch_cmd.add_argument(
        "--every", help='keep running, looking for files this often: "1 minute"'
    )
    watch_cmd.add_argument(
        "--recheck", type=float, help="seconds between looks for rewritten files"
    )
    watch_cmd.add_argument(
        "--partitions", type=int, help="shuffle partitions per batch"
    )
    migrate_cmd.add_argument(
        "--databases", required=True, help="folder of athlete_id=N/*.db files"
    )
    replicate_cmd.add_argument("--replica", required=True, help="the replica's folder")
    replicate_cmd.add_argument(
        "--pause", type=float, help="keep running, with so many seconds in between"
    )
    dashboard_cmd.add_argument(
        "--default-zones", action="store_true", help="ignore personal zones"
    )
    publish_cmd.add_argument(
        "--edits", nargs="*", default=[], help="Parquet files of profile edits"
    )
    page_cmd.add_argument("--dashboard", required=True, help="the dashboard's folder")
    page_cmd.add_argument("--athlete", required=True, type=int, help="the athlete's id")
    page_cmd.add_argument(
        "--period", choices=preset_periods(today), default="this_week"
    )
    repair_cmd.add_argument("--output", required=True, help="a new folder for the copy")
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument(
        "--period", choices=preset_periods(today), help="default: year_to_date"
    )
    query_cmd.add_argument(
        "--first", help="another first date than the period's", **date_kwargs
    )
    query_cmd.add_argument(
        "--last", help="another last date than the period's", **date_kwargs
    )
    sql_cmd.add_argument("text")
    return parser
