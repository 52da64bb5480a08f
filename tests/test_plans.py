"""Tests for the physical plan properties that reports need to scale on a large cluster."""

from datetime import date, datetime
from pathlib import Path

import pytest

from stridelake.analytics.load.stress import query_daily_stress
from stridelake.catalog import discover_queries
from stridelake.operators.bloom import bloom_might_contain
from stridelake.periods import DEFAULT_AS_OF, week_of
from stridelake.plans.activity_rows import extract_file_activities, record_rows
from stridelake.plans.dashboard import TABLES, read_dashboard, refresh_dashboard
from stridelake.plans.imports import import_messages
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, ACTIVITY_MESSAGES, RECORDS
from stridelake.sources.filing import with_sport
from stridelake.sources.folders import checkpoint
from stridelake.sources.messages import parse_text_messages
from stridelake.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.tables import activity, make_df, samples

REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.startswith("stridelake.analytics")
}
MODELS = [
    name for name, query in discover_queries().items() if ".models." in query.__module__
]
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable auto-broadcast to simulate large tables, and AQE to keep the plan fixed at runtime."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def children(node) -> list:
    return [node.children().apply(n) for n in range(node.children().size())]


def walk_plan(node):
    yield node
    for child in children(node):
        yield from walk_plan(child)


def get_plan_nodes(df) -> list:
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def scans_records(node) -> bool:
    is_scan = node.nodeName().startswith("Scan parquet")
    return (
        is_scan and "/records.par" in node.relation().location().rootPaths().toString()
    )


def carries_samples(node) -> bool:
    """Return whether the node outputs unaggregated rows from the records table."""
    if node.nodeName().endswith("Aggregate"):
        return False
    return scans_records(node) or any(map(carries_samples, children(node)))


def sample_shuffles(plan: list) -> list[str]:
    exchanges = [node for node in plan if node.nodeName() == "Exchange"]
    return [
        node.outputPartitioning().toString()
        for node in exchanges
        if carries_samples(node)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_samples_are_shuffled_at_most_once_and_only_by_block(
    spark, awkward_store, name
):
    plan = get_plan_nodes(REPORTS[name](spark, awkward_store))
    shuffles = sample_shuffles(plan)
    assert len(shuffles) <= 1 and all(
        "block" in partitioning for partitioning in shuffles
    )
    assert not UNSCALABLE_OPERATORS & {node.nodeName() for node in plan}
    assert all(
        node.partitionSpec().nonEmpty() for node in plan if node.nodeName() == "Window"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("daily_stress", 0),
        ("activity_load_by_profile", 0),
        ("approx_sample_quantiles", 0),
        ("fitness_fatigue_form", 0),
        ("hr_speed_zone_matrix", 0),
        ("store_integrity_audit", 0),
        ("weekly_volume_by_speed_zone", 1),
        ("sensor_quality", 1),
    ],
)
def test_samples_are_scanned_once(spark, awkward_store, name, shuffles):
    plan = get_plan_nodes(REPORTS[name](spark, awkward_store))
    assert (sum(map(scans_records, plan)), len(sample_shuffles(plan))) == (1, shuffles)


@pytest.mark.parametrize(
    "name", ["weekly_volume_by_speed_zone", "weekly_volume_by_profile"]
)
def test_lookups_are_broadcast_only_within_threshold(
    spark, sample_store, configure, name
):
    def plan_with_threshold(threshold: str):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        df = REPORTS[name](spark, sample_store)
        return df, any(
            node.nodeName() == "BroadcastExchange" for node in get_plan_nodes(df)
        )

    (broadcast_df, is_broadcast), (shuffled_df, is_still_broadcast) = map(
        plan_with_threshold, ("1MB", "200b")
    )
    assert is_broadcast and not is_still_broadcast
    assert_same_rows(shuffled_df, broadcast_df)


def test_daily_stress_for_one_week_prunes_columns_and_partitions(
    spark, sample_store, tmp_path
):
    source = Store(spark, sample_store)
    store = Store(spark, tmp_path)
    for table in (ACTIVITIES, RECORDS):
        store.append(table, source.read(table))
    week = week_of(date(2024, 2, 14))
    stress_df = query_daily_stress(spark, store.path, week)
    stress_df.collect()

    (scan,) = filter(scans_records, get_plan_nodes(stress_df))
    assert list(scan.requiredSchema().fieldNames()) == [
        "athlete_id",
        "activity_id",
        "heart_rate",
    ]
    assert scan.metrics().apply("numPartitions").value() == 1
    assert_same_rows(stress_df, query_daily_stress(spark, sample_store, week))


def test_id_range_filter_skips_row_groups_in_unpartitioned_table(
    spark, sample_store, tmp_path
):
    source = Store(spark, sample_store)
    store = Store(spark, tmp_path)
    source.activities.write.parquet(store.location(ACTIVITIES))
    source.records.repartitionByRange(20, "activity_id").write.parquet(
        store.location(RECORDS)
    )
    stress_df = query_daily_stress(spark, store.path, week_of(date(2024, 2, 14)))
    stress_df.collect()

    (scan,) = filter(scans_records, get_plan_nodes(stress_df))
    assert (
        0 < scan.metrics().apply("numOutputRows").value() < source.records.count() / 4
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_plans_avoid_unscalable_operations(spark, awkward_store, name):
    plan = get_plan_nodes(discover_queries()[name](spark, awkward_store))
    assert all("block" in partitioning for partitioning in sample_shuffles(plan))
    assert not UNSCALABLE_OPERATORS & {node.nodeName() for node in plan}
    assert all(
        node.partitionSpec().nonEmpty() for node in plan if node.nodeName() == "Window"
    )


def test_importer_shuffles_samples_once_for_numbering_and_once_by_time(
    spark, awkward_store
):
    def outputs_messages(node) -> bool:
        is_scan = "Scan parquet" in node.nodeName()
        is_aggregate = "Aggregate" in node.nodeName()
        return (
            is_scan or not is_aggregate and any(map(outputs_messages, children(node)))
        )

    messages_df = parse_text_messages(
        Store(spark, awkward_store).read(ACTIVITY_MESSAGES)
    )
    plan = get_plan_nodes(
        record_rows(messages_df, checkpoint(extract_file_activities(messages_df)))
    )
    assert (
        sum(outputs_messages(node) for node in plan if node.nodeName() == "Exchange")
        == 2
    )
    assert not UNSCALABLE_OPERATORS & {node.nodeName() for node in plan}


@pytest.fixture(scope="module")
def imported(spark, sample_store, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("imported"))
    store.create()
    import_messages(store, Store(spark, sample_store).read(ACTIVITY_MESSAGES))
    return store


@pytest.mark.parametrize(
    "name",
    [
        "aerobic_decoupling",
        "running_samples",
        "speed_by_gradient",
        "weekly_volume_by_profile",
        "weekly_volume_by_speed_zone",
    ],
)
def test_non_running_samples_are_filtered_at_scan(spark, imported, name):
    runs_df = imported.activities.filter("sport = 'running'")
    running_count = imported.records.join(runs_df, ACTIVITY_KEY).count()
    report_df = REPORTS[name](spark, imported.path)
    report_df.collect()
    filters = [
        node for node in get_plan_nodes(report_df) if node.nodeName() == "Filter"
    ]
    sport_filters = [
        node for node in filters if "activity_sport" in node.condition().toString()
    ]
    assert len(sport_filters) == sum(map(scans_records, get_plan_nodes(report_df))) > 0
    for node in sport_filters:
        assert "Exchange" not in {
            descendant.nodeName() for descendant in walk_plan(node)
        }
        assert (
            node.metrics().apply("numOutputRows").value()
            <= running_count
            < imported.records.count()
        )


def test_load_report_prunes_unused_month_partitions(spark, tmp_path):
    start_times = [
        datetime(2023, 5, 1),
        *[datetime(2024, 3, day) for day in range(1, 11)],
    ]
    workouts = list(map(activity, start_times))
    store = Store(spark, tmp_path)
    store.append(ACTIVITIES, make_df(spark, ACTIVITIES, workouts))
    store.append(
        RECORDS,
        make_df(spark, RECORDS, [samples(w, heart_rate=[99])[0] for w in workouts]),
    )
    report_df = REPORTS["recent_load_report"](spark, store.path)
    assert len(report_df.collect()) == 10
    (scan,) = filter(scans_records, get_plan_nodes(report_df))
    assert scan.metrics().apply("numPartitions").value() == 1


def test_load_report_scans_at_most_twice_the_required_samples(
    spark, sample_store, tmp_path, configure
):
    source = Store(spark, Path(sample_store).with_name("sf0.1"))
    store = Store(spark, tmp_path)
    # Enable AQE so that output files are sized as in production.
    configure({"spark.sql.adaptive.enabled": "true"})
    store.append(ACTIVITIES, source.activities)
    store.append(RECORDS, with_sport(source.records, source.activities))
    configure({"spark.sql.adaptive.enabled": "false"})
    report_df = REPORTS["recent_load_report"](spark, store.path)
    report_df.collect()
    scans = filter(scans_records, get_plan_nodes(report_df))
    rows_scanned = sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
    assert rows_scanned <= 2 * source.records.join(report_df, ACTIVITY_KEY).count()
    assert_same_rows(report_df, REPORTS["recent_load_report"](spark, source.path))


@pytest.mark.parametrize(
    "name",
    ["running_samples", "weekly_volume_by_profile", "weekly_volume_by_speed_zone"],
)
def test_few_non_running_samples_are_shuffled_from_plain_tables(
    spark, sample_store, name
):
    store = Store(spark, sample_store)
    report_df = REPORTS[name](spark, sample_store)
    report_df.collect()
    (exchange,) = [
        n
        for n in get_plan_nodes(report_df)
        if n.nodeName() == "Exchange" and carries_samples(n)
    ]
    running_count = store.records.join(
        store.activities.filter("sport = 'running'"), ACTIVITY_KEY
    ).count()
    other_count = store.records.count() - running_count
    assert (
        exchange.metrics().apply("shuffleRecordsWritten").value()
        < running_count + other_count / 20
    )


@pytest.mark.parametrize(("max_bytes", "share"), [(2**20, 0.01), (5_000, 0.5)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, share):
    df = spark.range(100_000)
    filtered_df = df.filter(
        bloom_might_contain(df.filter("id % 5 = 0"), ["id"], 20_000, max_bytes)
    )
    assert filtered_df.filter("id % 5 = 0").count() == 20_000
    assert filtered_df.filter("id % 5 > 0").count() < share * 80_000


def test_athlete_dashboard_reads_at_most_one_file_per_table(
    spark, sample_store, tmp_path
):
    refresh_dashboard(
        Store(spark, sample_store), DEFAULT_AS_OF, tmp_path, activities_per_range=100
    )
    for table in TABLES:
        full_df = read_dashboard(spark, tmp_path, DEFAULT_AS_OF, table)
        athlete_ids = [row.athlete_id for row in full_df.collect()]
        assert len(full_df.inputFiles()) > 3
        for athlete_id in [
            -1,
            *sorted(set(athlete_ids))[:: 1 if table == "headlines" else 9],
        ]:
            athlete_df = read_dashboard(
                spark, tmp_path, DEFAULT_AS_OF, table, athlete_id
            )
            assert len(
                athlete_df.inputFiles()
            ) <= 1 and athlete_df.count() == athlete_ids.count(athlete_id)
