from datetime import date, datetime

import pytest

from stridelake.catalog import discover_queries
from stridelake.cli import main
from stridelake.plans.dashboard import read_dashboard
from stridelake.plans.pages import NO_DATA_MESSAGE
from tests.support.compare import collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import make_sleep_document


@pytest.mark.parametrize("command", ["import", "watch"])
def test_ingestion_to_reports_end_to_end(spark, landing, tmp_path, capsys, command):
    landing.add(
        landing.activities,
        "run.fit",
        make_workout_file(datetime(2025, 6, 3, 7), [160] * 30),
    )
    landing.add(landing.sleep, "sleep_1.json", make_sleep_document("2025-06-04"))
    store_args = ["--store", landing.store]
    as_of_args = ["--as-of", "2025-06-04"]
    main(
        [
            command,
            "--activities",
            landing.activities,
            "--sleep",
            landing.sleep,
            *store_args,
        ]
    )

    main(
        [
            "query",
            "daily_stress",
            *store_args,
            *as_of_args,
            "--output",
            str(tmp_path / "stress"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "stress"))) == [
        (1, date(2025, 6, 3), 1.3)
    ]

    main(["dashboard", *store_args, *as_of_args, "--output", str(tmp_path / "pages")])
    headlines_df = read_dashboard(
        spark, tmp_path / "pages", date(2025, 6, 4), "headlines"
    )
    assert collect_sorted_tuples(headlines_df, "period") == [
        ("this_month",),
        ("this_week",),
        ("year_to_date",),
    ]

    main(["sql", "SELECT max(sleep_id) FROM sleep", *store_args])
    assert "2025-06-04" in capsys.readouterr().out


def test_publishes_and_prints_athlete_page(spark, landing, tmp_path, capsys):
    for day, athlete_id in ((2, 1), (4, 1), (3, 1), (5, 2)):
        content = make_workout_file(
            datetime(2025, 6, day, 7), [160] * 30, metres=1000 * day
        )
        landing.add(landing.activities, f"{day}.fit", content, athlete_id)
    pages_dir = str(tmp_path / "pages")
    as_of_args = ["--as-of", "2025-06-04"]
    landing_args = ["--activities", landing.activities, "--sleep", landing.sleep]
    main(
        [
            "publish",
            *landing_args,
            "--store",
            landing.store,
            *as_of_args,
            "--output",
            pages_dir,
        ]
    )

    def render_page(period: str) -> list[str]:
        main(
            [
                "page",
                "--dashboard",
                pages_dir,
                *as_of_args,
                "--athlete",
                "1",
                "--period",
                period,
            ]
        )
        return capsys.readouterr().out.splitlines()

    lines = render_page("this_week")
    assert lines[1:3] == ["Distance Totale: 9.00 km", "Sessions: 3"]
    assert lines[-4].split()[:4] == ["Date", "Sport", "Distance", "(m)"]
    assert [line[:10] for line in lines[-3:]] == [
        "2025-06-04",
        "2025-06-03",
        "2025-06-02",
    ]
    assert any(line.startswith("Semaine") and line.endswith("Total") for line in lines)
    assert render_page("last_week") == [NO_DATA_MESSAGE]


def test_lists_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_period_when_query_does_not_support_it():
    with pytest.raises(SystemExit, match="takes no period"):
        main(["query", "activity_load", "--store", "unused", "--first", "2024-01-01"])
