"""Tests for parsing landed FIT files into messages. All workouts are synthetic."""

from datetime import datetime

from stridelake.sources.fit_files import decode_fields, parse_raw_messages
from stridelake.sources.landing import ACTIVITY_KIND, LandingFolder
from tests.support.compare import assert_same_rows
from tests.support.fit import make_workout_file


def test_reads_and_parses_files_in_single_map_in_arrow(spark, landing, capsys):
    for day in (1, 2):
        content = make_workout_file(datetime(2024, 1, day), [150] * 3)
        landing.add(landing.activities, f"{day}.fit", content)
    folder = LandingFolder(spark, landing.activities, ACTIVITY_KIND)
    listing_df = folder.listing().localCheckpoint()

    (messages_df := parse_raw_messages(listing_df, folder)).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert messages_df.filter("message_type = 'record'").count() == 6
    two_step_df = parse_raw_messages(folder.with_content(listing_df))
    assert_same_rows(decode_fields(messages_df), decode_fields(two_step_df))
