from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from stridelake.functions.dates import (
    activity_id_from_timestamp,
    epoch_second,
    from_epoch_second,
)
from stridelake.functions.parsing import try_parse, safe_cast_numeric
from stridelake.functions.perception import RatingRules, feel_hundredths, rpe_hundredths
from stridelake.functions.zones import hr_zone, speed_zone, valid_edges, valid_weights
from stridelake.periods import preset_periods


@pytest.fixture
def check(spark):
    """Assert that an expression over column x maps each input to its expected output."""

    def assert_expression(dtype, expression, cases):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = spark.createDataFrame([(value,) for value in inputs], f"x {dtype}")
        assert tuple(row[0] for row in df.select(expression).collect()) == expected

    return assert_expression


def test_heart_rate_zones_include_upper_bound(check):
    in_range = {
        1: 1,
        153: 1,
        154: 2,
        173: 2,
        174: 3,
        188: 3,
        189: 4,
        195: 4,
        196: 5,
        204: 5,
    }
    cases = in_range | {-1: None, 205: None, None: None}
    check("int", hr_zone(col("x")), cases | {0: 1})
    check("int", hr_zone(col("x"), include_lowest=False), cases | {0: None})


def test_speed_zones_include_lower_bound(check):
    in_range = {0.0: 1, 12.99: 1, 13.0: 2, 16.0: 3, 19.0: 4, 21.0: 5, 29.99: 5}
    check(
        "double", speed_zone(col("x")), in_range | {-1.0: None, 30.0: None, None: None}
    )


def test_exertion_multipliers(check):
    cases = {4: 90, 5: 100, 6: 100, 7: 115, 8: 115, 9: 130, 40: 130, None: 130}
    check("int", rpe_hundredths(col("x")), cases)


def test_rpe_scale_is_configurable(check):
    rules = RatingRules(rpe_scale=10, missing_rpe_multiplier=1.0)
    check(
        "int",
        rpe_hundredths(col("x"), rules),
        {40: 90, 50: 100, 80: 115, 90: 130, None: 100},
    )


def test_feel_adjustments(check):
    check("int", feel_hundredths(col("x")), {30: 10, 31: 0, 69: 0, 70: -10, None: 0})


def test_validates_zone_edges_and_weights(check):
    edges = [0, 1, 2, 3, 4, 5]
    invalid = [
        None,
        [],
        edges[1:],
        [*edges, 6],
        edges[::-1],
        [0, 1, 1, 3, 4, 5],
        [*edges[:5], None],
    ]
    check(
        "array<int>",
        valid_edges(col("x")),
        [(edges, True)] + [(x, False) for x in invalid],
    )
    weights = [
        ([5, 0, -1, 2, 2], True),
        (edges, False),
        ([1, 2, 3, 4, None], False),
        (None, False),
    ]
    check("array<int>", valid_weights(col("x")), weights)


def test_try_parse_returns_null_for_malformed_strings(check):
    invalid_numbers = dict.fromkeys(["", "7d", "0x1p3", "NaN", "1,5", None])
    check(
        "string",
        try_parse("x", "double"),
        {"146.0": 146.0, "-.5": -0.5, "1e2": 100.0} | invalid_numbers,
    )
    invalid_dates = dict.fromkeys(
        ["2024", "2024-3-9", "2023-02-29", "2024-03-09\n", "0000-01-01"]
    )
    check(
        "string",
        try_parse("x", "date"),
        {"2024-02-29": date(2024, 2, 29)} | invalid_dates,
    )


def test_safe_cast_returns_null_for_non_finite_or_out_of_range_values(check):
    non_finite = [(float("nan"), None), (float("-inf"), None)]
    check("double", safe_cast_numeric("x", "double"), [(1e300, 1e300), *non_finite])
    check(
        "double",
        safe_cast_numeric("x", "int"),
        [(46.9, 46), (-3.9, -3), (2.0**31, None), *non_finite],
    )


def test_timestamps_in_dst_gap_are_not_shifted(check):
    timestamp = datetime(2024, 3, 10, 2, 30)
    check(
        "timestamp_ntz",
        activity_id_from_timestamp("x"),
        {timestamp: 20240310023000, None: None},
    )
    check("timestamp_ntz", epoch_second("x"), {timestamp: 1_710_037_800})
    check("bigint", from_epoch_second("x"), {1_710_037_800: timestamp})


@pytest.mark.parametrize(
    ("as_of", "name", "first", "last"),
    [
        ("2024-03-10", "this_week", "2024-03-04", "2024-03-10"),
        ("2024-03-10", "last_week", "2024-02-26", "2024-03-03"),
        ("2024-03-10", "this_month", "2024-03-01", "2024-03-31"),
        ("2024-03-10", "last_month", "2024-02-01", "2024-02-29"),
        ("2024-03-10", "year_to_date", "2024-01-01", "2024-03-10"),
        ("2025-01-01", "this_week", "2024-12-30", "2025-01-05"),
        ("2025-01-01", "last_week", "2024-12-23", "2024-12-29"),
        ("2025-01-01", "this_month", "2025-01-01", "2025-01-31"),
        ("2025-01-01", "last_month", "2024-12-01", "2024-12-31"),
        ("2025-01-01", "year_to_date", "2025-01-01", "2025-01-01"),
    ],
)
def test_period_presets(as_of, name, first, last):
    period = preset_periods(date.fromisoformat(as_of))[name]
    assert (str(period.first), str(period.last)) == (first, last)
