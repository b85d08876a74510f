"""Tests for the dashboard report."""

import pytest

from skyledger.functions.captions import NO_DATA
from skyledger.functions.readings import TEMPERATURE_EXTREMES
from skyledger.operators.report import CompareMode, Report
from skyledger.plans.report import date_order
from skyledger.schemas import OBSERVATION, REPORT_REQUEST
from tests.builders import NAN, make_df, jan, observation, request
from tests.support import collect_dicts, collect_tuples

CITY_WITH_QUOTE = "O'Dale; --"
READINGS = {1: 9.5, 2: 10.2, 5: -1.0, 9: -12.5}
RANGES = [(0, 1), (1, 2), (-3, 99), (3, 1), (7, 9), (0, -1), (None, 2)]


@pytest.fixture(scope="module")
def serving(spark):
    rows = [
        observation(CITY_WITH_QUOTE, jan(d), max_temp_c=t, min_temp_c=t)
        for d, t in READINGS.items()
    ]
    rows += [observation("Arby", jan(1), humidity=NAN, wind_kph=None)]
    rows += [observation("Arby", jan(2), humidity=94.0, wind_kph=NAN)]
    return make_df(spark, OBSERVATION, reversed(rows))


@pytest.fixture(scope="module")
def report(spark, serving):
    requests = [
        request(request_id, CITY_WITH_QUOTE, *bounds)
        for request_id, bounds in enumerate(RANGES)
    ]
    return Report(serving, make_df(spark, REPORT_REQUEST, requests))


def test_range_bounds_are_row_positions_and_are_clamped_but_not_swapped(report):
    expected_days = {0: [1, 2], 1: [2, 5], 2: [1, 2, 5, 9]}
    assert collect_tuples(report.slices(), "request_id", "date") == [
        (request_id, jan(day))
        for request_id, days in expected_days.items()
        for day in days
    ]
    assert collect_tuples(report.unanswerable(), "request_id", "reason") == [
        *[(request_id, "empty_range") for request_id in (3, 4, 5)],
        (6, "missing_bound"),
    ]


@pytest.mark.parametrize(
    ("compare", "expected"),
    [
        (CompareMode.NUMBERS, [(10.2, 9.5), (10.2, -1.0), (10.2, -12.5)]),
        (CompareMode.TEXT, [("9.5", "10.2"), ("10.2", "-1.0"), ("9.5", "-1.0")]),
    ],
)
def test_extremes_use_numeric_or_lexicographic_comparison(report, compare, expected):
    extremes_df = report.extremes(TEMPERATURE_EXTREMES, compare)
    actual = collect_tuples(extremes_df, "request_id", "max_temp_c", "min_temp_c")
    assert [row[1:] for row in actual] == expected + [(None, None)] * 4


def test_summary_defaults_to_first_city_and_skips_missing_values(serving):
    [summary] = collect_dicts(Report.for_city(serving).summary())
    assert (summary["city"], summary["n_rows"], summary["last_position"]) == (
        "Arby",
        2,
        1,
    )
    assert summary["temperature_title"] == "Average Temperature Over Time - Arby"
    assert summary["min_temp_c_caption"] == "Minimum Temperature: 10.0°C"
    assert summary["max_humidity_caption"] == "Maximum Humidity: 94.0%"
    assert summary["max_wind_kph_caption"] == NO_DATA


@pytest.mark.parametrize(("city", "n_stored"), [("arby", 6), (None, 0)])
def test_summary_falls_back_to_no_data_for_unknown_city_or_empty_table(
    serving, city, n_stored
):
    [summary] = collect_dicts(Report.for_city(serving.limit(n_stored), city).summary())
    assert (summary["n_rows"], summary["last_position"]) == (0, 0)
    assert {text for name, text in summary.items() if name.endswith("_caption")} == {
        NO_DATA
    }


def test_date_order_sorts_rows_by_city_and_date(spark, odd_dir):
    keys = [
        (row["city"], row["date"]) for row in collect_dicts(date_order(spark, odd_dir))
    ]
    assert keys == sorted(keys)
