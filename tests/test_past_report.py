"""Tests for point-in-time reports, computed as of each request's timestamp."""

import random

import pytest

from skyledger.jobs.report import write_point_in_time_report
from skyledger.operators.past_report import PointInTimeReport
from skyledger.schemas import OBSERVATION, OBSERVATION_LOG, REPORT_REQUEST
from skyledger.sources.tables import read_saved
from tests.builders import after_noon, make_df, jan, log_row, observation, request
from tests.support import collect_dicts, collect_tuples


def make_request_at(hour, request_id, city, lo=0, hi=99):
    return request(request_id, city, lo, hi) | {"requested_at": after_noon(hours=hour)}


def test_corrections_and_backfills_affect_only_later_requests(spark, tmp_path):
    snapshot = [observation("Belby", jan(5), humidity=50.0)]
    log = [
        log_row(3, "Belby", jan(5), after_noon(hours=1), humidity=60.0),
        log_row(2, "Belby", jan(5), after_noon(hours=2), humidity=99.0),
        log_row(4, "Belby", jan(1), after_noon(hours=3), humidity=10.0),
        log_row(5, "Arby", jan(9), after_noon(hours=4), humidity=70.0),
    ]
    requests = [make_request_at(hour, hour, None) for hour in range(5)]
    requests += [make_request_at(3, 5, "Arby"), make_request_at(9, 6, "Belby", 1, None)]
    tables = (OBSERVATION_LOG, log), (REPORT_REQUEST, requests), (OBSERVATION, snapshot)
    summary_df = write_point_in_time_report(
        PointInTimeReport(*(make_df(spark, *t) for t in tables)), str(tmp_path)
    )

    columns = (
        "request_id",
        "city",
        "last_position",
        "n_rows",
        "min_humidity",
        "max_humidity",
    )
    assert collect_tuples(summary_df, *columns) == [
        (0, "Belby", 0, 1, 50.0, 50.0),
        (1, "Belby", 0, 1, 60.0, 60.0),
        (2, "Belby", 0, 1, 60.0, 60.0),
        (3, "Belby", 1, 2, 10.0, 60.0),
        (4, "Arby", 0, 1, 70.0, 70.0),
        (5, "Arby", 0, 0, None, None),
        (6, "Belby", 1, 1, 60.0, 60.0),
    ]
    series_df = read_saved(spark, f"{tmp_path}/series").filter("request_id = 3")
    assert collect_tuples(series_df, "position", "date", "humidity") == [
        (0, jan(1), 10.0),
        (1, jan(5), 60.0),
    ]
    [summary_row] = collect_dicts(summary_df.filter("request_id = 4"))
    assert summary_row["humidity_title"] == "Humidity Over Time - Arby"
    assert summary_row["max_humidity_caption"] == "Maximum Humidity: 70.0%"
    assert [text for name, text in summary_row.items() if name.endswith("_axis")] == [
        "Date",
        "Average Temperature (°C)",
        "Humidity (%)",
        "Wind Speed (kph)",
    ]


@pytest.mark.usefixtures("small_hot_keys")
def test_long_out_of_order_series_matches_log_replay(spark):
    rng = random.Random(2)
    days = [
        rng.choice([7, rng.randrange(600), rng.randrange(600)]) for _ in range(1500)
    ]
    hours = [
        n // 30 + rng.choice([0, 0, 0, 3]) + (n == 7) * rng.randrange(25) for n in days
    ]
    log = [
        log_row(seq, date=jan(day), at=after_noon(hours=hour), humidity=float(seq))
        for seq, (day, hour) in enumerate(zip(days, hours))
    ]
    requests = [
        make_request_at(n % 25, n, "Arby", *rng.sample(range(-9, 450), 2))
        for n in range(75)
    ]
    expected = []
    for req in requests:
        snapshot = {
            r["date"]: r["humidity"]
            for r in log
            if r["ingested_at"] <= req["requested_at"]
        }
        rows = [
            (req["request_id"], n, *day)
            for n, day in enumerate(sorted(snapshot.items()))
        ]
        expected += [
            row for row in rows if req["range_lo"] <= row[1] <= req["range_hi"]
        ]
    report = PointInTimeReport(
        make_df(spark, OBSERVATION_LOG, log), make_df(spark, REPORT_REQUEST, requests)
    )
    assert (
        collect_tuples(report.slices(), "request_id", "position", "date", "humidity")
        == expected
    )
