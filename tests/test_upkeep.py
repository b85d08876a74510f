"""Tests for the topic, API, city catalogue and coverage checks, with hand-computed expectations."""

import pytest

from skyledger.plans import fetching, topic, upkeep
from skyledger.sources.datasets import TABLES, table_path
from skyledger.sources.tables import read_saved
from tests.builders import (
    add_parquet_file,
    after_noon,
    body,
    jan,
    log_row,
    message,
    observation,
    response,
)
from tests.support import collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input tables, runs a query and returns its sorted rows."""

    def run_query(query, *args, **rows_by_table):
        for name, schema in TABLES.items():
            add_parquet_file(
                table_path(tmp_path, name), schema, rows_by_table.get(name, [])
            )
        result_df = query(spark, str(tmp_path), *args)
        return collect_tuples(result_df, *result_df.columns)

    return run_query


def test_topic_audit_counts_offset_gaps_out_of_order_timestamps_and_duplicates(run):
    message_specs = [
        (10, "a", 5),
        (11, "b", 4),
        (15, "a", 6),
        (17, None, 6),
        (18, None, 1),
    ]
    rows = [
        message(offset, value, at=after_noon(seconds=seconds))
        for offset, value, seconds in message_specs
    ]
    actual = run(
        topic.topic_audit, topic_messages=[*rows, message(3, "a", partition=1)]
    )
    assert actual == [(0, 5, 10, 18, 2, 4, 2, 1), (1, 1, 3, 3, 0, 0, 0, 0)]


def test_recovery_is_attributed_to_failure_date(run):
    attempts = [
        *[response(1, http_status=429)] * 2,
        response(2, "Belby", fetch_error="timeout"),
        response(3, "Corby"),
        response(4, "Corby", http_status=500),
        response(5, fetched_at=after_noon(days=1)),
    ]
    assert run(fetching.fetch_health_daily, api_responses=attempts) == [
        (jan(30), 4, 3, 3, 1, 1, 1, 0.75),
        (jan(31), 1, 1, 0, 0, 1, 0, 0.0),
    ]


def test_rejected_responses_are_quarantined_with_their_bodies(spark, run, tmp_path):
    attempts = [
        response(1),
        *[response(2, body="<html>")] * 2,
        response(3, body='{"a": 1}'),
    ]
    assert (
        len(run(fetching.response_outcomes, f"{tmp_path}/out", api_responses=attempts))
        == 3
    )
    quarantined = collect_tuples(
        read_saved(spark, f"{tmp_path}/out/quarantine"), "response_id", "reason", "body"
    )
    assert quarantined == [(2, "empty", "<html>"), (3, "no_forecast", '{"a": 1}')]


def test_coverage_gaps_are_detected_across_export_and_log(run):
    export_rows = [observation(date=jan(day)) for day in (1, 2, 6)]
    log_rows = [
        log_row(1, date=jan(4)),
        log_row(2, date=jan(10)),
        log_row(3, "Belby", jan(8)),
    ]
    assert run(
        upkeep.coverage_gaps, daily_weather=export_rows, observation_log=log_rows
    ) == [
        ("Arby", jan(3), jan(3), 1),
        ("Arby", jan(5), jan(5), 1),
        ("Arby", jan(7), jan(9), 3),
    ]


def test_load_preview_compares_latest_message_with_current_row(run):
    pending_rows = [observation(humidity=1.0), observation(), observation(date=jan(3))]
    pending_rows.append(observation(date=jan(2), wind_kph=None, humidity=2.0))
    assert run(
        upkeep.load_preview,
        daily_weather=[observation(humidity=3.0), observation(date=jan(2))],
        observation_log=[log_row(1)],
        topic_messages=[
            message(*offset_and_value) for offset_and_value in enumerate(pending_rows)
        ],
    ) == [
        ("Arby", jan(1), "none", ""),
        ("Arby", jan(2), "update", "wind_kph,humidity"),
        ("Arby", jan(3), "insert", None),
    ]


def test_city_freshness_reports_each_status(run):
    assert run(
        upkeep.city_freshness,
        cities=[{"city": city} for city in ("Arby", "Belby", "Corby")],
        cursor_files=[{"file_id": 1, "body": '{"Belby": "2024-01-21"}'}],
        observation_log=[log_row(1, "Belby", jan(20)), log_row(2, "Gone", jan(1))],
        topic_messages=[message(0, observation(date=jan(30)))],
    ) == [
        ("Arby", None, jan(30), 0, "current"),
        ("Belby", jan(21), jan(20), 10, "stale"),
        ("Corby", None, None, None, "no_data"),
        ("Gone", None, jan(1), 29, "unlisted"),
    ]


def test_city_aliases_use_latest_location_per_name(run):
    city_latitudes = [("ARBY", 1), ("Arby", 1), ("Moved", 1), ("Moved", 2)]
    attempts = [
        response(n, city, body=body(location={"name": "Arby", "lat": lat, "lon": 9}))
        for n, (city, lat) in enumerate(city_latitudes)
    ]
    actual = run(upkeep.city_aliases, api_responses=attempts)
    assert actual == [("ARBY", "Arby", 2, 1.0, 9.0), ("Arby", "Arby", 2, 1.0, 9.0)]
