"""Tests for cursors and backfill planning. Corrupt cursor files are synthetic."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from skyledger.functions import wire
from skyledger.operators import backfill, cursors
from skyledger.plans.planning import cursor_import
from skyledger.schemas import CITY, CURSOR, CURSOR_FILE
from skyledger.sources.cursor_store import CursorStore
from tests.builders import RUN_DATE, make_df, jan
from tests.support import collect_tuples


def test_plans_days_from_cursor_to_yesterday_within_lookback_window(spark):
    cursor_dates = {
        "five days": jan(26),
        "yesterday": jan(30),
        "stale": jan(-30),
        "today": RUN_DATE,
        "future": jan(60),
    }
    cities_df = make_df(
        spark, CITY, [{"city": c} for c in [*cursor_dates, "new", "new", "", None]]
    )
    cursor_rows = [
        {"city": c, "cursor_date": day}
        for c, day in (cursor_dates | {"gone": jan(9)}).items()
    ]
    plan_df = backfill.plan(cities_df, make_df(spark, CURSOR, cursor_rows), RUN_DATE)
    start_days = {"five days": 26, "new": 6, "stale": 6, "yesterday": 30}
    assert collect_tuples(plan_df, "city", "request_date", "days_back") == [
        (city, jan(day), 31 - day)
        for city, start in start_days.items()
        for day in range(start, 31)
    ]


def test_one_day_lookback_covers_yesterday_and_zero_raises(spark):
    cities_df = make_df(spark, CITY, [{"city": "Arby"}])
    days_df = backfill.explode_lookback_days(cities_df, datetime.date(2024, 3, 1), 1)
    assert collect_tuples(days_df, "request_date") == [(datetime.date(2024, 2, 29),)]
    with pytest.raises(ValueError, match="at least one day"):
        backfill.explode_lookback_days(cities_df, RUN_DATE, 0)


def test_uses_last_entry_per_city_from_latest_valid_file_even_if_date_is_invalid(spark):
    bodies = [
        '{"kept": "2024-01-01", "spoiled": "2024-01-01", "\\u00c5": "2024-01-01"}',
        '{"spoiled": "2024-01-02 10:00", "twice": "2024-01-09", "twice": "2024-01-02", "Å": 5}',
        '{"kept": "2024-01-03"',
        '{"kept": "2024-01-03"} {}',
        '[{"kept": "2024-01-03"}]',
        None,
    ]
    files_df = make_df(
        spark, CURSOR_FILE, [{"file_id": n, "body": b} for n, b in enumerate(bodies)]
    )
    assert collect_tuples(
        cursors.latest_file_entries(files_df), "city", "file_id", "cursor_date"
    ) == [
        ("kept", 0, jan(1)),
        ("spoiled", 1, None),
        ("twice", 1, jan(2)),
        ("Å", 1, None),
    ]


def test_missing_state_returns_no_cursors(spark, tmp_path):
    assert cursor_import(spark, str(tmp_path)).count() == 0
    for name in ("absent.parquet", "absent.json"):
        assert (
            CursorStore(spark, f"{tmp_path}/cursors", f"{tmp_path}/{name}")
            .read()
            .count()
            == 0
        )


def test_cursor_store_falls_back_to_json_files_until_first_save(spark, tmp_path):
    for saved_at, text in enumerate(
        ['{"A": "2024-01-05", "B": "2024-01-06"}', '{"A": null}', "{"]
    ):
        file = tmp_path / f"progress-{9 - saved_at}.json"
        file.write_text(text)
        os.utime(file, (saved_at + 1, saved_at + 1))
    store = CursorStore(spark, f"{tmp_path}/cursors", f"{tmp_path}/progress-*.json")
    assert collect_tuples(store.read(), "city", "cursor_date") == [("B", jan(6))]
    store.save(make_df(spark, CURSOR, []))
    assert store.read().count() == 0


@pytest.mark.parametrize(
    ("endpoint", "start"), [("https://h/x", "?"), ("https://h/x?a=1", "&")]
)
def test_city_is_form_encoded_in_request_url(spark, endpoint, start):
    url = wire.request_url(endpoint, F.lit("Å b&c=d.-*_~'"), F.lit(jan(5)))
    expected = f"{endpoint}{start}q=%C3%85+b%26c%3Dd.-*_%7E%27&dt=2024-01-05"
    assert spark.range(1).select(url).first()[0] == expected
