"""Tests for the ingest job: publishing, rejected requests and failure recovery."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.ingest import Ingest
from skyledger.operators import messages
from skyledger.operators.cursors import CursorRule
from skyledger.schemas import CITY, CURSOR, OBSERVATION, RESPONSE
from skyledger.sources.history import RecordedHistory
from tests.builders import RUN_DATE, make_df, jan, observation, response
from tests.support import collect_tuples

# Arby fails once for January 29, Belby has no responses, and Corby succeeds for every day.
RECORDED_RESPONSES = [
    response(1, "Arby", jan(28)),
    response(2, "Arby", jan(29), http_status=503, body="busy"),
    response(3, "Arby", jan(30)),
    *[response(day, "Corby", jan(day)) for day in (28, 29, 30)],
    response(99, "Arby", jan(29)),
]


@pytest.fixture
def ingest(spark, tmp_path):
    cities_df = make_df(
        spark, CITY, [{"city": city} for city in ("Arby", "Belby", "Corby")]
    )
    return Ingest.under(cities_df, str(tmp_path), lookback_days=3)


@pytest.fixture
def recorded(spark):
    return make_df(spark, RESPONSE, RECORDED_RESPONSES)


def saved_cursors(ingest):
    return dict(collect_tuples(ingest.cursor_store.read(), "city", "cursor_date"))


def test_every_request_is_published_newest_first_or_rejected_with_reason(
    ingest, recorded
):
    ingest.run(RecordedHistory.earliest(recorded), RUN_DATE)

    published = collect_tuples(
        messages.decode(ingest.topic.read()), "city", "msg_offset", "date"
    )
    assert [(city, date.day) for city, _, date in published] == [
        *[("Arby", day) for day in (30, 28)],
        *[("Corby", day) for day in (30, 29, 28)],
    ]
    assert collect_tuples(
        ingest.rejects().read(), "city", "request_date", "reason", "body"
    ) == [
        ("Arby", jan(29), "failed", "busy"),
        *[("Belby", jan(day), "unanswered", None) for day in (28, 29, 30)],
    ]
    assert saved_cursors(ingest) == {
        "Arby": jan(29),
        "Belby": jan(28),
        "Corby": RUN_DATE,
    }


def test_any_success_rule_skips_city_on_rerun_and_refetch_recovers_missing_day(
    spark, ingest, recorded
):
    ingest = replace(ingest, rule=CursorRule.ANY_SUCCESS)
    ingest.run(RecordedHistory.earliest(recorded), RUN_DATE)
    rerun = ingest.run(RecordedHistory.latest(recorded), RUN_DATE)
    assert collect_tuples(rerun.ledger, "city", "n_planned") == [
        ("Arby", 0),
        ("Belby", 3),
        ("Corby", 0),
    ]

    existing = [
        observation(r["city"], r["request_date"])
        for r in RECORDED_RESPONSES[:-1]
        if r["body"] != "busy"
    ]
    refetch_run = ingest.refetch(
        RecordedHistory.latest(recorded),
        RUN_DATE,
        make_df(spark, OBSERVATION, existing),
    )
    assert collect_tuples(refetch_run.published, "city", "date") == [("Arby", jan(29))]
    assert saved_cursors(ingest) == {"Arby": RUN_DATE, "Corby": RUN_DATE}


def test_catch_up_stops_when_no_days_are_pending(ingest, recorded):
    ingest = replace(ingest, cities=ingest.cities.filter("city != 'Belby'"))
    runs = ingest.catch_up(RecordedHistory.in_turn(recorded, 5), RUN_DATE)
    assert [run.published.count() for run in runs] == [5, 2]
    assert saved_cursors(ingest) == {"Arby": RUN_DATE, "Corby": RUN_DATE}


def test_catch_up_rejects_cursor_rule_that_skips_failed_days(ingest):
    with pytest.raises(ValueError, match="cursor rule"):
        replace(ingest, rule=CursorRule.ANY_SUCCESS).catch_up([], RUN_DATE)


class UnreachableTopic:
    def publish(self, _):
        raise ConnectionError("no broker")


def test_cursors_do_not_advance_if_publishing_fails(ingest, recorded):
    with pytest.raises(ConnectionError):
        replace(ingest, topic=UnreachableTopic()).run(
            RecordedHistory.latest(recorded), RUN_DATE
        )
    assert saved_cursors(ingest) == {}


def test_interrupted_save_preserves_previous_cursors(spark, ingest):
    store = ingest.cursor_store
    previous_df = store.save(
        make_df(spark, CURSOR, [{"city": "Arby", "cursor_date": jan(5)}])
    )
    with pytest.raises(Exception, match="power cut"):
        store.save(
            previous_df.withColumn("city", F.raise_error("power cut").cast("string"))
        )
    assert saved_cursors(ingest) == {"Arby": jan(5)}

    store.save(previous_df.withColumn("cursor_date", F.lit(jan(6))))
    assert saved_cursors(ingest) == {"Arby": jan(6)}
