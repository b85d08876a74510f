"""Tests for live history fetching, using an in-process HTTP adapter in place of the network."""

import io
import sys
from dataclasses import replace
from urllib.parse import parse_qsl, quote_plus, urlsplit

import pytest
import requests
from pyspark import cloudpickle

from skyledger.schemas import RESPONSE
from skyledger.sources import http_client
from skyledger.sources.history import LiveHistorySource, stream_responses
from skyledger.sources.tables import AppendTable, StreamableTable, read_saved
from skyledger.streaming import replay
from tests.builders import add_parquet_file, make_df, jan, response
from tests.support import assert_same_rows, collect_dicts, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credential for testing; it grants no access.
CREDENTIAL = "made up/credential"


class EchoService(requests.adapters.BaseAdapter):
    """Echo the query parameters, including the credential. Slowby times out; Nowhere returns 400."""

    def send(self, request, timeout=None, **_):
        params = dict(parse_qsl(urlsplit(request.url).query))
        if params["q"] == "Slowby":
            raise requests.Timeout(f"nothing from {request.url} in {timeout}s")
        http_response = requests.Response()
        http_response.request = request
        http_response.status_code = 400 if params["q"] == "Nowhere" else 200
        http_response.raw = io.BytesIO(
            f"{params['q']} {params['dt']} {params['key']}".encode()
        )
        return http_response

    def close(self):
        pass


def echo_session():
    session = requests.Session()
    session.mount("https://", EchoService())
    return session


@pytest.fixture
def live(tmp_path):
    client = http_client.HttpClient(
        read_credential=lambda: CREDENTIAL, open_session=echo_session
    )
    return LiveHistorySource(
        "https://history.example/days", str(tmp_path / "landing"), client, tasks=2
    )


def plan(spark, cities, days=(1,)):
    rows = [{"city": city, "request_date": jan(day)} for city in cities for day in days]
    return make_df(spark, RESPONSE, rows).select("city", "request_date")


def test_each_response_or_error_is_landed_once_with_credential_redacted(spark, live):
    live.fetch(plan(spark, ["Å & B", "Nowhere", "Slowby"]))

    landed_df = read_saved(spark, live.landing)
    url = "https://history.example/days?q=Slowby&dt=2024-01-01&key=[redacted]"
    assert collect_tuples(landed_df, "city", "http_status", "body", "fetch_error") == [
        ("Nowhere", 400, "Nowhere 2024-01-01 [redacted]", None),
        ("Slowby", None, None, f"Timeout: nothing from {url} in 30.0s"),
        ("Å & B", 200, "Å & B 2024-01-01 [redacted]", None),
    ]
    landed_text = str(collect_dicts(landed_df))
    assert CREDENTIAL not in landed_text and quote_plus(CREDENTIAL) not in landed_text


def test_response_ids_increase_across_fetches_and_reads_do_not_refetch(
    spark, live, tmp_path
):
    first_df = live.fetch(plan(spark, ["Arby"], range(1, 300)))
    assert live.fetch(plan(spark, [])).count() == 0
    second_df = live.fetch(plan(spark, ["Arby"]))

    ids = collect_tuples(first_df, "response_id")
    assert (
        len(set(ids)) == 299 and ids[-1] < collect_tuples(second_df, "response_id")[0]
    )
    streamed_df = replay.mirror(
        stream_responses(spark, live.landing), f"{tmp_path}/copy"
    ).drain()
    assert_same_rows(streamed_df, first_df.union(second_df))


def test_stream_started_before_first_fetch_reads_all_committed_writes(
    spark, live, tmp_path
):
    job = replay.mirror(stream_responses(spark, live.landing), f"{tmp_path}/copy")
    assert job.drain().count() == 0
    live.fetch(plan(spark, ["Arby", "Belby"]))
    add_parquet_file(
        f"{live.landing}/from-0/from-0/unfinished-batch-00000001-0",
        RESPONSE,
        [response(9)],
    )
    assert collect_tuples(job.drain(), "city") == [("Arby",), ("Belby",)]


def test_interrupted_fetch_resumes_after_committed_slices(spark, live, monkeypatch):
    source = replace(live, requests_per_slice=10)
    plan_df = plan(spark, ["Arby"], range(1, 26))

    def fail_after_first_append(table, df):
        if any(table.writes()):
            raise OSError("power cut")
        AppendTable.append(table, df)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(StreamableTable, "append", fail_after_first_append)
        source.fetch(plan_df)
    committed = collect_tuples(
        read_saved(spark, live.landing), "response_id", "fetched_at"
    )

    responses = collect_tuples(source.fetch(plan_df), "response_id", "fetched_at")
    assert (
        0 < len(committed) < len(responses) == 25
        and responses[: len(committed)] == committed
    )
    assert read_saved(spark, live.landing).count() == 25
    assert collect_tuples(source.fetch(plan_df), "response_id")[0] > responses[-1]


def test_requests_respect_rate_limit(spark, live):
    client = replace(live.client, connections_per_task=1)
    throttled_source = replace(live, client=client, tasks=1, requests_per_second=10)
    times = collect_tuples(
        throttled_source.fetch(plan(spark, ["Arby"], range(1, 7))), "fetched_at"
    )
    assert (times[-1][0] - times[0][0]).total_seconds() >= 0.4


def test_missing_credential_fails_fast(monkeypatch):
    monkeypatch.delenv(http_client.CREDENTIAL_ENV_VAR, raising=False)
    with pytest.raises(KeyError, match=http_client.CREDENTIAL_ENV_VAR):
        list(http_client.HttpClient().fetch(iter([])))
