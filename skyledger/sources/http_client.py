"""HTTP client for fetch tasks. This is the only Python code that runs on executors."""

import datetime
import os
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote_plus

import pyarrow as pa
import requests
from pyspark import cloudpickle

# Pickle this module by value, so executors need `requests` installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDENTIAL_ENV_VAR = "SKYLEDGER_HISTORY_KEY"
REDACTED = "[redacted]"

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", tz="UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "fetch_error": pa.string(),
    }
)
_REQUESTS_PER_BATCH = 256


def credential_from_environment() -> str:
    """Read the credential from the environment. Raise if missing, as every request would fail."""
    credential = os.environ.get(CREDENTIAL_ENV_VAR)
    if not credential:
        raise KeyError(f"{CREDENTIAL_ENV_VAR} is not set on the executor")
    return credential


@dataclass(frozen=True)
class HttpClient:
    """Sends one GET request per row and returns the response or request error as columns.

    The credential is read on the executor and sent as the ``key`` query parameter. It never
    appears in a query plan or column, and is redacted from response bodies and error messages.
    For rate limiting, each connection starts requests at least ``seconds_between_requests`` apart.
    """

    timeout_seconds: float = 30.0
    connections_per_task: int = 4
    seconds_between_requests: float = 0.0
    read_credential: Callable[[], str] = credential_from_environment
    open_session: Callable[[], requests.Session] = requests.Session

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each ``url`` and replace it with response columns, using one pool per task."""
        credential = self.read_credential()
        with self.open_session() as session, ThreadPoolExecutor(
            self.connections_per_task
        ) as pool:
            fetch_url = partial(self._get, session, credential)
            for batch in batches:
                for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                    request_batch = batch.slice(start, _REQUESTS_PER_BATCH)
                    results = list(
                        pool.map(fetch_url, request_batch["url"].to_pylist())
                    )
                    result_batch = request_batch.drop_columns(["url"])
                    for column, values in zip(_FETCH_RESULT_SCHEMA, zip(*results)):
                        result_batch = result_batch.append_column(
                            column, pa.array(values, column.type)
                        )
                    yield result_batch

    def _get(self, session: requests.Session, credential: str, url: str) -> tuple:
        status = body = error = None
        next_request_at = time.monotonic() + self.seconds_between_requests
        try:
            response = session.get(
                url, params={"key": credential}, timeout=self.timeout_seconds
            )
            status = response.status_code
            body = _redact(response.content.decode("utf-8", "replace"), credential)
        except requests.RequestException as exc:
            error = _redact(f"{type(exc).__name__}: {exc}", credential)
        fetched_at = datetime.datetime.now(datetime.UTC)
        time.sleep(max(next_request_at - time.monotonic(), 0))
        return fetched_at, status, body, error


def _redact(text: str, credential: str) -> str:
    return text.replace(quote_plus(credential), REDACTED).replace(credential, REDACTED)
