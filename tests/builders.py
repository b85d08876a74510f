"""Test data builders. All names, readings and malformed strings are synthetic."""

import datetime
import json
import random
import re
import uuid
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import MEASURES, VALUE_JSON_FIELDS

RUN_DATE = datetime.date(2024, 1, 31)
NOON = datetime.datetime(2024, 1, 30, 12, tzinfo=datetime.UTC)
NAN, INF = float("nan"), float("inf")

# Valid readings, all distinct so that tests catch swapped columns.
DEFAULT_OBSERVATION_VALUES = {
    "max_temp_c": 20.0,
    "max_temp_f": 68.0,
    "min_temp_c": 10.0,
    "min_temp_f": 50.0,
    "avg_temp_c": 15.0,
    "avg_temp_f": 59.0,
    "condition_text": "Fair",
    "wind_mph": 5.0,
    "wind_kph": 8.0,
    "precipitation_mm": 2.5,
    "precipitation_in": 0.1,
    "humidity": 61.0,
}

# Maps each date string to whether it should parse as January 5.
DATE_TEXTS = {
    "2024-01-05 8:00": True,
    "2024-01-05T23:59:60Z": True,
    "2024-01-05 10:00:00.123456+05:30": True,
    "2024-01-05 garbage": False,
    "2024-01-05Tuesday": False,
    "2024-01-05 to 2024-01-09": False,
    "2024-01-05 25:00": False,
    "2024-01-05 10:00 or so": False,
    "2024-01-05 ": False,
}

# Maps fields that are in no schema to whether a document containing them is valid JSON.
UNKNOWN_JSON_FIELDS = {
    f'"{"n" * 60_000}": 1': True,
    f'"{"😀" * 30_000}": {{"{"n" * 60_000}": "{"v" * 60_000}"}}': True,
    f'"big": {"9" * 1200}': True,
    f'"deep": {"[" * 50_000}{"]" * 50_000}': True,
    f'"deep": {"[" * 1100}{"]" * 1099}': False,
    f'"{"n" * 60_000}\\q": 1': False,
    '"odd": +INF': False,
    '"odd": -INF': False,
    '"odd": [+Infinity]': False,
    '"odd": "+INF"': True,
}

_FUZZ_JSON_VALUES = [
    "null",
    "true",
    "2.5",
    '""',
    '"NaN"',
    "[]",
    "[null]",
    "{}",
    '{"b":1,"a":2}',
]


def jan(day: int) -> datetime.date:
    """Return the date of the given day number, where day 1 is January 1, 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=day - 1)


def after_noon(**delta) -> datetime.datetime:
    """Return ``NOON`` offset by the given ``timedelta`` arguments."""
    return NOON + datetime.timedelta(**delta)


def observation(city="Arby", date=jan(1), **overrides) -> dict:
    return {"city": city, "date": date, **DEFAULT_OBSERVATION_VALUES, **overrides}


def log_row(seq, city="Arby", date=jan(1), at=NOON, **overrides) -> dict:
    return {
        "ingest_seq": seq,
        "ingested_at": at,
        **observation(city, date, **overrides),
    }


def message(offset, value, partition=0, at=NOON) -> dict:
    """Build a message. ``value`` can be bytes, a string or a dict to serialize as JSON."""
    if isinstance(value, dict):
        value = json.dumps(value, default=str)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test",
        "msg_time": at,
        "msg_time_type": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def forecast_day(date, **values) -> dict:
    """Build a ``forecastday`` element from values keyed by observation column name."""
    values = DEFAULT_OBSERVATION_VALUES | values
    day = {VALUE_JSON_FIELDS[name]: values[name] for name in MEASURES}
    return {
        "date": str(date),
        "day": day | {"condition": {"text": values["condition_text"]}},
    }


def body(*days, **extra_fields) -> str:
    return json.dumps({**extra_fields, "forecast": {"forecastday": list(days)}})


def response(response_id, city="Arby", date=jan(30), **columns) -> dict:
    """Build a successful API response row, with ``columns`` overriding the defaults."""
    return {
        "response_id": response_id,
        "city": city,
        "request_date": date,
        "fetched_at": NOON,
        "http_status": 200,
        "body": body(forecast_day(date)),
        **columns,
    }


def request(request_id, city, lo, hi) -> dict:
    bounds = {"range_lo": lo, "range_hi": hi}
    return {"request_id": request_id, "requested_at": NOON, "city": city, **bounds}


def fuzz_json(*texts: str, count: int = 4000) -> list[str]:
    """Return every truncation of the JSON texts, plus variants with random edits and duplicate keys."""
    rng = random.Random(7)
    variants = [text[:end] for text in texts for end in range(len(text))]
    for _ in range(count):
        text = rng.choice(texts)
        start = rng.randrange(len(text))
        replacement = rng.choice(["", *'{}[]",:\\ 0-.e', "null", '"x":'])
        variants.append(text[:start] + replacement + text[start + rng.randrange(3) :])
    for text in texts:
        for key_match, value in product(
            re.finditer(r'"\w+":', text), _FUZZ_JSON_VALUES
        ):
            prefix = text[: key_match.end()]
            suffix = text[key_match.end() :]
            variants += [
                f"{prefix}{value},{key_match[0]}{suffix}",
                f'{prefix}{value},"moved":{suffix}',
            ]
            variants.append(f'{prefix}1,{key_match[0]}{value},"moved":{suffix}')
    return variants


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_table(schema, rows), schema)


def add_parquet_file(folder, schema, rows) -> str:
    """Write the rows to a new Parquet file in ``folder`` and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(schema, rows), Path(folder) / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def _table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
