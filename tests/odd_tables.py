"""Small edge-case input tables, skewed so that one hot key holds about a third of the rows.

All data, including the malformed payloads, is synthetic.
"""

import datetime
import json
import random

from skyledger.schemas import MEASURES
from tests import builders as b

HOT_CITY, HOT_DAY = "Hotby", b.jan(20)
CITIES = [
    HOT_CITY,
    "Arby",
    "arby",
    "Arby ",
    "Å",
    "A\u030a",
    'O\'Dale & "Co", +~*',
    "東京",
    " ",
    "7",
]

_READINGS = [
    None,
    b.NAN,
    b.INF,
    -b.INF,
    -999.0,
    9999.0,
    -90.0,
    60.0,
    0.0,
    9.5,
    10.2,
    -12.5,
]
_CONDITIONS = [None, "", " fair ", 'a "humidity":"NaN"', "x" * 3000]
_EXTREME_DATES = [
    datetime.date(1, 1, 1),
    datetime.date(1969, 12, 31),
    datetime.date(9999, 12, 31),
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"city": "Arby"}]',
    '{"city": "Ar',
    "<html>",
    "7",
]


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    responses = _build_responses(rng)
    return {
        "cities": [
            {"city": city} for city in [*CITIES[:-1], "Arby", "Nowhere", "", None]
        ],
        "cursor_files": _build_cursor_files(),
        "api_responses": responses + [responses[3]] * 40 + rng.sample(responses, 20),
        "topic_messages": _build_messages(rng),
        "observation_log": _build_observation_log(rng),
        "daily_weather": _build_serving_rows(rng),
        "report_requests": _build_report_requests(rng),
    }


def _random_key(rng) -> tuple:
    if rng.random() < 0.4:
        return HOT_CITY, HOT_DAY
    return rng.choice(CITIES), b.jan(rng.randint(2, 31))


def _random_values(rng) -> dict:
    if rng.random() < 0.7:
        return {}
    overrides = {
        name: rng.choice(_READINGS) for name in rng.sample(MEASURES, rng.randint(1, 4))
    }
    return overrides | {"condition_text": rng.choice(_CONDITIONS)}


def _random_timestamp(rng) -> datetime.datetime:
    """Return a random timestamp; gaps between results are often at or just over 1 or 30 minutes."""
    return b.after_noon(
        days=rng.choice([0, 0, 0, 0, -1, -45]),
        minutes=rng.choice([0, 0, 0, 1, 2, 30, 60, 120, 719]),
        microseconds=rng.choice([0, 0, 1, 999, 30_000_000]),
    )


def _build_cursor_files() -> list[dict]:
    bodies = [
        json.dumps(
            {"Arby": "2024-01-10", "arby": "2024-01-12", "Gone": "2024-01-20", "": 3}
        ),
        json.dumps({"Å": "2024-02-09", "東京": "2023-01-01", " ": "2024-01-30 08:00"}),
        '{"Arby": "2024-01-02", "Arby": "2024-01-26", "arby": "2024-02-30", "Arby ": "2024-01-30"}',
        '{"Arby": "2024-01-3',
        "{}",
        *_NON_OBJECT_PAYLOADS,
    ]
    return [
        {"file_id": 3 * index - 5, "body": body} for index, body in enumerate(bodies)
    ]


def _build_responses(rng) -> list[dict]:
    rows = []
    for response_id in range(-5, 900):
        city, date = _random_key(rng)
        location = {"name": city.strip().title(), "lat": len(city.strip()), "lon": 0.5}
        days = [b.forecast_day(date, **_random_values(rng))]
        faults = [
            {"http_status": rng.choice([None, 304, 400, 429, 503])},
            {"fetch_error": rng.choice(["timeout", ""])},
            {"body": rng.choice([*_NON_OBJECT_PAYLOADS, "{ }"])},
            {
                "body": rng.choice(
                    ['{"error": 1}', '{"forecast": null}', '{"forecast": 1}']
                )
            },
            {"body": b.body(*rng.choice([[], [None], [b.forecast_day("2024-02-30")]]))},
            {"body": b.body(b.forecast_day("2024-01-15T08:00", humidity="61"), *days)},
        ]
        columns = {
            "fetched_at": _random_timestamp(rng),
            "body": b.body(*days, location=location),
        }
        if rng.random() < 0.25:
            columns |= rng.choice(faults)
        rows.append(b.response(response_id, city, date, **columns))
    return rows


def _build_messages(rng) -> list[dict]:
    # Offsets span the power-of-two boundaries where the audit splits a partition into ranges.
    offsets = [base + delta for base in (2**16, 2**40) for delta in range(-80, 80)]
    rows = []
    for partition in (0, 3):
        for offset in rng.sample(offsets, 300):
            value = b.observation(*_random_key(rng), **_random_values(rng))
            faults = [
                rng.choice([*_NON_OBJECT_PAYLOADS, "{}", b'{"city": "\xff"}']),
                value | {"city": rng.choice([None, "", 7])},
                value
                | {
                    "date": rng.choice(
                        [None, "2024-13-01", "2024-01-05 10:00", 20240105]
                    )
                },
                value | {"date": rng.choice(_EXTREME_DATES)},
                value
                | {"humidity": rng.choice(["61", "NaN", True, [1], {"a": 1}, 61])},
                value | {"City": "Arby", "a.b é": None},
            ]
            value = rng.choice(faults) if rng.random() < 0.3 else value
            rows.append(b.message(offset, value, partition, _random_timestamp(rng)))
    return [*rows, b.message(9, None, partition=5)]


def _build_observation_log(rng) -> list[dict]:
    rows = []
    for seq in [*rng.sample(range(-50, 3000), 900), 2**62]:
        city, date = _random_key(rng)
        if rng.random() < 0.05:
            city = rng.choice([None, ""])
        if rng.random() < 0.05:
            date = rng.choice([None, None, *_EXTREME_DATES[:2]])
        rows.append(
            b.log_row(seq, city, date, _random_timestamp(rng), **_random_values(rng))
        )
    return [*rows, {"ingest_seq": 5000, "ingested_at": b.NOON}]


def _build_serving_rows(rng) -> list[dict]:
    sizes = [300, 128, 129, 1, 2, 5, 5, 5]
    return [
        b.observation(city, b.jan(day), **_random_values(rng))
        for city, size in zip(CITIES, sizes)
        for day in rng.sample(range(-400, 8), size)
    ]


def _build_report_requests(rng) -> list[dict]:
    cities = [*CITIES, None, "", "Nowhere", *[HOT_CITY] * 6]
    bounds = [None, -(2**31), -1, 0, 0, 1, 4, 127, 128, 129, 299, 2**31 - 1]
    return [
        b.request(
            request_id, rng.choice(cities), rng.choice(bounds), rng.choice(bounds)
        )
        for request_id in range(200)
    ]
