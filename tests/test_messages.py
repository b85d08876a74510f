"""Tests for decoding and encoding against Python's JSON parser. Malformed payloads are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators import messages, topic_checks
from skyledger.plans.topic import encode_message
from skyledger.schemas import MEASURES, MESSAGE, OBSERVATION, OBSERVATION_COLUMNS
from tests.builders import (
    DATE_TEXTS,
    UNKNOWN_JSON_FIELDS,
    fuzz_json,
    make_df,
    jan,
    message,
    observation,
)
from tests.models import decode_message
from tests.odd_tables import build_edge_case_tables
from tests.support import to_multiset, collect_dicts, collect_tuples

VALID_JSON = json.dumps(observation(), default=str)

EDGE_CASE_PAYLOADS = [
    *[None, b"", b" ", b"null", b"[]", b"{}", b"7", b'"text"', b'{"city": "\xc3"}'],
    *[
        f"[{VALID_JSON}]",
        f"{VALID_JSON} x",
        f"{VALID_JSON}{VALID_JSON}",
        f"{VALID_JSON},{VALID_JSON}",
        f"{VALID_JSON}]",
        f" \n{VALID_JSON}\t",
    ],
    *[
        VALID_JSON[:-1],
        VALID_JSON[:-1] + ",}",
        VALID_JSON.replace('"', "'"),
        "\ufeff" + VALID_JSON,
    ],
    VALID_JSON.encode("utf-16"),
    *[
        b'{"city": "\xed\xa0\x80"}',
        b'{"city": "\xc0\xaf"}',
        b'{"city": "\xf4\x90\x80\x80"}',
    ],
    *['{}],"seal":1}', f'{VALID_JSON}],"more":[1', f'1],"body":[{{}},{VALID_JSON}'],
    *[
        f'{VALID_JSON},"more":1',
        f'1,"":{VALID_JSON}',
        f'{VALID_JSON}}},"more":{{"":1',
        VALID_JSON + "}}",
    ],
    '{"city": "A", "seal": []}',
    '{"city": "A", "city": "B", "humidity": 1, "humidity": "2", "wind_kph": "3", "wind_kph": 4}',
    '{"city": "A", "city": null, "extra": {"a": 1, "a": 2}, "humidity": {"a": 1, "a": 2}}',
    '{"City": "A", "DATE": "2024-01-01", "c\\u0069ty": "\\u00e5\\n\\ud83c\\udf26", "fault": "x"}',
    '{"city": 12, "condition_text": true, "humidity": 61, "wind_kph": 1e2, "wind_mph": 1e999}',
    '{"city": {"a":[1,null]}, "condition_text": ["x"], "humidity": [1], "wind_kph": false}',
    '{"humidity": NaN, "wind_kph": Infinity, "wind_mph": -Infinity}',
    '{"humidity": "NaN", "wind_kph": "Infinity", "wind_mph": "", "max_temp_c": 0.1}',
    '{"humidity": 123456789012345678901234567890123456789012345, "wind_kph": "1"}',
    *['{"humidity": 01}', '{"humidity": +1}', '{"humidity": .5}', '{"humidity": nan}'],
    *['{"city": "a\tb"}', '{"city": "\\q"}', '{"city": "A" /* note */}', '{city: "A"}'],
    *[
        json.dumps({"city": "A", "date": date})
        for date in [
            *[
                "2024-02-29",
                "2023-02-29",
                "2024-1-5",
                "2024-01",
                "20240105",
                "0000-01-01",
            ],
            *[
                "2024-01-05 23:59",
                "2024-01-05T23:59:59-11:00",
                "2024-01-05x",
                " 2024-01-05",
            ],
            *["2024-01-05\n", "1582-10-10", "٢٠٢٤-01-05", 20240105, "", None],
        ]
    ],
]


def assert_decodes_like_python(spark, payloads):
    records = [message(offset, payload) for offset, payload in enumerate(payloads)]
    decoded_df = messages.decode(make_df(spark, MESSAGE, records))
    actual = collect_dicts(
        decoded_df.select("msg_value", "is_object", *OBSERVATION_COLUMNS)
    )
    expected = [
        {"msg_value": m["msg_value"], **decode_message(m["msg_value"])} for m in records
    ]
    assert (
        to_multiset(actual) - to_multiset(expected)
        == to_multiset(expected) - to_multiset(actual)
        == {}
    )


def test_edge_case_payloads_decode_like_python(spark):
    assert_decodes_like_python(spark, [VALID_JSON, *EDGE_CASE_PAYLOADS])


def test_fuzzed_payloads_decode_like_python(spark):
    with_extras = (
        VALID_JSON[:-1] + ', "extra": {"list": [1, "two", null]}, "wind_mph": "5"}'
    )
    assert_decodes_like_python(spark, fuzz_json(VALID_JSON, with_extras))


def decode_values(spark, payloads, *columns):
    messages_df = make_df(
        spark, MESSAGE, [message(*args) for args in enumerate(payloads)]
    )
    return [
        row[1:]
        for row in collect_tuples(messages.decode(messages_df), "msg_offset", *columns)
    ]


def test_date_suffix_must_be_valid_time(spark):
    dates = decode_values(spark, [{"date": text} for text in DATE_TEXTS], "date")
    assert dates == [
        (jan(5) if is_valid else None,) for is_valid in DATE_TEXTS.values()
    ]


def test_unknown_field_of_any_size_is_ignored_but_must_be_valid_json(spark):
    payloads = [
        f'{{{field}, "city": "A", "humidity": 5}}' for field in UNKNOWN_JSON_FIELDS
    ]
    expected = [
        ("A", 5.0) if is_valid else (None, None)
        for is_valid in UNKNOWN_JSON_FIELDS.values()
    ]
    assert decode_values(spark, payloads, "city", "humidity") == expected


def test_preserves_number_formatting_and_sign(spark):
    payloads = [
        '{"city": 1.50}',
        '{"city": [-0, 1e2, "a b", NaN], "humidity": -0.0, "wind_kph": ""}',
    ]
    actual = [
        (city, str(humidity))
        for city, humidity in decode_values(spark, payloads, "city", "humidity")
    ]
    assert actual == [("1.50", "None"), ('[-0,1e2,"a b",NaN]', "-0.0")]


def test_decode_keys_matches_full_decode(spark):
    df = make_df(
        spark, MESSAGE, [message(*args) for args in enumerate(EDGE_CASE_PAYLOADS)]
    )
    columns = ("msg_offset", "is_object", "city", "date")
    assert collect_tuples(messages.decode_keys(df), *columns) == collect_tuples(
        messages.decode(df), *columns
    )


OBSERVATION_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none()
        | (
            st.floats()
            if name in MEASURES
            else st.dates() if name == "date" else st.text()
        )
        for name in OBSERVATION_COLUMNS
    }
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(OBSERVATION_STRATEGY, min_size=20, max_size=30))
def test_encode_decode_round_trip_preserves_observations(spark, rows):
    input_df = make_df(
        spark,
        OBSERVATION,
        [*rows, observation("NaN", condition_text='"humidity":"NaN"')],
    )
    decoded_df = messages.decode(messages.encode(input_df, F.lit(0))).select(
        *OBSERVATION_COLUMNS
    )
    assert to_multiset(collect_dicts(decoded_df)) == to_multiset(
        collect_dicts(input_df)
    )


def test_encoded_rows_include_all_fields_and_parse_in_python(spark, odd_dir):
    payloads = [
        row["msg_value"] for row in collect_dicts(encode_message(spark, odd_dir))
    ]
    assert {tuple(json.loads(payload)) for payload in payloads} == {OBSERVATION_COLUMNS}
    expected = [
        {"is_object": True, **row} for row in build_edge_case_tables()["daily_weather"]
    ]
    assert to_multiset(map(decode_message, payloads)) == to_multiset(expected)


def test_rejected_message_gets_first_matching_reason(spark):
    cases = [
        (None, "no_value"),
        (b"", "no_value"),
        (b"\xff", "not_object"),
        ("null", "not_object"),
        ("{}", "no_city"),
        ({"city": "", "date": "bad"}, "no_city"),
        ({"city": " ", "date": "2024-02-30"}, "no_date"),
        ({"city": 7, "date": jan(1), "humidity": "wet"}, None),
    ]
    records = [message(offset, payload) for offset, (payload, _) in enumerate(cases)]
    rejected_df = messages.rejects(
        messages.decode_keys(make_df(spark, MESSAGE, records))
    )
    assert collect_tuples(rejected_df, "msg_offset", "reason", "msg_value") == [
        (offset, reason, records[offset]["msg_value"])
        for offset, (_, reason) in enumerate(cases)
        if reason
    ]


@pytest.mark.parametrize(
    ("value", "members"),
    [
        (
            '{"a": 1, "a": "1", "A": NaN}',
            [("A", "number", False), ("a", "string", False)],
        ),
        (
            '{"c\\u0069ty": null, "": [1]}',
            [("", "array", False), ("city", "null", True)],
        ),
        (
            '{"a": {"b": 1, "b": 2}, "b": true}',
            [("a", "object", False), ("b", "boolean", False)],
        ),
        ('{"a": 1} trailing', []),
    ],
)
def test_schema_drift_reports_type_from_last_occurrence_of_each_field(
    spark, value, members
):
    drift_df = topic_checks.schema_drift(make_df(spark, MESSAGE, [message(0, value)]))
    assert collect_tuples(drift_df, "member", "json_type", "in_schema") == members


def test_long_field_names_are_not_truncated(spark):
    prefix = '"name":,"value"\\é😀' * 4000
    first, second = (json.dumps(prefix + suffix, ensure_ascii=False) for suffix in "ab")
    payload = f'{{"name": 1, {first} : 1, {second}: null, "value": [], {first}: {{{second}: 2}}}}'
    drift_df = topic_checks.schema_drift(make_df(spark, MESSAGE, [message(0, payload)]))
    assert collect_tuples(drift_df, "member", "json_type") == [
        (f"{prefix}a", "object"),
        (f"{prefix}b", "null"),
        ("name", "number"),
        ("value", "array"),
    ]
    nested = f'{{"name":1.50,{first}:"value"}}'
    payloads = [
        f'{{"city": {nested}}}',
        f'{{"city": {first}: 1}}',
        f'{{"city": [{first}: 1]}}',
    ]
    (city,), *malformed_rows = decode_values(spark, payloads, "city")
    assert json.loads(city) == json.loads(nested) and malformed_rows == [
        (None,),
        (None,),
    ]


def test_deeply_nested_field_does_not_affect_other_fields(spark):
    nested = '[{"a":' * 1500 + '[1.50,"]} \\"\\\\",null]' + "}]" * 1500
    valid = f'{{"humidity": {nested},\n"city": {nested}, "wind_kph": 5, "{"n" * 60_000}": {{ }}}}'
    payloads = [valid, valid.replace("null", "nul"), valid.replace("null]", "null}")]
    actual = decode_values(spark, payloads, "city", "humidity", "wind_kph")
    assert actual == [(nested, None, 5.0), (None, None, None), (None, None, None)]
    messages_df = make_df(
        spark, MESSAGE, [message(*args) for args in enumerate(payloads)]
    )
    assert collect_tuples(
        topic_checks.schema_drift(messages_df), "member", "json_type", "n_messages"
    ) == [
        ("city", "array", 1),
        ("humidity", "array", 1),
        ("n" * 60_000, "object", 1),
        ("wind_kph", "number", 1),
    ]
