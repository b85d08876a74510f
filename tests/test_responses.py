"""Tests for classifying and flattening API responses. The malformed bodies are synthetic."""

import json

from skyledger.operators import responses
from skyledger.schemas import RESPONSE, VALUES
from tests.builders import (
    DATE_TEXTS,
    NAN,
    UNKNOWN_JSON_FIELDS,
    body,
    fuzz_json,
    forecast_day,
    make_df,
    jan,
    observation,
    response,
)
from tests.models import assess_body
from tests.support import to_multiset, collect_dicts, collect_tuples


def test_observation_uses_request_city_and_first_forecast_day(spark):
    payload = body(
        forecast_day(jan(3)), forecast_day(jan(4)), location={"name": "Elsewhere"}
    )
    responses_df = make_df(
        spark, RESPONSE, [response(1, "Arby", jan(30), body=payload)] * 2
    )
    expected = {"response_id": 1, **observation("Arby", jan(3))}
    assert collect_dicts(responses.observations(responses_df)) == [expected]


def test_preserves_sign_of_negative_zero(spark):
    responses_df = make_df(
        spark, RESPONSE, [response(1, body=body(forecast_day(jan(3), min_temp_c=-0.0)))]
    )
    assert str(responses.observations(responses_df).first()["min_temp_c"]) == "-0.0"


def test_response_is_classified_by_first_matching_outcome(spark):
    valid_body = body(forecast_day(jan(3)))
    cases = {
        "failed": [
            {"fetch_error": ""},
            {"http_status": None},
            {"http_status": 400, "body": None},
        ],
        "empty": [
            None,
            "",
            "{}",
            " {\n} ",
            "[1]",
            "null",
            "<html>",
            valid_body[:-1],
            valid_body + "}",
        ],
        "no_forecast": [
            '{"data": 1}',
            '{"forecast": null}',
            valid_body.replace("forecast", "Forecast"),
        ],
        "no_day": [
            *[
                json.dumps({"forecast": value})
                for value in ({}, [], "", 0, {"forecastday": {}})
            ],
            *[body(), body(None), body(7), body({}), body([forecast_day(jan(3))])],
            body(forecast_day("2024-02-30"), forecast_day(jan(3))),
        ],
        "accepted": [
            {"http_status": 399},
            body({"date": "2024-01-03 12:00"}, "not a day"),
        ],
    }
    rows, expected = [], []
    for outcome, examples in cases.items():
        for example in examples:
            expected.append((len(rows), outcome))
            overrides = example if isinstance(example, dict) else {"body": example}
            rows.append(response(len(rows), **overrides))
    outcomes_df = responses.distinct_outcomes(make_df(spark, RESPONSE, rows))
    assert collect_tuples(outcomes_df, "response_id", "outcome") == expected


def test_dates_and_unknown_fields_are_parsed_as_strictly_as_in_messages(spark):
    cases = {
        body(forecast_day(d)): "accepted" if ok else "no_day"
        for d, ok in DATE_TEXTS.items()
    }
    for field, is_valid in UNKNOWN_JSON_FIELDS.items():
        payload = body(forecast_day(jan(5))).replace('"day": ', f'{field}, "day": ')
        cases[payload] = "accepted" if is_valid else "empty"
    responses_df = make_df(
        spark, RESPONSE, [response(n, body=payload) for n, payload in enumerate(cases)]
    )
    outcomes = collect_tuples(
        responses.classify_responses(responses_df), "response_id", "outcome"
    )
    assert outcomes == list(enumerate(cases.values()))


def test_field_type_mismatch_nulls_only_the_affected_column(spark):
    flat_condition = forecast_day(jan(1))
    flat_condition["day"]["condition"] = "Fair"
    cases = [
        (
            forecast_day(jan(1), humidity="61", wind_kph="NaN"),
            {"humidity": None, "wind_kph": None},
        ),
        (
            forecast_day(jan(1), humidity=NAN, wind_kph=7),
            {"humidity": NAN, "wind_kph": 7.0},
        ),
        (forecast_day(jan(1), condition_text=5), {"condition_text": "5"}),
        (
            forecast_day(jan(1), condition_text=5.0, humidity=[]),
            {"condition_text": "5.0", "humidity": None},
        ),
        (flat_condition, {"condition_text": None}),
        ({"date": "2024-01-01", "day": "fine"}, dict.fromkeys(VALUES)),
    ]
    rows = [
        response(response_id, body=body(day))
        for response_id, (day, _) in enumerate(cases)
    ]
    expected = [
        {"response_id": n, **observation(**values)}
        for n, (_, values) in enumerate(cases)
    ]
    assert to_multiset(
        collect_dicts(responses.observations(make_df(spark, RESPONSE, rows)))
    ) == to_multiset(expected)


def test_observation_is_extracted_regardless_of_nesting_depth(spark):
    # The quoted humidity value forces every body through the fallback parse.
    template = body(
        forecast_day(jan(1), humidity="61", wind_kph="@wind", condition_text="@text")
    )
    cases = {}
    for nested_json in (
        f'{"[" * depth}1.50,"]"{"]" * depth}' for depth in (*range(992, 1002), 3000)
    ):
        for field in ('"forecast"', '"forecastday"', '"day"', '"condition"', '"text"'):
            cases[
                template.replace(
                    field, f'"a": {nested_json}, "b": {nested_json}, {field}'
                )
            ] = "@text"
        cases[
            template.replace('"@wind"', nested_json).replace('"@text"', nested_json)
        ] = nested_json
    responses_df = make_df(
        spark, RESPONSE, [response(n, body=payload) for n, payload in enumerate(cases)]
    )
    expected = [
        {
            "response_id": n,
            **observation(humidity=None, wind_kph=None, condition_text=condition),
        }
        for n, condition in enumerate(cases.values())
    ]
    assert to_multiset(
        collect_dicts(responses.observations(responses_df))
    ) == to_multiset(expected)


def test_parsing_fuzzed_bodies_matches_python_reference(spark):
    hourly = forecast_day(jan(3), humidity="61") | {
        "hour": [{"temp_c": 1}, {"temp_c": NAN}]
    }
    payloads = fuzz_json(
        body(forecast_day(jan(3))), body(hourly, {"date": "2024-01-04"}, location={})
    )
    responses_df = make_df(
        spark,
        RESPONSE,
        [response(n, body=payload) for n, payload in enumerate(payloads)],
    )
    actual = to_multiset(
        collect_dicts(
            responses.classify_responses(responses_df).select(
                "body", "outcome", "date", *VALUES
            )
        )
    )
    expected = to_multiset(
        {"body": payload, **assess_body(payload)} for payload in payloads
    )
    assert (sorted(actual - expected)[:2], sorted(expected - actual)[:2]) == ([], [])
