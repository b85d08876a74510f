"""Reference implementations of message and API response parsing using Python's ``json`` module."""

import datetime
import json
import re

from skyledger.schemas import MEASURES, OBSERVATION_COLUMNS, VALUE_JSON_FIELDS


def decode_message(value: bytes | None) -> dict:
    """Parse a message value into an ``is_object`` flag and the observation columns."""
    payload = _parse_json_object(value or b"")
    row = {
        name: _to_column_value(name, _get_at_path(payload, name))
        for name in OBSERVATION_COLUMNS
    }
    return {"is_object": payload is not None, **row}


def assess_body(body: str) -> dict:
    """Parse a successful response's body into its ``outcome``, date and observation values."""
    payload = _parse_json_object(body.encode())
    days = _get_at_path(payload, "forecast.forecastday")
    first_day = days[0] if isinstance(days, list) and days else None
    date = _to_column_value("date", _get_at_path(first_day, "date"))
    if not payload:
        outcome = "empty"
    elif payload.get("forecast") is None:
        outcome = "no_forecast"
    else:
        outcome = "accepted" if date else "no_day"
    values = {
        name: _to_column_value(name, _get_at_path(first_day, f"day.{field}"))
        for name, field in VALUE_JSON_FIELDS.items()
    }
    return {"outcome": outcome, "date": date, **values}


def _parse_json_object(encoded: bytes) -> dict | None:
    try:
        payload = json.loads(encoded.decode())
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _get_at_path(value, path: str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _to_column_value(name: str, value):
    if name in MEASURES:
        return float(value) if type(value) in (int, float) else None
    if name == "date":
        match = re.fullmatch(
            r"(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d.*))?", str(value), re.ASCII
        )
        try:
            return (
                match
                and datetime.datetime.fromisoformat(
                    f"{match[1]} {match[2] or '00:00'}"
                ).date()
            )
        except ValueError:
            return None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))
