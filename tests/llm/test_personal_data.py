"""Tests for PII detection: seed rules against reference regexes, and bootstrapped identifiers."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.personal_data import (
    SEED_KINDS,
    BootstrapConfig,
    redact,
    with_personal_data,
)
from tests.llm.corpus import (
    assert_preserves_documents,
    documents,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.support import collect_dicts


def digits(value):
    return [int(char) for char in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(digits(value)[::-1])
    )
    return sum(term // 10 + term % 10 for term in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text, rules):
    """Return (start, end, kind) for each valid match, sorted by start and then by rule order."""
    matches = (
        (kind, m)
        for kind in rules
        for m in re.finditer(rules[kind][0], text or "", re.A)
    )
    valid_spans = [
        (*match.span(), kind) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[0])


def get_spans(row, kinds):
    return [tuple(span.values()) for span in row["spans"] if span["kind"] in kinds]


def assert_report(report, rows, rules):
    """Assert that the report's counts, digests and spans match the reference rules."""
    texts = dict(rows)
    assert len(report) == len(texts)
    for row in report:
        expected_spans = reference_spans(texts[row["doc_id"]], rules)
        serialized = [f"{kind}:{start}:{end}" for start, end, kind in expected_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s.startswith(tuple(rules))
        ] == serialized
        assert all(
            row[f"n_{k}"] == sum(span.startswith(k) for span in serialized)
            for k in rules
        )


def discover_identifiers(spark, texts, **options):
    rows = collect_dicts(
        with_personal_data(
            documents(spark, enumerate(texts)), BootstrapConfig(**options)
        )
    )
    return sorted(
        row["text"][start:end]
        for row in rows
        for start, end, _ in get_spans(row, ["identifier"])
    )


def test_seed_rules_match_reference_on_fuzzed_text(spark):
    # All addresses and numbers are synthetic.
    parts = [*"@@..-- +()\n😀éa0", "b@c.de", "1.2.3", "255", "256"]
    parts += ["4111 1111 1111 1111", "+1 555 0100"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    actual = collect_dicts(
        with_personal_data(
            documents(spark, enumerate(texts)), BootstrapConfig(max_rounds=0)
        )
    )
    assert {span["kind"] for row in actual for span in row["spans"]} >= set(SEED_KINDS)
    for row in actual:
        assert get_spans(row, SEED_KINDS) == sorted(
            reference_spans(row["text"], REFERENCE_RULES)
        )


@pytest.mark.usefixtures("as_if_large")
def test_bootstrapping_learns_cues_transitively_and_ignores_common_words(spark):
    # All numbers are synthetic.
    texts = [
        f"{random_text(n, 5)} Mobile: +44 20 7946 000{n} or the 192.0.2.{n}"
        for n in range(6)
    ]
    texts += [f"mobile 020 7946 010{n} then pager 020 7946 010{n}" for n in range(3)]
    texts += ["😀 Pager: PG-77120.", "the 2024-01-05 issue", "the end of the day " * 9]
    first_round = [f"020 7946 010{n}" for n in (0, 0, 1, 1, 2, 2)]
    assert discover_identifiers(spark, texts, max_rounds=1) == first_round
    assert discover_identifiers(spark, texts) == [*first_round, "PG-77120"]


def test_duplicate_seed_values_do_not_create_a_cue(spark):
    assert (
        discover_identifiers(spark, ["build 10.0.0.1"] * 30 + ["build 20240105"]) == []
    )


def test_redact_handles_edge_cases_long_runs_and_overlapping_spans(spark):
    # All addresses and numbers are synthetic.
    cases = {
        "😀 a@b.example\ufeff, 10.0.0.1.": "😀 [EMAIL]\ufeff, [IP].",
        "x 10.0.0.1@b.example +4222222222222": "x [IP] [PHONE]",
        "7 " * 100_000 + "and a@b" + ".c" * 50_000: "7 " * 100_000 + "and [EMAIL]",
        "a" * 200_000 + " @ " + "1" * 200_000: "a" * 200_000 + " @ " + "1" * 200_000,
        "é 10.0.0.1, " * 20_000: "é [IP], " * 20_000,
    }
    docs = documents(
        spark, edge_case_rows() + [(n, text) for text in cases for n in (None, 1006)]
    )
    redacted_rows = [(n, text) for text in cases.values() for n in (None, 1006)]
    assert_preserves_documents(redact(docs), docs, edge_case_rows() + redacted_rows)


def test_empty_input_with_conflicting_column_name(spark):
    docs = documents(spark, []).withColumn("spans", F.lit(1))
    assert redact(docs).dtypes == docs.dtypes and redact(docs).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    report = collect_dicts(queries.personal_data_report(spark, sample_dir))
    assert_report(report, sample_rows(sample_dir), REFERENCE_RULES)
