"""Tests for query output on all-null rows and for queries that run without Python workers."""

import hashlib
import zlib

import pytest

from skyledger.llm import queries
from tests.support import collect_dicts, collect_tuples

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def checksum(token_id):
    return zlib.crc32(token_id.to_bytes(4, "little"))


EXPECTED_FOR_NULLS = {
    queries.repeated_passages: [(None, 0, 0, EMPTY_SHA256)] * 2,
    queries.token_export: [(None, start, 1, checksum(2)) for start in (0, 1)],
    queries.packed_sequences: [
        (None, 0, 0, 1, checksum(0), offset) for offset in (0, 1)
    ],
    queries.embedding_groups: [(None, 0, None, False)] * 2,
    queries.personal_data_report: [(None, 0, 0, 0, 0, EMPTY_SHA256, "")] * 2,
    queries.secret_report: [(None, 0, 0, 0, EMPTY_SHA256, "")] * 2,
    queries.benchmark_overlap: [(None, 0, 0, 0, EMPTY_SHA256, False)] * 2,
    queries.quality_scores: [(None, False, 0.5, 1)] * 2,
    queries.simhash_groups: [(None, "0" * 16, None)] * 2,
    queries.language_predictions: [(None, False, "und", 0)] * 2,
}


@pytest.mark.parametrize("query", EXPECTED_FOR_NULLS)
def test_handles_all_null_rows(spark, null_dir, query):
    result = query(spark, null_dir).drop("sequence_id")
    assert collect_tuples(result, *result.columns) == EXPECTED_FOR_NULLS[query]


def test_pii_and_secret_scans_run_without_python_workers(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    for query in (queries.personal_data_report, queries.secret_report):
        assert any(row["spans"] for row in collect_dicts(query(spark, sample_dir)))
    with pytest.raises(Exception, match="no-such-python"):
        queries.benchmark_overlap(spark, sample_dir).collect()
