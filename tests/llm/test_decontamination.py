"""Test hash-based decontamination against a brute-force n-gram comparison."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries, words
from skyledger.llm.decontamination import WindowIndex, decontaminate, with_overlap
from tests.llm.corpus import (
    assert_preserves_documents,
    documents,
    edge_case_rows,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts

BENCHMARK_ITEM = random_text(50, 20)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split_words(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index[tokens[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens, matched_positions, item_ids = split_words(text), set(), set()
        for start, n in (
            (start, n) for n in lengths for start in range(len(tokens) - n + 1)
        ):
            if matches := ngram_index.get(tokens[start : start + n]):
                matched_positions.update(range(start, start + n))
                item_ids |= matches - {None}
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, item_ids)
        ), 20 * len(matched_positions) >= len(tokens) > 0


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_edge_cases_match_brute_force_for_any_shard_size(spark, shard_bytes):
    prefix = " ".join(BENCHMARK_ITEM.split()[:12])
    suffix = " ".join(BENCHMARK_ITEM.split()[12:])
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "ONE!"),
        (4, None),
        (5, "..."),
        (6, "日本語 😀"),
    ]
    items += [(None, random_text(2, 15)), (7, random_text(1, 14)), (8, suffix + " end")]
    texts = [
        f"So: {BENCHMARK_ITEM.replace(' w', ', W')} END",
        prefix,
        suffix,
        "one-one two",
        BENCHMARK_ITEM.upper(),
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    docs = documents(spark, rows, partitions=1)
    result = with_overlap(docs, benchmark(spark, items), shard_bytes=shard_bytes)
    overlap_stats = collect_dicts(result.select("doc_id", "overlap.*").drop("hits"))
    actual = [tuple(row.values()) for row in overlap_stats]
    expected = brute_force_contamination(rows, items)
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(words.xxhash, "xxh3_64_intdigest", lambda word: 1)
    index = WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "blue hen"]}), 13
    )
    result = index.scan(pa.array(["a red hen", "a blue hen", "red", "fox"]))
    assert result.field("item_ids").to_pylist() == [[], ["2"], [], []]
    assert np.array_equal(result.field("n_words"), [3, 3, 1, 1])


def test_drops_documents_at_five_percent_overlap_or_removes_spans(spark):
    rows = [
        (1, f"{BENCHMARK_ITEM} {random_text(1, 380)}"),
        (2, f"Ask: {BENCHMARK_ITEM}? {random_text(1, 380)}"),
        (3, None),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert_preserves_documents(decontaminate(docs, items), docs, rows[1:])
    cleaned_rows = [
        (1, f" {random_text(1, 380)}"),
        (2, f"Ask: ? {random_text(1, 380)}"),
        (3, None),
    ]
    assert_preserves_documents(
        decontaminate(docs, items, cut_spans=True), docs, cleaned_rows
    )


def test_empty_tables(spark):
    docs = documents(spark, edge_case_rows())
    assert_preserves_documents(
        decontaminate(docs, benchmark(spark, [])), docs, edge_case_rows()
    )
    assert decontaminate(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    items = sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    expected = [
        dict(
            enumerate(
                [
                    *row,
                    len(item_ids),
                    hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                    is_contaminated,
                ]
            )
        )
        for *row, item_ids, is_contaminated in brute_force_contamination(
            sample_rows(sample_dir), items
        )
    ]
    assert to_multiset(
        collect_dicts(queries.benchmark_overlap(spark, sample_dir))
    ) == to_multiset(expected)
