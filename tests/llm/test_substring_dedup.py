"""Tests for seed-and-extend substring deduplication against brute-force n-gram counting."""

import hashlib
import re
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    assert_preserves_documents,
    documents,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.support import to_multiset, collect_dicts


def remove_words(text, indices):
    """Remove the words at the given indices and the whitespace between adjacent removed words."""
    parts = re.split(r"(\S+)", text or "", flags=re.ASCII)
    return "".join(
        part for i, part in enumerate(parts) if not {(i - 1) // 2, i // 2} <= indices
    )


def brute_force_dedup(rows, min_words):
    tokenized = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        t[i : i + min_words] for t in tokenized for i in range(len(t) - min_words + 1)
    )
    for (doc_id, text), words in zip(rows, tokenized):
        starts = [
            i for i in range(len(words)) if ngram_counts[words[i : i + min_words]] > 1
        ]
        removed_indices = {i + n for i in starts for n in range(min_words)}
        deduped_text = remove_words(text, removed_indices)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "text": deduped_text,
        }


def assert_matches_brute_force(spark, rows, min_words=35, **options):
    result = remove_repeats(documents(spark, rows), min_words, **options)
    actual = collect_dicts(result.select("doc_id", "n_words", "n_removed", "text"))
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, min_words))


def test_removes_repeats_of_at_least_35_words_and_reports_full_span(spark):
    short = random_text(10, 34)
    long = random_text(11, 80)
    rows = [
        (1, f"a {short} b {long} c"),
        (2, f"{long}\n\td {short} e"),
        (3, long.upper()),
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(remove_repeats(documents(spark, rows)))
    }
    assert actual[1]["repeats"] == [{"start": 36, "end": 116}]
    assert actual[2]["text"] == f"\n\td {short} e"
    assert actual[3]["n_removed"] == 0


def test_preserves_whitespace_and_other_columns(spark):
    untouched = " Title\r\n\n\tindented  twice\n"
    passage = random_text(12, 40)
    wrapped = passage.replace(" ", "\n")
    rows = [(1, untouched), (2, f"Één\n\n{passage}\n\nend "), (3, wrapped), (4, "next")]
    docs = documents(spark, rows)
    conflicting_df = docs.withColumnsRenamed({"row": "a.b", "h": "others"}).selectExpr(
        "*", "'own' AS n_words"
    )
    deduped_df = remove_repeats(conflicting_df).withColumnsRenamed(
        {"a.b": "row", "others": "h"}
    )
    assert deduped_df.columns == [*docs.columns, "n_words", "n_removed", "repeats"]
    expected = [(1, untouched), (2, "Één\n\n\n\nend "), (3, ""), (4, "next")]
    assert_preserves_documents(deduped_df.select(docs.columns), docs, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("anchor_words", "max_group"), [(3, 10_000), (4, 12), (1, 1), (8, 3)]
)
def test_dense_partial_overlaps_with_normal_and_hot_anchors(
    spark, anchor_words, max_group
):
    rows = [(n, random_text(n, n * 2, vocabulary=3)) for n in range(40)] + [
        (50, "a b " * 20)
    ]
    assert_matches_brute_force(
        spark, rows, 8, anchor_words=anchor_words, max_group=max_group
    )


def test_edge_case_rows_and_high_frequency_passage(spark):
    shared = [
        (n, f"{random_text(n + 100, 9)} {random_text(7, 40)} {random_text(n + 900, 3)}")
        for n in range(1, 700)
    ]
    assert_matches_brute_force(
        spark, [*edge_case_rows(), *shared, (2000, "la " * 35), (2001, "lo " * 36)]
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_shuffles_text_once(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    expected = list(brute_force_dedup(sample_rows(sample_dir), 35))
    for row in expected:
        normalized_text = b" ".join(row.pop("text").encode().split())
        row["kept_sha256"] = hashlib.sha256(normalized_text).hexdigest()
    assert to_multiset(row.asDict() for row in result.collect()) == to_multiset(
        expected
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(row_id.*REPARTITION_BY_COL", final_plan
            )
        )
        == 1
    )
