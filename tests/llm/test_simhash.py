"""Tests for SimHash fingerprints and the signature join against brute-force references."""

import random

import pytest
import xxhash

from skyledger.llm import graphs, queries, simhash
from skyledger.session import materialize
from tests.llm.corpus import (
    assert_preserves_documents,
    documents,
    connected_component_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)
from tests.support import (
    to_multiset,
    collect_dicts,
    collect_plan_metrics,
    collect_tuples,
)


def fingerprint_of(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def brute_force_components(fingerprints, max_distance=3):
    pairs = ((a, b) for a in range(len(fingerprints)) for b in range(a))
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_component_ids(len(fingerprints), edges)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_components_match_brute_force_for_chained_and_skewed_fingerprints(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(22) for _ in range(200)
    ]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints), key=signed)
    df = spark.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    edges_df = simhash.links(df, max_distance, tile_size=16)
    roots = dict(collect_tuples(graphs.connected_components(edges_df), "node", "root"))
    expected = [
        signed(fingerprints[n])
        for n in brute_force_components(fingerprints, max_distance)
    ]
    assert [roots.get(fp, fp) for fp in map(signed, fingerprints)] == expected


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_across_multiple_tasks(spark):
    edges_df = (
        spark.range(120)
        .filter("id % 40 != 0")
        .selectExpr("id AS node", "id - 1 AS other")
    )
    roots_df = graphs.connected_components(edges_df.repartition(6), links_per_task=20)
    assert collect_tuples(roots_df, "node", "root") == [
        (n, n // 40 * 40) for n in range(120)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicates_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (7, random_text(1, 30_000).replace("w", "W") + " more"),
        (8, "two words"),
    ]
    group_by_text = {None: -1, "": -1, rows[2][1]: -1, rows[5][1]: 7}
    expected = [
        {
            "id": n,
            "print": signed(fingerprint_of(text)),
            "group": group_by_text.get(text, n),
        }
        for n, text in rows
    ]
    assert to_multiset(
        collect_dicts(simhash.near_duplicates(documents(spark, rows)))
    ) == to_multiset(expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_dedup_keeps_one_row_per_group(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    a, b, c, d = (random_text(n, 3000) for n in range(4))
    rows = [
        (5, a),
        (3, f"{a} more"),
        (None, a),
        (4, b),
        (4, b),
        (4, c),
        (None, d),
        (None, d),
    ]
    docs = documents(spark, rows)
    assert_preserves_documents(
        simhash.drop_near_duplicates(docs), docs, [rows[1], (4, b), (4, c), (None, d)]
    )


def test_dedup_avoids_text_shuffle_with_few_duplicates(spark):
    rows = [(1, random_text(1, 50)), (2, random_text(1, 50)), (3, random_text(2, 50))]
    docs = materialize(documents(spark, rows), "documents")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert_preserves_documents(deduped_df, docs, [rows[0], rows[2]])
    assert collect_plan_metrics(deduped_df, "Exchange", "shuffleRecordsWritten") == []


def test_empty_input(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = zip(*sorted(sample_rows(sample_dir)))
    fingerprints = list(map(fingerprint_of, texts))
    expected = [
        (n, f"{fp:016x}", ids[root])
        for n, fp, root in zip(ids, fingerprints, brute_force_components(fingerprints))
    ]
    result = queries.simhash_groups(spark, sample_dir)
    assert collect_tuples(result, "doc_id", "fingerprint", "component_id") == expected
