"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import embedding_dedup, queries
from skyledger.llm.embedding_dedup import find_near_duplicates
from skyledger.session import overriding
from tests.llm.corpus import (
    connected_component_ids,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_plan_metrics, collect_tuples

COLUMNS = ("vec_id", "n_links", "component_id", "kept")
JOIN = embedding_dedup._BlockRangeJoin(0.95, 8, embedding_dedup.TILE_SIZE, 3000)


def run_near_duplicates(spark, rows, element_type="double", **options):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return collect_tuples(
        find_near_duplicates(with_conflicting_columns(df), **options), *COLUMNS
    )


def screen_codes(codes, step=1):
    code_bytes = [code.tobytes() for code in codes.astype(np.int8)]
    return JOIN._screen(
        pa.table({"node": range(len(codes)), "code": code_bytes})[::step]
    )


def brute_force_near_duplicates(vectors, min_cosine=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = connected_component_ids(len(unit_vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()), root, root == n) for n, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    ("n_dims", "tile_size"), [(64, 20_000), (64, 150), (13, 40), (3, 100)]
)
def test_clusters_near_threshold_with_skew_and_exact_duplicates(
    spark, n_dims, tile_size
):
    rng = np.random.default_rng(n_dims)
    centres = rng.normal(size=(60, n_dims))[np.r_[rng.integers(0, 60, 300), [0] * 150]]
    vectors = (centres + rng.normal(0, 0.23, centres.shape)) * rng.uniform(
        0.1, 9, (450, 1)
    )
    vectors = np.vstack([vectors, vectors[[3] * 40]]).astype(np.float32).astype(float)
    expected = brute_force_near_duplicates(vectors)
    assert sum(row[1] for row in expected) > 5000
    rows = list(enumerate(vectors.tolist()))
    assert run_near_duplicates(spark, rows, "float", tile_size=tile_size) == expected


@pytest.mark.parametrize(("n_dims", "min_cosine"), [(64, 0.95), (384, 0.99)])
def test_threshold_is_exact_even_when_codes_are_clipped(spark, n_dims, min_cosine):
    rng = np.random.default_rng(n_dims)
    # The first 40 vectors are axis-aligned after rotation, so they quantize far outside the int8 range.
    bases = np.vstack(
        [
            embedding_dedup._rotation_matrix(n_dims).T[:40],
            rng.normal(size=(160, n_dims)),
        ]
    )
    bases /= np.linalg.norm(bases, axis=1, keepdims=True)
    orthogonal = rng.normal(size=bases.shape)
    orthogonal -= bases * (orthogonal * bases).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = min_cosine + np.tile([[1e-9], [-1e-9]], (100, 1))
    vectors = np.vstack([bases, bases * cosines + orthogonal * np.sqrt(1 - cosines**2)])
    actual = run_near_duplicates(
        spark, list(enumerate(vectors.tolist())), min_cosine=min_cosine, tile_size=200
    )
    assert [row[1] for row in actual] == [1, 0] * 200
    assert actual == brute_force_near_duplicates(vectors, min_cosine)


def test_finds_close_pairs_across_cells_within_a_group(spark):
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(1500, 20)), 3, axis=0)
    vectors = centres + rng.normal(0, 0.23, centres.shape)
    expected = brute_force_near_duplicates(vectors)
    assert sum(row[1] for row in expected) > 3000
    assert run_near_duplicates(spark, list(enumerate(vectors.tolist()))) == expected


@pytest.mark.parametrize(("n_dims", "n_cuts"), [(8, 0), (8, 1), (8, 5), (3, 5), (1, 2)])
def test_range_join_returns_each_close_pair_once(n_dims, n_cuts):
    points = np.random.default_rng(n_dims).integers(-5, 6, (1200, n_dims), np.int8)
    is_close = np.square(points[:, None] - points).sum(axis=2) <= 9 * n_dims
    strips = embedding_dedup._candidate_strips(points, 9 * n_dims, n_cuts)
    pair_batches = embedding_dedup._range_join(
        points, 9 * n_dims, strips, np.arange(len(points))
    )
    pairs = np.vstack([np.sort(np.column_stack(batch)) for batch in pair_batches])
    assert sorted(pairs.tolist()) == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize("n_dims", [5, 13, 20, 64])
def test_finds_close_codes_for_any_split_of_distance_across_blocks(n_dims):
    rng = np.random.default_rng(n_dims)
    distance_shares = rng.dirichlet([0.3] * n_dims, 1500)
    offsets = np.floor(np.sqrt(distance_shares * JOIN._blocks(n_dims)[1].sum()))
    codes = rng.integers(-127, 128, offsets.shape)
    assert (
        len(screen_codes(np.vstack([codes, codes - np.sign(codes) * offsets]))) == 3000
    )


def test_retried_task_is_deterministic_regardless_of_row_order():
    codes = np.repeat(np.random.default_rng(0).integers(-127, 128, (50, 64)), 3, axis=0)
    first, retried = (screen_codes(codes, step).sort_by("node") for step in (1, -1))
    assert len(first) == 150 and first.equals(retried)


def test_range_joins_return_few_false_positives(monkeypatch):
    range_join = embedding_dedup._range_join
    pair_counts = []

    def spy_range_join(*args):
        for a, b in range_join(*args):
            pair_counts.append(len(a))
            yield a, b

    monkeypatch.setattr(embedding_dedup, "_range_join", spy_range_join)
    codes = np.random.default_rng(0).normal(0, 32, (3000, 64)).round().clip(-127, 127)
    assert len(screen_codes(np.vstack([codes, codes[:1]]))) == 2
    assert 0 < sum(pair_counts) < 30


@pytest.mark.parametrize("meeting_size", [400, 300, 200, 130, 100, 60, 40])
def test_each_pair_is_assigned_to_exactly_one_group_of_bounded_size(
    spark, meeting_size
):
    replicated = embedding_dedup._replicate_to_groups(
        spark.range(400).toDF("node"), 400, meeting_size
    )
    groups = {}
    for group_id, *member in collect_tuples(
        replicated, "meeting", "node", "lot", "is_home"
    ):
        groups.setdefault(group_id, []).append(member)
    pair_counts = Counter(
        (node, other_node)
        for members in groups.values()
        for (node, bucket, is_home), (other_node, other_bucket, _) in combinations(
            members, 2
        )
        if is_home or bucket != other_bucket
    )
    assert pair_counts == Counter(combinations(range(400), 2))
    assert max(map(len, groups.values())) < 1.5 * meeting_size


def test_each_group_gets_its_own_partition_with_one_shuffle(spark, capsys):
    replicated = embedding_dedup._replicate_to_groups(
        spark.range(400).selectExpr("id node", "id % 2 n_dims"), 400, 100
    )
    grouped = replicated.groupBy("n_dims", "meeting").applyInArrow(
        lambda rows: rows, replicated.schema
    )
    tasks = grouped.select("meeting", F.spark_partition_id().alias("task")).distinct()
    assert collect_tuples(tasks, "meeting", "task") == [(n, n) for n in range(31)]
    grouped.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(("n_vectors", "copies"), [(200, 1), (1000, 6), (5000, 30)])
def test_codes_are_shuffled_once_per_group_not_per_block_and_cell(
    spark, n_vectors, copies
):
    vectors = np.random.default_rng(0).normal(size=(n_vectors, 64)).tolist()
    rows = [(node, 1, vector) for node, vector in enumerate(vectors)]
    nodes = spark.createDataFrame(rows, "node long, weight long, vector array<double>")
    result = embedding_dedup._BlockRangeJoin(0.95, 8, 100, n_vectors).run(nodes)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max(collect_plan_metrics(result, "Exchange", "shuffleRecordsWritten"))
            == n_vectors * copies
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tile_size", [embedding_dedup.TILE_SIZE, 1])
def test_edge_case_rows(spark, tile_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (21, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (22, [19.0, -6.0, -1.0, -1.0, -1.001]),
        (30, [1e300, 0.0]),
        (30, [1e300, 0.0]),
        (31, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
        (None, [-1.0]),
    ]
    assert run_near_duplicates(spark, rows, tile_size=tile_size) == [
        (None, 0, None, False),
        (None, 3, 30, False),
        *((n, 0, n, True) for n in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
    ]


def test_empty_input(spark):
    assert run_near_duplicates(spark, []) == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = [
        v
        for _, v in sorted(
            sample_rows(sample_dir, "embeddings", ("vec_id", "embedding"))
        )
    ]
    result = queries.embedding_groups(spark, sample_dir)
    assert collect_tuples(result, *COLUMNS) == brute_force_near_duplicates(
        np.array(vectors)
    )
