"""Near-duplicate embedding detection using a subspace pigeonhole join with no false negatives.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``,
the distance budget. Vectors are rotated, which spreads any difference over all coordinates, and
split into blocks. For any close pair, at least one block is within its proportional share of the
budget, so a range join on each block finds every pair. Candidates are then verified with the cosine
similarity of the original vectors. If the blocks are ordered cyclically, one such block is also
within two shares when combined with the next: the block after the peak of the cumulative excess
over the shares. Unrelated vectors rarely meet this condition, so each join tests both blocks.

Rotated vectors are quantized to *codes* of one byte per coordinate, and the budget is widened to
cover the rounding error. Each block's space is partitioned into cells by the signs of its first
coordinates, and a cell is joined only with the codes within the block's radius of it.

A code is within that radius of many cells in every block, so blocks and cells are built after the
shuffle. The shuffle replicates codes to *comparison groups* of bounded size (the ``meeting``
column), and exactly one group owns each pair. A full vector is sent only to the groups where its
code has a match within the total budget, so vectors without near-duplicates are never replicated.

Exact duplicates are collapsed into one weighted vector, and large clusters are spread evenly across
the groups. Tasks return link counts and spanning star edges instead of all pairs in a cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays, graphs
from skyledger.llm.joins import lookup
from skyledger.session import materialize

TILE_SIZE = 20_000

# Quantization steps per standard deviation of a rotated coordinate, so a byte covers four standard
# deviations on either side. Rare outliers are clipped, which can only reduce distances.
_STEPS = 32
# Maximum code norm, so that dot products are integers that float32 represents exactly.
_MAX_SCALE = 2048
_CELL_SIZE = 2048
# Compare _STRIP points against _WIDTH points at a time, so the work fits in a per-core cache.
_STRIP, _WIDTH = 128, 512
_PAIRS_AT_ONCE = 16_384
# Verify each comparison group in this many parts, since a double is eight times the size of a byte.
_PARTS = 8

_MEETING = ["n_dims", "meeting"]
_PLACED = "n_dims int, node long, code binary"
_CLOSE = f"{_PLACED}, lot int, meeting int, is_home boolean, part long"
_FOUND = "node long, other long, n_links long"

# Row indices for the left and right sides of a comparison.
_CandidateBlocks = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    block_dims: int = 8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    A component's id is its smallest ``vec_id``, and that row is kept. ``block_dims`` and
    ``tile_size`` only affect performance: a task holds up to about two tiles of codes at a time.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked. Neither are vectors of different lengths. Exact duplicates, including repeated rows, are
    linked to each other. A row with a null id is linked as usual but is never kept. Other columns
    are ignored. Empty input returns no rows.
    """
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    digest = f"if({is_finite} AND exists(vector, x -> x != 0), unhex(md5(to_json(vector))), null)"
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select("vec_id", vector.alias("vector")).withColumn(
        "digest", F.expr(digest)
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct = by_digest.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("id"),
    )
    nodes = materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    range_join = _BlockRangeJoin(min_cosine, block_dims, tile_size, nodes.count())
    edges = materialize(range_join.run(nodes), "vector-links")
    roots = graphs.connected_components(edges.filter("node != other"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "id",
            "nvl(n_links, 0) + weight - 1 AS n_links",
            "nvl(root, node) AS root",
        )
    )
    linked = materialize(linked.filter("n_links > 0"), "vector-groups")
    labelled = lookup(
        linked, linked.groupBy("root").agg(F.min("id").alias("least")), ["root"]
    )
    return lookup(
        rows, labelled.select("digest", "n_links", "least"), ["digest"]
    ).selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(least, vec_id) AS component_id",
        "nvl(vec_id = nvl(least, vec_id), false) AS kept",
    )


@dataclass(frozen=True)
class _BlockRangeJoin:
    """Similarity self-join over ``n_vectors`` distinct vectors, using one range join per block."""

    min_cosine: float
    block_dims: int
    tile_size: int
    n_vectors: int

    def run(self, nodes: DataFrame) -> DataFrame:
        """Return ``(node, other)`` edges, each with a partial ``n_links`` count for ``node``."""
        quantized = nodes.select("node", "vector").mapInArrow(self._place, _PLACED)
        replicated = _replicate_to_groups(quantized, self.n_vectors, 2 * self.tile_size)
        candidates = replicated.groupBy(*_MEETING).applyInArrow(
            lambda t: self._screen(t), _CLOSE
        )
        joined = candidates.join(
            nodes.select("node", "weight", "vector").hint("merge"), "node"
        )
        return joined.groupBy(*_MEETING, "part").applyInArrow(
            lambda t: self._link(t), _FOUND
        )

    def _blocks(self, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's start index and its share of the distance budget, rounded up."""
        starts = np.arange(0, n_dims, self.block_dims)
        # Rounding changes a difference by at most 1 in each coordinate.
        radius = (
            _quantization_scale(n_dims) * math.sqrt(max(2 - 2 * self.min_cosine, 0))
            + math.sqrt(n_dims)
            + 1
        )
        return starts, np.ceil(radius**2 * np.diff(starts, append=n_dims) / n_dims)

    def _n_cuts(self, n_codes: int) -> int:
        """Return how many coordinates to split on so that balanced cells fit in ``_CELL_SIZE``."""
        return math.ceil(math.log2(max(n_codes / _CELL_SIZE, 1)))

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for n_dims in np.unique(lengths).tolist():
                yield self._place_alike(batch.filter(lengths == n_dims), n_dims)

    def _place_alike(self, batch: pa.RecordBatch, n_dims: int) -> pa.RecordBatch:
        vectors, norms = _rescale_vectors(batch["vector"])
        rotated = vectors / norms[:, None] @ _rotation_matrix(n_dims)
        codes = (
            np.rint(rotated * _quantization_scale(n_dims))
            .clip(-127, 127)
            .astype(np.int8)
        )
        offsets = np.arange(len(batch) + 1) * n_dims
        columns = {
            "node": batch["node"],
            "code": arrays.to_binary(codes.ravel(), offsets),
        }
        return pa.record_batch(
            {"n_dims": np.full(len(batch), n_dims, np.int32)} | columns
        )

    def _screen(self, table: pa.Table) -> pa.Table:
        """Keep rows with a candidate match, assigning both rows of a pair to the same ``part``."""
        # Sort so that a retried task assigns the same parts regardless of shuffle order.
        table = table.sort_by("node")
        roots = np.arange(len(table))
        for a, b in self._candidates(table, groups=roots):
            roots[:] = graphs.union_sets(roots, a, b)
        has_candidate = np.bincount(roots)[roots] > 1
        return table.append_column("part", pa.array(roots % _PARTS)).filter(
            has_candidate
        )

    def _link(self, table: pa.Table) -> pa.Table:
        """Count and connect the pairs owned by this comparison group that meet ``min_cosine``."""
        vectors, norms = _rescale_vectors(table["vector"].combine_chunks())
        nodes = table["node"].to_numpy()
        weights = table["weight"].to_numpy()
        buckets = table["lot"].to_numpy()
        is_home = table["is_home"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        codes = _code_matrix(table)
        budget = self._blocks(vectors.shape[1])[1].sum()
        strips = _candidate_strips(codes, budget, self._n_cuts(len(table)))
        for a, b in _range_join(codes, budget, strips, groups=np.arange(len(table))):
            is_owned = is_home[a] | (buckets[a] != buckets[b])
            a, b = a[is_owned], b[is_owned]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            a = a[cosines >= self.min_cosine]
            b = b[cosines >= self.min_cosine]
            np.add.at(n_links, a, weights[b])
            np.add.at(n_links, b, weights[a])
            roots = graphs.union_sets(roots, a, b)
        edges = pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links})
        return edges.filter(n_links > 0)

    def _candidates(self, table: pa.Table, groups: np.ndarray) -> _CandidateBlocks:
        """Yield pairs of codes within the distance budget, once per block that finds them.

        Pairs with the same label in ``groups`` are skipped. The caller may merge labels in place
        while iterating.
        """
        codes = _code_matrix(table)
        starts, budgets = self._blocks(codes.shape[1])
        blocks = list(zip(np.split(codes, starts[1:], axis=1), budgets))
        for (block, budget), (next_block, next_budget) in pairwise(
            [*blocks, blocks[0]]
        ):
            strips = _candidate_strips(block, budget, self._n_cuts(len(table)))
            for a, b in _range_join(
                np.hstack([block, next_block]), budget + next_budget, strips, groups
            ):
                diffs = np.subtract(codes[a], codes[b], dtype=np.float32)
                is_near = np.einsum("ij,ij->i", diffs, diffs) <= budgets.sum()
                yield a[is_near], b[is_near]


def _replicate_to_groups(df: DataFrame, n_rows: int, group_size: int) -> DataFrame:
    """Hash each row to a bucket (``lot``) and replicate it to that bucket's groups (``meeting``).

    Buckets and groups are the points and lines of a projective plane of order ``p``: there are
    ``p * p + p + 1`` of each, a bucket belongs to ``p + 1`` groups, and any two buckets share
    exactly one group. This needs half the replication of pairing tiles. Pairs within a bucket are
    owned by the group where ``is_home`` is true.
    """
    p = 0
    while n_rows * (p + 1) > group_size * (p * p + p + 1) or not all(
        p % n for n in range(2, p)
    ):
        p += 1
    # The first p * p buckets form a grid, and lines of equal slope intersect in an extra bucket (a
    # point at infinity). For the last replica, each grid column is a group, and the extra buckets
    # together form one more.
    bucket, replica = F.col("lot"), F.col("turn")
    column = F.expr(f"int(lot div {p})")
    grid_group = F.when(
        replica < p, replica * p + (bucket + replica * column) % p
    ).otherwise(p * p + column)
    infinity_group = F.when(replica < p, (bucket - p * p) * p + replica).otherwise(
        p * p + p
    )
    n_buckets = n_groups = p * p + p + 1
    replicas = df.withColumn("lot", F.pmod(F.hash("node"), F.lit(n_buckets)))
    replicas = replicas.withColumn("turn", F.expr(f"explode(sequence(0, {p}))"))
    group_id = F.when(bucket < p * p, grid_group).otherwise(infinity_group)
    assigned = replicas.withColumns(
        {"meeting": group_id, "is_home": replica == 0}
    ).drop("turn")
    # Groups are few and large, so give each its own task. Hash partitioning would cause skew by
    # putting several in the same partition.
    return assigned.repartitionById(n_groups, "meeting")


def _range_join(
    points: np.ndarray, budget: float, strips: _CandidateBlocks, groups: np.ndarray
) -> _CandidateBlocks:
    """Yield batches of cross-group pairs from ``strips`` within squared distance ``budget``."""
    half_sq_norms = np.square(points, dtype=np.float32).sum(axis=1) / 2
    # |a - b|^2 <= budget is the same as (a, budget / 2 - |a|^2 / 2, 1) . (b, 1, -|b|^2 / 2) >= 0.
    ones = np.ones_like(half_sq_norms)
    slack = np.float32(budget / 2) - half_sq_norms
    targets = np.column_stack([points, ones, -half_sq_norms])
    for strip, candidates in strips:
        probes = np.column_stack([points[strip], slack[strip], ones[strip]])
        for start in range(0, len(candidates), _WIDTH):
            right = candidates[start : start + _WIDTH]
            margins = probes @ targets.take(right, axis=0).T
            # Most points match only themselves, and checking the maximum is faster than a search.
            if start == 0:
                np.fill_diagonal(margins, -1)
            if margins.max() < 0:
                continue
            hits = np.flatnonzero(margins.max(axis=1) >= 0)
            i, j = np.nonzero(
                (margins[hits] >= 0) & (groups[strip[hits], None] != groups[right])
            )
            is_upper_triangle = hits[i] < start + j
            if is_upper_triangle.any():
                a = strip[hits[i[is_upper_triangle]]]
                b = right[j[is_upper_triangle]]
                for batch in arrays.slices(np.ones_like(a), _PAIRS_AT_ONCE):
                    yield a[batch], b[batch]


def _candidate_strips(
    points: np.ndarray, budget: float, n_splits: int
) -> _CandidateBlocks:
    """Yield each strip of points and its candidates: itself, then later points possibly in range.

    Each cell is swept along the last coordinate, which is never split. A point is a candidate only
    if its squared distance to the strip on that axis fits in ``budget`` minus its squared distance
    to the cell.
    """
    order = np.argsort(points[:, -1], kind="stable")
    for members, neighbours, sq_distances in _cells_within(
        points[:, :-1][order, :n_splits], budget
    ):
        candidates = order[np.append(members, neighbours)]
        positions = points[candidates, -1].astype(np.float32)
        radii = np.sqrt(budget - np.append(np.zeros(len(members)), sq_distances))
        lows, highs = positions - radii, positions + radii
        for start in range(0, len(members), _STRIP):
            end = min(start + _STRIP, len(members))
            overlaps = (highs[start:] >= positions[start]) & (
                lows[start:] <= positions[end - 1]
            )
            yield candidates[start:end], candidates[start:].compress(overlaps)


def _cell_ids(points: np.ndarray) -> np.ndarray:
    """Return each point's cell id, a bitmask of its non-negative coordinates."""
    return (points >= 0) @ (1 << np.arange(points.shape[1]))


def _cells_within(
    points: np.ndarray, budget: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each cell's members, its neighbours and their squared distances to the cell.

    Neighbours are points in higher-numbered cells within squared distance ``budget`` of the cell.
    """
    cells = _cell_ids(points)
    axes = np.ascontiguousarray(points.T)
    signs = axes >= 0
    squares = np.square(axes, dtype=np.float32)
    for cell in np.unique(cells):
        members = np.flatnonzero(cells == cell)
        sq_distances = (squares * (signs != signs[:, members[:1]])).sum(axis=0)
        neighbours = np.flatnonzero((cells > cell) & (sq_distances <= budget))
        yield members, neighbours, sq_distances[neighbours]


def _code_matrix(table: pa.Table) -> np.ndarray:
    return (
        arrays.to_bytes(table["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(table), -1)
    )


def _rescale_vectors(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms, scaling each by a power of two to keep squares finite."""
    vectors = list_array.flatten().to_numpy().reshape(len(list_array), -1)
    exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
    scaled = np.ldexp(vectors.astype(float), -exponents[:, None])
    return scaled, np.linalg.norm(scaled, axis=1)


def _quantization_scale(n_dims: int) -> float:
    """Return the quantization scale, which is the norm of a unit vector's code."""
    return min(_STEPS * math.sqrt(n_dims), _MAX_SCALE)


@lru_cache(maxsize=4)
def _rotation_matrix(n_dims: int) -> np.ndarray:
    """Return a random orthogonal matrix, seeded so that it is identical in every process."""
    q, r = np.linalg.qr(np.random.default_rng(n_dims).normal(size=(n_dims, n_dims)))
    return q * np.sign(np.diag(r))
