"""Helpers for building small test corpora and edge case inputs."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_dicts

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id row_tag found new guess result document clean rest anchor start end kind value "
    "count fingerprint leader root node vector digest weight pieces piece length ids features h"
).split()


def documents(spark, rows: Iterable[tuple], partitions: int = 3):
    """Create a repartitioned DataFrame from (id, text) rows, with the conflicting columns added."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return with_conflicting_columns(df.repartition(partitions))


def with_conflicting_columns(df):
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_preserves_documents(result, docs, expected_rows: Iterable[tuple]):
    """Assert that ``result`` has exactly the expected ids and texts, with other ``docs`` columns intact."""
    assert result.dtypes == docs.dtypes
    passthrough_values = {name: f"own {name}" for name in CONFLICTING_COLUMNS}
    assert to_multiset(collect_dicts(result)) == to_multiset(
        {"doc_id": doc_id, "text": text} | passthrough_values
        for doc_id, text in expected_rows
    )


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words that contain no digits."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeinorstuü")
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words)).translate(
        digits_to_letters
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (-1, None),
        (0, ""),
        (1001, " \t\r\n\x0b\x0c "),
        (1002, "One"),
        (1003, "no\u00a0break\u2003ÉCOLE 日本語 😀 \ufeff nul\x00byte"),
        (1004, random_text(1, 30_000)),
        (1005, "x" * 100_000),
        (None, random_text(2, 60)),
        (None, None),
        (1006, random_text(3, 60)),
        (1006, random_text(3, 60)),
        (1006, random_text(4, 60)),
        (2**62, random_text(5, 60)),
    ]


def sample_rows(
    data_dir, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    data = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*data.values()))


def connected_component_ids(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
