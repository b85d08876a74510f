"""Helpers for comparing results."""

import math
from collections import Counter
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.sources.datasets import TABLES, table_path

# Rounded before comparison because floating-point results depend on the order of operations.
_ROUNDED_COLUMNS = {
    "mean_temp_c",
    "total_precipitation_mm",
    "normal_c",
    "anomaly_c",
    "z_score",
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def get_reference_sql(query) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if undefined."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(result, sql, data_dir):
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB."""
    actual = result.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert _schema_signature(actual) == _schema_signature(expected)
    _assert_multisets_equal(
        to_multiset(actual.to_pylist()), to_multiset(expected.to_pylist())
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames contain the same rows, including duplicates, in any order."""
    assert actual.columns == expected.columns
    _assert_multisets_equal(
        to_multiset(collect_dicts(actual)), to_multiset(collect_dicts(expected))
    )


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def collect_plan_metrics(
    df, node_name: str, metric: str = "numOutputRows"
) -> list[int]:
    """Execute ``df`` and return ``metric`` for each ``node_name`` node in its final physical plan."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return values


def to_multiset(rows) -> Counter:
    """Convert row dictionaries to a multiset of value tuples, treating NaNs as equal."""
    return Counter(
        tuple(_normalize_value(*item) for item in row.items()) for row in rows
    )


def _normalize_value(name, value):
    if not isinstance(value, float):
        return value
    if math.isnan(value):
        return "NaN"
    return round(value, 9) if name in _ROUNDED_COLUMNS else value


def _schema_signature(table):
    return [
        (f.name, str(f.type).removeprefix("large_").partition("[")[0])
        for f in table.schema
    ]


def _assert_multisets_equal(actual, expected):
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])
