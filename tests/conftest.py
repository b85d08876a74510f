import os
from pathlib import Path

import pytest

from skyledger.operators.skew import MIN_HOT_ROWS
from skyledger.session import build_session, overriding
from skyledger.sources.datasets import TABLES, table_path
from tests.builders import add_parquet_file
from tests.odd_tables import build_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    local_settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("skyledger-tests", local_settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "needs sample data; set TEST_DATA_DIR to the folder that holds sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory containing the tables from ``build_edge_case_tables``."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in build_edge_case_tables().items():
        add_parquet_file(table_path(data_dir, name), TABLES[name], rows)
    return data_dir


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold so that small inputs exercise skew handling."""
    with overriding(spark, {MIN_HOT_ROWS: "2"}):
        yield
