import pytest

from skyledger.session import MAX_BROADCAST_BYTES, overriding
from tests.llm.corpus import TABLES, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the sample data directory with 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def null_dir(spark, tmp_path_factory) -> str:
    """Create a data directory where each table has two all-null rows, plus conflicting columns."""
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in TABLES.items():
        df = spark.createDataFrame([{}, {}], schema).coalesce(1)
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Simulate a large corpus by disabling broadcasts and making groups span Arrow batches."""
    settings = {
        MAX_BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overriding(spark, settings):
        yield
