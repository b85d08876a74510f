"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Session setting: the maximum size, in bytes, of a table that the library will broadcast.
MAX_BROADCAST_BYTES = "spark.skyledger.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 16 << 20

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Plans repeat across runs and batches. Reusing generated classes preserves JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site makes every column expression several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    configure_worker_import_path(spark)
    return spark


def configure_worker_import_path(spark: SparkSession) -> None:
    """Add the repository root to ``PYTHONPATH`` for local workers. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    repo_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and repo_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return overriding(spark, {name: settings[name] for name in unset_names})


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``)."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/skyledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage, which survives executor loss."""
    path = new_workspace(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit within the broadcast size limit.

    Size is measured as JSON because on-disk size is a poor estimate of in-memory size.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (
        rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="skyledger-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
