"""Recovery jobs for records the load missed or rejected. Run these while the load is stopped.

Both require a serving table that retains each row's message, as the Parquet one does. Both are
idempotent: they can be interrupted and rerun, and a second run writes nothing to a sink.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import drift, messages, salvage
from skyledger.schemas import LOADED_OBSERVATION, MESSAGE_ID, REJECTED_MESSAGE
from skyledger.session import materialize
from skyledger.sources.archive import Archive
from skyledger.sources.serving import ServingTable
from skyledger.sources.tables import save


def reconcile(archive: Archive, serving: ServingTable, output: str) -> DataFrame:
    """Save a drift report for the two sinks at ``output``, repair both, and return the report.

    The topic is not needed: each sink receives the current rows that exist only in the other.
    """
    comparison = materialize(drift.compare(archive.read(), serving.read()), "drift")
    drift_report = save(drift.report(comparison), output)
    _write_if_not_empty(
        serving.upsert, drift.get_rows_to_sync(comparison, drift.SERVING)
    )
    unarchived = messages.to_archive_rows(
        drift.get_rows_to_sync(comparison, drift.ARCHIVE)
    )
    _write_if_not_empty(archive.additions().append, unarchived)
    return drift_report


def replay_quarantine(
    rejected: DataFrame, serving: ServingTable, output: str
) -> DataFrame:
    """Repair rejected messages and upsert them as if they had been valid when sent.

    Writes the ``outcomes`` and ``quarantine`` tables under ``output`` and returns ``outcomes``.
    ``quarantine`` holds the unrepairable messages in their original form.
    """
    repaired = materialize(
        salvage.repair(rejected.dropDuplicates(list(MESSAGE_ID))), "salvage"
    )
    outcomes = save(
        salvage.with_replay_status(repaired, serving.read()), f"{output}/outcomes"
    )
    to_upsert = outcomes.filter(
        (F.col("status") == salvage.APPLIED) & ~F.col("is_served")
    )
    _write_if_not_empty(serving.upsert, to_upsert.select(*LOADED_OBSERVATION.names))
    unrepairable = outcomes.filter(F.col("status") == salvage.UNREPAIRABLE)
    save(unrepairable.select(*REJECTED_MESSAGE.names), f"{output}/quarantine")
    return outcomes


def _write_if_not_empty(write: Callable[[DataFrame], object], df: DataFrame) -> None:
    if not df.isEmpty():
        write(df)
