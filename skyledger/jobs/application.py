"""End-to-end pipeline: ingest, load and report."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.ingest import Ingest
from skyledger.operators import backfill, series
from skyledger.sources.history import HistorySource
from skyledger.streaming.load import Load


def run(
    ingest_job: Ingest, source: HistorySource, run_date: datetime.date, load_job: Load
) -> DataFrame:
    """Ingest, stream the topic into the sinks, and report on every city in the catalog.

    The report is built from the written tables. For each city it contains the archive row count,
    plus the row count, date range and six extremes from the serving table.
    """
    ingest_job.run(source, run_date)
    serving_df = load_job.job(ingest_job.topic.stream()).drain()
    archive_counts_df = (
        load_job.read_archive().groupBy("city").agg(F.count("*").alias("n_archived"))
    )
    return (
        backfill.distinct_cities(ingest_job.cities)
        .join(archive_counts_df, "city", "left")
        .join(series.summarize(serving_df), "city", "left")
        .fillna(0, ["n_archived", "n_rows"])
    )
