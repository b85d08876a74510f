"""Exercise the streaming load's restart recovery by replaying recorded messages."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import KEY
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.load import Load


def run(
    recorded_messages: DataFrame,
    stop_at: datetime.datetime,
    topic: FolderTopic,
    load: Load,
) -> DataFrame:
    """Load messages sent before ``stop_at``, restart for the rest, then restart with no new data.

    Returns the final serving table with each key's archive row count at the stop
    (``n_archived_first``) and at the end (``n_archived``). Lost or duplicated rows show up as
    differences from a single uninterrupted run.
    """
    is_before_stop = F.col("msg_time") < stop_at
    topic.append(recorded_messages.filter(is_before_stop))
    load.job(topic.stream()).drain()
    # A DataFrame lists its files on creation, so this is a snapshot of the current archive.
    archive_at_stop = load.read_archive().select(*KEY, F.lit(True).alias("at_stop"))

    topic.append(recorded_messages.filter(~is_before_stop))
    load.job(topic.stream()).drain()
    serving = load.job(topic.stream()).drain()
    archive_at_end = load.read_archive().select(*KEY, F.lit(False).alias("at_stop"))

    counts = (
        archive_at_stop.unionByName(archive_at_end)
        .groupBy(*KEY)
        .agg(
            F.count_if("at_stop").alias("n_archived_first"),
            F.count_if(~F.col("at_stop")).alias("n_archived"),
        )
    )
    serving_with_counts = serving.join(counts.hint("merge"), list(KEY), "left")
    return serving_with_counts.fillna(0, ["n_archived_first", "n_archived"])
