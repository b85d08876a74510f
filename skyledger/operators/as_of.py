"""Point-in-time (as-of) joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import HotKeys


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column] = F.max,
) -> DataFrame:
    """Add to each probe the aggregated ``value`` of its key's facts as of its time, or null.

    Both inputs must have the join ``keys`` and a numeric ``at`` column. They are unioned and
    ``agg_func`` is applied over a time-ordered window, which avoids a many-to-many join. Hot keys
    are split into chunks, each initialized with the aggregate of the preceding chunks.
    """
    tagged_probes = probes.withColumn("is_probe", F.lit(True))
    combined = tagged_probes.unionByName(
        facts.select(*keys, "at", "value"), allowMissingColumns=True
    )

    def apply_running_agg(df: DataFrame, *partition_columns: str) -> DataFrame:
        facts_first = Window.partitionBy(*partition_columns).orderBy("at", "is_probe")
        running_value = agg_func("value").over(
            facts_first.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumn("value", running_value)
            .filter("is_probe")
            .select(*probes.columns, "value")
        )

    hot_keys = HotKeys.find(combined, keys)
    if not hot_keys:
        return apply_running_agg(combined, *keys)
    non_skewed, chunked = hot_keys.split(combined, "at")
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_aggs = chunked.groupBy(*keys, "chunk").agg(agg_func("value").alias("value"))
    prior_aggs = chunk_aggs.withColumn(
        "value", agg_func("value").over(preceding_chunks)
    )
    with_prior_aggs = chunked.unionByName(prior_aggs, allowMissingColumns=True)
    return apply_running_agg(non_skewed, *keys).union(
        apply_running_agg(with_prior_aggs, *keys, "chunk")
    )
