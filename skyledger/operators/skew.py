"""Detect hot keys and split them to mitigate data skew in joins and windows.

Adaptive query execution (AQE) never splits a window partition, and only splits a skewed join when
both sides read directly from a shuffle. A lookup side just aggregated on the join key does not.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions

# Session config: minimum row count for a hot bucket. Smaller buckets are not worth splitting.
MIN_HOT_ROWS = "spark.skyledger.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 30_000

# Keys are counted in this many hash buckets per task. A bucket is hot once it reaches 8 times the
# mean size (a quarter of an average task's rows), and is then split into slices of twice the mean.
_BUCKETS_PER_TASK = 32
_MAX_BUCKETS = 65_536
_SKEW_THRESHOLD_FACTOR = 8
_SLICE_SIZE_FACTOR = 2

_SAMPLES_PER_CHUNK = 100


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a table's keys, with the number of slices for each.

    Falsy if there are no hot buckets. ``n_rows`` is the total row count of the hot buckets.
    """

    keys: Sequence[str]
    n_buckets: int
    slices: Mapping[int, int]
    n_rows: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find hot buckets in one pass over the key columns, collecting at most 65,536 counts."""
        spark = df.sparkSession
        n_buckets = min(shuffle_partitions(spark) * _BUCKETS_PER_TASK, _MAX_BUCKETS)
        counts = dict(df.groupBy(_hash_bucket(keys, n_buckets)).count().collect())
        mean_size = sum(counts.values()) / n_buckets
        min_rows = int(spark.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS)))
        hot_counts = {
            bucket: n
            for bucket, n in counts.items()
            if n >= max(min_rows, mean_size * _SKEW_THRESHOLD_FACTOR)
        }
        slices = {
            bucket: math.ceil(n / (mean_size * _SLICE_SIZE_FACTOR))
            for bucket, n in hot_counts.items()
        }
        return cls(tuple(keys), n_buckets, slices, sum(hot_counts.values()))

    def __bool__(self) -> bool:
        return bool(self.slices)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str,
        spread_by: str,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join (``inner`` or ``left``) on the keys and ``also``, salting hot rows by ``spread_by``.

        Only lookup rows in hot buckets are replicated, once per slice, which grows the lookup by
        about half in the worst case. Neither side is broadcast: both scale with the data and are
        much larger in memory than on disk.
        """
        if not self:
            return df.join(lookup.hint("merge"), [*self.keys, *also], how)
        slices_by_bucket = F.expr(
            f"map({', '.join(f'{b}, {n}' for b, n in self.slices.items())})"
        )
        bucket = _hash_bucket(self.keys, self.n_buckets)
        n_slices = F.coalesce(F.try_element_at(slices_by_bucket, bucket), F.lit(1))
        salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), n_slices))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        return salted.join(
            replicated.hint("merge"), [*self.keys, *also, "_salt"], how
        ).drop("_salt")

    def split(self, df: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
        """Split into non-skewed rows and hot-key rows, adding a ``chunk`` number to the latter.

        Chunks are contiguous ranges of the numeric column ``order``. Their boundaries are
        estimated from a sample, which affects only how evenly they are sized.
        """
        is_hot = _hash_bucket(self.keys, self.n_buckets).isin(*self.slices)
        hot_rows = df.filter(is_hot)
        n_chunks = sum(self.slices.values())
        sample = hot_rows.sample(
            min(_SAMPLES_PER_CHUNK * n_chunks / self.n_rows, 1.0), seed=0
        )
        discretizer = QuantileDiscretizer(
            numBuckets=n_chunks,
            relativeError=0.25 / n_chunks,
            inputCol=order,
            outputCol="chunk",
        )
        chunked = discretizer.fit(sample).transform(hot_rows)
        return df.filter(~is_hot), chunked.withColumn(
            "chunk", F.col("chunk").cast("int")
        )


def _hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
