"""Performance tuning settings, read from the Spark session config. They do not affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups below this many rows are never worth splitting across tasks.
MIN_SLICE_ROWS = Setting("spark.lotflow.minSliceRows", 25_000)

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = Setting("spark.lotflow.maxBroadcastRows", 1_000_000)

# Maximum number of distinct keys in an increment for broadcasting them as 64-bit hashes.
MAX_BROADCAST_KEYS = Setting("spark.lotflow.maxBroadcastKeys", 4_000_000)

# A keyed table is compacted once a read would have to merge more writes than this.
MAX_UNMERGED_WRITES = Setting("spark.lotflow.maxUnmergedWrites", 30)
