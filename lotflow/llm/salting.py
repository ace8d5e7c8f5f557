"""Salted joins for skewed join keys."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotflow.settings import Setting

# Keys with at most this many rows are never salted, regardless of their share of the data.
MIN_SALTED_ROWS = Setting("spark.lotflow.minSaltedRows", 256)

_KEY = "_crowded_key"
_SALTS = "_salts"
_SALT = "_salt"


@dataclass(frozen=True)
class SkewedKeys:
    """The values of `key` with more rows than an average shuffle partition, and the number of salts for each.

    There are fewer skewed keys than shuffle partitions, which bounds the broadcast size.
    """

    key: str
    salts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Detect skewed keys in `df`. Only the key column is read, so call this before joining on wide columns."""
        spark = df.sparkSession
        rows_per_salt = max(
            df.count() / int(spark.conf.get("spark.sql.shuffle.partitions")),
            MIN_SALTED_ROWS.value(spark),
        )
        salt_counts_df = df.groupBy(xxhash64(key).alias(_KEY)).agg(
            ceil(count("*") / rows_per_salt).alias(_SALTS)
        )
        skewed_df = salt_counts_df.filter(col(_SALTS) > 1)
        return cls(key, spark.createDataFrame(skewed_df.toArrow(), skewed_df.schema))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join on `key`, salting skewed keys by a hash of the `spread_by` column.

        The `lookup_df` rows of a skewed key are replicated once per salt. Other rows are not replicated.
        """
        salted_df = self._with_salts(df).withColumn(
            _SALT, pmod(xxhash64(spread_by), col(_SALTS))
        )
        replicated_df = self._with_salts(lookup_df).withColumn(
            _SALT, explode(sequence(lit(0), col(_SALTS) - 1))
        )
        return (
            salted_df.drop(_SALTS)
            .join(replicated_df.drop(_SALTS), [self.key, _SALT], how)
            .drop(_SALT)
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(self.salts), xxhash64(self.key) == col(_KEY), "left"
        )
        return joined_df.drop(_KEY).fillna(1, [_SALTS])
