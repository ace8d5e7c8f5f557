import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from lotflow.llm.salting import SkewedKeys
from tests.support import setting, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    return spark.range(24_000).withColumn(
        "key", when(row_id < 8_000, 0).when(row_id >= 12_000, row_id)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(20).select(
        (col("id") % 10 * 3_000).alias("key"), col("id").alias("label")
    )
    salted_df = SkewedKeys.of(skewed, "key").join(
        skewed, lookup_df, spread_by="id", how=how
    )
    assert collect_tuples(salted_df) == collect_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_skewed_key_across_partitions(spark, skewed):
    with (
        setting(spark, "spark.sql.shuffle.partitions", 32),
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        skewed_keys = SkewedKeys.of(skewed, "key")
        joined_df = skewed_keys.join(skewed, spark.range(1).toDF("key"), spread_by="id")
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert skewed_keys.salts.count() == 2
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_500


def test_salted_join_handles_empty_input(spark, skewed):
    empty_df = skewed.limit(0)
    assert (
        SkewedKeys.of(empty_df, "key")
        .join(empty_df, spark.range(1).toDF("key"), spread_by="id")
        .isEmpty()
    )
