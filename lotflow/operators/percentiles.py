"""Exact percentiles of durations in whole minutes or seconds.

Spark's `percentile` collects a group's values in one buffer. Building a histogram first reduces any
group to one row per distinct duration, which is bounded by the date range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column | str, **sum_cols: Column
) -> GroupedData:
    """Build a histogram of `value` grouped by `keys`, ready for `.agg(percentile(50), ...)`.

    Each group has one row per distinct `value`, with its row count in `frequency` and
    the sum of each column in `sum_cols`. A boolean column counts as 1 when true.
    """
    non_null_count = F.sum(when(col("value").isNotNull(), col("frequency")))
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_col = col(value) if isinstance(value, str) else value
    totals = [
        F.sum(zeroifnull(column.cast("long"))).alias(name)
        for name, column in sum_cols.items()
    ]
    return (
        df.groupBy(*keys, value_col.alias("value"))
        .agg(count("*").alias("frequency"), *totals)
        .withColumns(
            {
                "_at_or_below": non_null_count.over(cumulative_window),
                "_ranked": non_null_count.over(group_window),
            }
        )
        .groupBy(*keys)
    )


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of non-null values at or below it (nearest rank)."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_ranked") * percent, col("value"))
    )


def row_count() -> Column:
    """Return the number of input rows represented by a group's histogram."""
    return F.sum("frequency")
