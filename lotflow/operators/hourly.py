"""Hourly throughput and duration aggregates, and the monthly duration rollup.

Rows are grouped by the calendar columns stored with each event. These were derived before the timestamp
was rounded, so recomputing them from `event_ts` would move events at 59:59.999 to the next hour.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, nullifzero

from lotflow.functions.arithmetic import integer_divide, truncated_mean
from lotflow.functions.events import is_finish
from lotflow.functions.text import normalised
from lotflow.operators.frames import union_by_name, normalise_columns
from lotflow.operators.pairs import aggregate_pair_totals, to_weighted_scans
from lotflow.schemas import HOUR_KEY, MONTH_COLUMNS


def hourly_throughput(events: DataFrame) -> DataFrame:
    """Sum finished items per stage and hour. Every finish counts in full, even without a matching start."""
    finishes = normalise_columns(events.filter(is_finish()), "stage")
    return finishes.groupBy(*HOUR_KEY).agg(F.sum("item_count").alias("total_items"))


def hourly_means(events: DataFrame) -> DataFrame:
    """Compute mean start-finish pair minutes per stage and start hour, as a long. Not weighted by item count."""
    return aggregate_pair_totals(to_weighted_scans(events)).select(
        *HOUR_KEY, mean_pair_minutes().alias("avg_minutes")
    )


def hourly_duration(events: DataFrame) -> DataFrame:
    """Return `hourly_means` cast to the duration table's column type."""
    return narrow_means_to_int32(hourly_means(events))


def mean_pair_minutes() -> Column:
    """Return `pair_minutes` divided by `pairs` and truncated, or null if there are no pairs."""
    return integer_divide(col("pair_minutes"), nullifzero("pairs"))


def narrow_means_to_int32(means: DataFrame) -> DataFrame:
    """Cast `avg_minutes` to int. An overflow (over 4,000 years) becomes null; a refresh records it in `overflows`."""
    return means.withColumn("avg_minutes", col("avg_minutes").try_cast("int"))


def in_month(year: int, month: int) -> Column:
    return (col("event_year") == year) & (col("event_month") == month)


def in_months_of(*dfs: DataFrame) -> Column:
    """Build a predicate for the months in `dfs` that can be pushed down to the scan. Collects at most 12 rows."""
    months = (
        union_by_name(df.select(*MONTH_COLUMNS) for df in dfs)
        .groupBy("event_month")
        .agg(collect_set("event_year"))
    )
    predicates = (
        (col("event_month") == month) & col("event_year").isin(years)
        for month, years in months.collect()
    )
    return reduce(or_, predicates, lit(False))


def hourly_means_in_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Compute `hourly_means` for the starts in one month. Finishes in other months still count."""
    return hourly_means(events.filter(is_finish() | in_month(year, month)))


def filter_by_stage(df: DataFrame, stage: str) -> DataFrame:
    return df.filter(normalised("stage") == normalised(lit(stage)))


def monthly_duration(
    durations: DataFrame, stage: str, year: int, month: int
) -> DataFrame:
    """Return one row with the unweighted, truncated mean of a stage's hourly means; null if the month has none."""
    hourly = filter_by_stage(durations, stage).filter(in_month(year, month))
    mean = narrow_means_to_int32(
        hourly.agg(truncated_mean("avg_minutes").alias("avg_minutes"))
    )
    return mean.select(lit(stage).alias("stage"), "avg_minutes")


def aggregate_monthly_durations(durations: DataFrame) -> DataFrame:
    """Compute `monthly_duration` and the active hour count for every stage and month that has hourly means."""
    return narrow_means_to_int32(
        normalise_columns(durations, "stage")
        .groupBy("stage", "event_year", "event_month")
        .agg(
            count("avg_minutes").alias("active_hours"),
            truncated_mean("avg_minutes").alias("avg_minutes"),
        )
    )
