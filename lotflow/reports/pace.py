"""Visit duration reports: bottlenecks, control limits and change points."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
)

from lotflow.operators.percentiles import build_histogram, percentile
from lotflow.operators.visits import visits
from lotflow.schemas import WIDE_DECIMAL


def find_daily_bottlenecks(events: DataFrame) -> DataFrame:
    """Return the stage with the most visit minutes on each day, and its share of the daily total."""
    stage_totals = (
        visits(events)
        .groupBy("event_date", "stage")
        .agg(
            F.count("*").alias("visits"), F.sum("visit_minutes").alias("total_minutes")
        )
    )
    busiest_stage = F.min(
        struct(-col("total_minutes"), "stage", "visits", "total_minutes")
    )
    daily_totals = stage_totals.groupBy("event_date").agg(
        busiest_stage.alias("top"), F.sum("total_minutes").alias("day_minutes")
    )
    time_share = try_divide("top.total_minutes", "day_minutes")
    return daily_totals.select(
        "event_date",
        "top.stage",
        "top.visits",
        "top.total_minutes",
        time_share.alias("time_share"),
    )


def detect_pace_change_points(events: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the single least-squares change point in each stage's daily median visit duration."""
    daily_medians = build_histogram(
        visits(events), ["stage", "event_date"], "visit_minutes"
    ).agg(percentile(50).alias("median"))
    stage_window = Window.partitionBy("stage")
    preceding_window = stage_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = col("days_before")
    days_after = col("days_after")
    sum_before = col("sum_before")
    sum_after = col("sum_after")
    candidate_splits = (
        daily_medians.withColumns(
            {
                "days_before": F.count("*").over(preceding_window),
                "sum_before": F.sum("median").over(preceding_window),
            }
        )
        .withColumn("days_after", F.count("*").over(stage_window) - days_before)
        .withColumn("sum_after", F.sum("median").over(stage_window) - sum_before)
        .where(least(days_before, days_after) >= min_days)
    )
    # The best split maximises squared_diff / size_product. Compare the integer quotient and the remainder
    # separately so that equal scores stay equal and ties go to the earliest date.
    scaled_diff = (sum_before * days_after - sum_after * days_before).cast(WIDE_DECIMAL)
    squared_diff = scaled_diff * scaled_diff
    size_product = days_before * days_after
    remainder = squared_diff % size_product
    quotient = (squared_diff - remainder) / size_product
    fraction = remainder.cast("double") / size_product
    rank_window = stage_window.orderBy(quotient.desc(), fraction.desc(), "event_date")
    return (
        candidate_splits.withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            "stage",
            col("event_date").alias("shift_date"),
            days_before,
            days_after,
            (sum_before / days_before).alias("mean_before"),
            (sum_after / days_after).alias("mean_after"),
        )
    )


def compute_control_limits(events: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute the mean visit duration and control limits per stage, sigma clipping until no outliers remain.

    Visits are first aggregated into a histogram of whole minutes. Clipping iterates over that histogram,
    whose size is bounded by the date range, instead of over individual visits.
    """

    def compute_clipped_stats(histogram: pd.DataFrame) -> pd.DataFrame:
        # Python integers keep the comparison exact for a visit that falls exactly on a limit.
        minutes, weights = (
            histogram[name].to_numpy(dtype=object)
            for name in ("visit_minutes", "count")
        )
        while True:
            count = weights.sum()
            total = (weights * minutes).sum()
            scaled_variance = count * (weights * minutes**2).sum() - total**2
            within_limits = (
                count * minutes - total
            ) ** 2 <= num_stddevs**2 * scaled_variance
            if within_limits.all():
                stage = histogram["stage"][0]
                total_visits = histogram["count"].sum()
                return pd.DataFrame(
                    [
                        (
                            stage,
                            total_visits,
                            count,
                            total / count,
                            math.sqrt(scaled_variance) / count,
                        )
                    ]
                )
            minutes = minutes[within_limits]
            weights = weights[within_limits]

    output_schema = "stage string, visits long, kept_visits long, mean_minutes double, stddev_minutes double"
    stage_stats = (
        visits(events)
        .groupBy("stage", "visit_minutes")
        .count()
        .groupBy("stage")
        .applyInPandas(compute_clipped_stats, output_schema)
    )
    mean = col("mean_minutes")
    margin = col("stddev_minutes") * num_stddevs
    return stage_stats.withColumns(
        {"lower_limit": greatest(mean - margin, lit(0.0)), "upper_limit": mean + margin}
    )
