"""Stage throughput and duration reports by hour, day, month and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lit,
    map_from_arrays,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from lotflow.functions.arithmetic import truncated_mean
from lotflow.functions.events import is_finish
from lotflow.operators.frames import normalise_columns
from lotflow.operators.grids import explode_periods, build_route_hour_grid
from lotflow.operators.hourly import mean_pair_minutes, aggregate_monthly_durations
from lotflow.operators.pairs import (
    LOT_STAGE_KEY,
    aggregate_pair_totals,
    to_weighted_scans,
)

_STAGE_MONTH_KEY = ["stage", "event_year", "event_month"]


def compute_daily_throughput(events: DataFrame) -> DataFrame:
    finishes = normalise_columns(events.filter(is_finish()), "stage")
    return finishes.groupBy("stage", "event_date").agg(
        F.sum("item_count").alias("total_items")
    )


def build_monthly_overview(
    events: DataFrame, throughput: DataFrame, durations: DataFrame
) -> DataFrame:
    """Count events per stage and month, and left join the monthly aggregates of both hourly tables."""
    event_counts = (
        normalise_columns(events, "stage")
        .groupBy(*_STAGE_MONTH_KEY)
        .agg(count("*").alias("events"))
    )
    item_totals = (
        normalise_columns(throughput, "stage")
        .groupBy(*_STAGE_MONTH_KEY)
        .agg(F.sum("total_items").alias("total_items"))
    )
    return (
        event_counts.join(item_totals, _STAGE_MONTH_KEY, "left")
        .join(aggregate_monthly_durations(durations), _STAGE_MONTH_KEY, "left")
        .select(
            *_STAGE_MONTH_KEY,
            "events",
            zeroifnull("total_items").alias("total_items"),
            "avg_minutes"
        )
    )


def build_monthly_duration_grid(events: DataFrame) -> DataFrame:
    """Return the mean of hourly mean durations and the pair-weighted mean for every stage-month combination."""
    stage_months = (
        normalise_columns(events, "stage").select(*_STAGE_MONTH_KEY).distinct()
    )
    months = stage_months.agg(collect_set(struct("event_year", "event_month"))).scalar()
    grid = (
        stage_months.select("stage")
        .distinct()
        .withColumn("months", months)
        .select("stage", inline("months"))
    )
    monthly_metrics = (
        aggregate_pair_totals(to_weighted_scans(events))
        .groupBy(*_STAGE_MONTH_KEY)
        .agg(
            count("*").alias("active_hours"),
            F.sum("pairs").cast("long").alias("pairs"),
            truncated_mean(mean_pair_minutes()).try_cast("int").alias("avg_minutes"),
            (
                F.sum("pair_minutes").cast("double") / F.sum("pairs").cast("double")
            ).alias("weighted_minutes"),
        )
    )
    return grid.join(monthly_metrics, _STAGE_MONTH_KEY, "left").fillna(
        0, ["active_hours", "pairs"]
    )


def throughput_rollup(events: DataFrame) -> DataFrame:
    """Roll up finishes, items and exact distinct lot counts per stage by day, month, year and all time.

    Within each period, a lot is counted only on the first day it finishes the stage. This makes the
    distinct count additive across days and avoids shuffling every lot once per grain.
    """
    event_date = col("event_date")
    previous_date = col("previous_date")
    is_first_by_grain = {
        "day": lit(True),
        "month": previous_date.isNull() | (previous_date < trunc(event_date, "month")),
        "year": previous_date.isNull() | (previous_date < trunc(event_date, "year")),
        "all": previous_date.isNull(),
    }
    daily_totals = (
        normalise_columns(events.filter(is_finish()), *LOT_STAGE_KEY)
        .groupBy(*LOT_STAGE_KEY, event_date)
        .agg(count("*").alias("finishes"), F.sum("item_count").alias("total_items"))
        .withColumn(
            "previous_date",
            lag(event_date).over(
                Window.partitionBy(*LOT_STAGE_KEY).orderBy(event_date)
            ),
        )
        .groupBy("stage", event_date)
        .agg(
            F.sum("finishes").alias("finishes"),
            F.sum("total_items").alias("total_items"),
            map_from_arrays(
                lit(list(is_first_by_grain)),
                array(*map(count_if, is_first_by_grain.values())),
            ).alias("new_lots"),
        )
    )
    return (
        daily_totals.select("*", explode_periods(event_date, *is_first_by_grain))
        .groupBy("stage", "grain", "period_label")
        .agg(
            F.sum("finishes").alias("finishes"),
            F.sum("total_items").alias("total_items"),
            F.sum(col("new_lots")[col("grain")]).alias("lots"),
        )
    )


def hourly_stage_board(events: DataFrame, route: DataFrame) -> DataFrame:
    """Return items, mean duration and the daily running total per route stage and hour, including idle hours."""
    hour_key = ["stage", "event_date", "event_hour"]
    finishes = normalise_columns(events.filter(is_finish()), "stage")
    item_totals = finishes.groupBy(*hour_key).agg(
        F.sum("item_count").alias("total_items")
    )
    pair_totals = (
        aggregate_pair_totals(to_weighted_scans(events))
        .groupBy(*hour_key)
        .agg(F.sum("pairs").alias("pairs"), F.sum("pair_minutes").alias("pair_minutes"))
    )
    board = (
        build_route_hour_grid(events, route)
        .join(item_totals, hour_key, "left")
        .join(pair_totals, hour_key, "left")
        .fillna(0, ["total_items"])
    )
    day_window = Window.partitionBy("stage", "event_date").orderBy("event_hour")
    return board.select(
        "stage",
        "step_no",
        "event_date",
        "event_hour",
        "total_items",
        mean_pair_minutes().try_cast("int").alias("avg_minutes"),
        F.sum("total_items").over(day_window).alias("items_today"),
    )


def daily_throughput_trend(events: DataFrame) -> DataFrame:
    """Return daily items per stage with a 7-day moving average, month-to-date total and week-over-week change.

    The windows use range frames over dates, so a day with no finishes counts as 0 even though it has no row.
    """
    item_sum = F.sum("total_items")
    epoch_day = unix_date("event_date")
    stage_window = Window.partitionBy("stage").orderBy(epoch_day)
    month_window = Window.partitionBy("stage", trunc("event_date", "month")).orderBy(
        epoch_day
    )
    return compute_daily_throughput(events).withColumns(
        {
            "mean_7_days": item_sum.over(stage_window.rangeBetween(-6, 0)) / 7,
            "month_to_date": item_sum.over(month_window),
            "week_change": col("total_items")
            - zeroifnull(item_sum.over(stage_window.rangeBetween(-7, -7))),
        }
    )
