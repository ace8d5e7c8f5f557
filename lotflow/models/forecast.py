"""Short-term forecast of daily throughput per stage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from lotflow.operators.frames import normalise_columns
from lotflow.reports.output import compute_daily_throughput


def forecast_throughput(
    events: DataFrame,
    route: DataFrame,
    first_day: date,
    days: int = 14,
    level_weeks: int = 4,
    seasonal_weeks: int = 12,
) -> DataFrame:
    """Return forecast and actual item counts for every route stage for `days` days starting at `first_day`.

    Throughput has weekly seasonality. A day's forecast is the stage's mean weekly total over the last
    `level_weeks`, multiplied by that weekday's share over the last `seasonal_weeks`. The level should
    track growth quickly, while the seasonal shares need more history to be stable.
    """
    day = col("event_date")
    items = greatest("total_items", lit(0))
    last_day = first_day + timedelta(days=days - 1)

    def is_in_lookback(weeks: int) -> Column:
        return (day >= first_day - timedelta(weeks=weeks)) & (day < first_day)

    weekday_totals = (
        compute_daily_throughput(
            events.filter(is_in_lookback(max(level_weeks, seasonal_weeks)))
        )
        .groupBy("stage", weekday(day).alias("weekday"))
        .agg(
            F.sum(when(is_in_lookback(level_weeks), items)).alias("recent"),
            F.sum(when(is_in_lookback(seasonal_weeks), items)).alias("usual"),
        )
    )
    stage_window = Window.partitionBy("stage")
    forecast = (
        F.sum("recent").over(stage_window)
        / level_weeks
        * try_divide("usual", F.sum("usual").over(stage_window))
    )

    dates = explode(sequence(lit(first_day), lit(last_day)))
    return (
        normalise_columns(route, "stage")
        .select("stage", dates.alias("event_date"))
        .withColumn("weekday", weekday(day))
        .join(
            weekday_totals.withColumn("expected", forecast),
            ["stage", "weekday"],
            "left",
        )
        .join(
            compute_daily_throughput(events.filter(day.between(first_day, last_day))),
            ["stage", "event_date"],
            "left",
        )
        .select(
            "stage",
            day,
            zeroifnull("total_items").alias("actual_items"),
            zeroifnull("expected").alias("forecast_items"),
        )
    )
