"""Cycle time aggregates and reports on slow, open and reused lots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, try_divide, when

from lotflow.functions.clock import (
    minutes_between,
    month_start,
    interval_since_year_one,
)
from lotflow.functions.events import is_cycle_end, is_cycle_start
from lotflow.operators.cycles import with_cycle_bounds, cycle_spans, lot_status
from lotflow.operators.frames import normalise_columns
from lotflow.operators.increments import Increment
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.visits import visits
from lotflow.operators.windows import (
    nearest_non_null_agg,
    build_ordered_groups,
    count_if_agg,
)
from lotflow.sources.scratch import materialise


def daily_cycle_times(events: DataFrame) -> DataFrame:
    """Aggregate lots by actual completion date. Negative cycle times are counted but excluded from the statistics."""
    duration = col("cycle_minutes")
    value = col("value")
    frequency = col("frequency")
    cycles = cycle_spans(events).withColumn("end_date", col("cycle_end").cast("date"))
    return build_histogram(
        cycles, ["end_date"], when(duration >= 0, duration), negative=duration < 0
    ).agg(
        row_count().alias("lots"),
        F.sum("negative").alias("negative_lots"),
        try_divide(F.sum(value * frequency), F.sum(frequency - col("negative"))).alias(
            "mean_minutes"
        ),
        percentile(50).alias("p50_minutes"),
        percentile(90).alias("p90_minutes"),
        F.max(value).alias("max_minutes"),
    )


def channel_cycle_times(events: DataFrame) -> DataFrame:
    """Aggregate lots, items and cycle times by the origin, process, channel and month of the cycle end event."""
    recency_key = (-interval_since_year_one("event_ts")).alias("recency")
    end_event = struct(
        recency_key, "event_id", "origin", "process", "channel", "item_count"
    )
    cycles = cycle_spans(
        events, F.min(when(is_cycle_end(), end_event)).alias("closing")
    ).select(
        "closing.*", "cycle_minutes", month_start(col("cycle_end")).alias("end_month")
    )
    histogram = build_histogram(
        normalise_columns(cycles, "process", "channel"),
        ["origin", "process", "channel", "end_month"],
        "cycle_minutes",
        items=col("item_count"),
    )
    return histogram.agg(
        row_count().alias("lots"),
        F.sum("items").alias("total_items"),
        percentile(50).alias("p50_minutes"),
        percentile(90).alias("p90_minutes"),
    )


def slowest_lots(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` slowest lots, with the stage of their longest visit."""
    rank = row_number().over(
        Window.partitionBy("end_month").orderBy(desc("cycle_minutes"), "lot_id")
    )
    ranked = (
        cycle_spans(events)
        .withColumn("end_month", month_start(col("cycle_end")))
        .withColumn("place", rank)
    )
    slowest = materialise(ranked.filter(col("place") <= top_n), "slowest-lots")

    longest = F.min(struct(-col("visit_minutes"), "stage", "visit_minutes"))
    longest_visits = (
        visits(Increment.of(slowest).narrow(events, "lot_id"))
        .groupBy("lot_id")
        .agg(longest.alias("longest"))
    )
    return slowest.join(longest_visits, "lot_id", "left").select(
        "end_month",
        "place",
        "lot_id",
        "cycle_minutes",
        col("longest.stage").alias("longest_stage"),
        col("longest.visit_minutes").alias("longest_minutes"),
    )


def open_lots(events: DataFrame) -> DataFrame:
    """Return lots without a completed cycle, with their last stage and idle time as of the latest arrival."""
    max_received_at = events.agg(F.max("received_at")).scalar()
    return (
        lot_status(events)
        .filter(~col("completed"))
        .select(
            "lot_id",
            "has_start",
            "has_end",
            "events",
            "last_stage",
            "last_status",
            "last_ts",
        )
        .withColumn("idle_minutes", minutes_between("last_ts", max_received_at))
    )


def split_production_runs(events: DataFrame) -> DataFrame:
    """Split each lot id into production runs. A first-stage start after a last-stage finish begins a new run."""
    cycle_end_flag = when(is_cycle_start() | is_cycle_end(), is_cycle_end())
    runs = (
        build_ordered_groups(
            normalise_columns(events, "lot_id"),
            ["lot_id"],
            ["event_ts", "event_id"],
            chained=True,
        )
        .before(after_closing=nearest_non_null_agg(cycle_end_flag))
        .through(reopenings=count_if_agg(is_cycle_start() & col("after_closing")))
    )
    return (
        with_cycle_bounds(runs.rows)
        .groupBy("lot_id", (col("reopenings") + 1).alias("run_no"))
        .agg(
            count("*").alias("events"),
            F.min("cycle_start").alias("run_start"),
            F.max("cycle_end").alias("run_end"),
        )
        .withColumn("run_minutes", minutes_between("run_start", "run_end"))
    )
