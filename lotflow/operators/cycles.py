"""Cycle time per lot.

A cycle runs from the lot's earliest first-stage start to its latest last-stage finish. Neither the
intermediate events nor the order of the two bounds is validated, so cycle time can be negative. The
four calendar columns are independent maxima over all the lot's events: a lot spanning New Year gets
the new year and month 12. Use `cycle_end` for the actual completion time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, struct, when

from lotflow.functions.clock import minutes_between, to_epoch_seconds
from lotflow.functions.events import is_cycle_end, is_cycle_start
from lotflow.functions.text import normalised
from lotflow.operators.frames import normalise_columns
from lotflow.operators.windows import min_agg, build_ordered_groups
from lotflow.schemas import CALENDAR_COLUMNS, CYCLE


def with_cycle_bounds(events: DataFrame) -> DataFrame:
    """Normalise `lot_id` and copy `event_ts` to `cycle_start` or `cycle_end` for cycle boundary events."""
    return events.withColumns(
        {
            "lot_id": normalised("lot_id"),
            "cycle_start": when(is_cycle_start(), col("event_ts")),
            "cycle_end": when(is_cycle_end(), col("event_ts")),
        }
    )


def aggregate_lot_progress(cycle_bounds: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate cycle bounds to one row per lot, with any `extra_aggs`. The output can be aggregated again."""
    return cycle_bounds.groupBy("lot_id").agg(
        F.min("cycle_start").alias("cycle_start"),
        F.max("cycle_end").alias("cycle_end"),
        *(F.max(name).alias(name) for name in CALENDAR_COLUMNS),
        *extra_aggs,
    )


def is_complete() -> Column:
    return col("cycle_start").isNotNull() & col("cycle_end").isNotNull()


def completed(progress: DataFrame) -> DataFrame:
    """Return cycle table rows for the lots that have both a cycle start and a cycle end."""
    # A mistyped year can overflow the integer column; a refresh records these cases in `overflows`.
    cycle_minutes = minutes_between("cycle_start", "cycle_end").try_cast("int")
    return (
        progress.filter(is_complete())
        .withColumn("cycle_minutes", cycle_minutes)
        .select(*CYCLE.names)
    )


def lot_cycles(events: DataFrame) -> DataFrame:
    """Return one cycle row per completed lot, computed from all its events."""
    return completed(aggregate_lot_progress(with_cycle_bounds(events)))


def cycle_spans(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each cycle's start, end and duration in minutes, reading only cycle boundary events.

    `extra_aggs` are also computed over those events only.
    """
    boundary_events = with_cycle_bounds(
        events.filter(is_cycle_start() | is_cycle_end())
    )
    spans = (
        aggregate_lot_progress(boundary_events, *extra_aggs)
        .drop(*CALENDAR_COLUMNS)
        .filter(is_complete())
    )
    return spans.withColumn(
        "cycle_minutes", minutes_between("cycle_start", "cycle_end")
    )


def closed_lots(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the completed lots whose events all occurred and arrived strictly before `cutoff`, in plant time."""
    last_activity = F.max(greatest("event_ts", "received_at")).alias("last_heard_of")
    is_before_cutoff = col("last_heard_of") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return (
        aggregate_lot_progress(with_cycle_bounds(events), last_activity)
        .filter(is_complete() & is_before_cutoff)
        .select("lot_id")
    )


def flag_on_time_arrivals(cycle_bounds: DataFrame) -> DataFrame:
    """Add `seen_in_time`: whether a row had arrived by the time its lot's cycle was written.

    A cycle is written once, at the end of the first whole second of `received_at` by which both its
    start and end events have arrived. All rows of an open lot count as on time.
    """
    received_at = col("received_at")
    lot_groups = build_ordered_groups(
        cycle_bounds, ["lot_id"], [received_at], spread_ties_by="event_id"
    ).overall(
        start_seen=min_agg(when(col("cycle_start").isNotNull(), received_at)),
        end_seen=min_agg(when(col("cycle_end").isNotNull(), received_at)),
    )
    is_open = col("start_seen").isNull() | col("end_seen").isNull()
    is_on_time = is_open | (
        to_epoch_seconds(received_at)
        <= to_epoch_seconds(greatest("start_seen", "end_seen"))
    )
    return lot_groups.rows.withColumn("seen_in_time", is_on_time).drop(
        "start_seen", "end_seen"
    )


def exclude_lots_with_cycle(lots: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the lots that are not in the cycle table. `lots` must have one row per normalised `lot_id`."""
    return lots.join(
        normalise_columns(cycles.select("lot_id"), "lot_id"), "lot_id", "left_anti"
    )


def lot_status(events: DataFrame) -> DataFrame:
    """Return each lot's latest event, its event count and whether it has a cycle start and end.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    event_struct = struct(
        "event_ts", "event_id", "stage", "status", "operator_id", "item_count"
    )
    return (
        events.groupBy(normalised("lot_id").alias("lot_id"))
        .agg(
            F.max(event_struct).alias("latest"),
            count("*").alias("events"),
            bool_or(is_cycle_start()).alias("has_start"),
            bool_or(is_cycle_end()).alias("has_end"),
        )
        .select(
            "lot_id",
            normalised("latest.stage").alias("last_stage"),
            col("latest.status").alias("last_status"),
            col("latest.operator_id").alias("last_operator_id"),
            col("latest.item_count").alias("last_item_count"),
            col("latest.event_ts").alias("last_ts"),
            "events",
            "has_start",
            "has_end",
            (col("has_start") & col("has_end")).alias("completed"),
        )
    )
