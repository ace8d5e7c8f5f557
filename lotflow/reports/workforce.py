"""Operator activity reports. A shared login is treated like any other operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from lotflow.functions.clock import to_epoch_minutes, minutes
from lotflow.functions.events import is_finish
from lotflow.operators.frames import normalise_columns
from lotflow.operators.visits import visits
from lotflow.operators.windows import max_agg, build_ordered_groups, total
from lotflow.sources.scratch import materialise


def operator_productivity(events: DataFrame) -> DataFrame:
    """Compute items per hour worked for each operator, stage and month, using the operator's latest name."""
    events = normalise_columns(events, "operator_id")
    group_keys = ["operator_id", "stage", "event_year", "event_month"]
    visit_totals = (
        visits(events)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("visits"),
            F.sum("item_count").alias("total_items"),
            F.sum("visit_minutes").alias("total_minutes"),
        )
    )
    latest_event = F.max(struct("event_ts", "event_id", "operator_name"))
    latest_names = events.groupBy("operator_id").agg(
        latest_event["operator_name"].alias("operator_name")
    )
    return (
        visit_totals.join(latest_names, "operator_id")
        .select(*group_keys, "operator_name", "visits", "total_items", "total_minutes")
        .withColumn(
            "items_per_hour", try_divide(col("total_items") * 60.0, "total_minutes")
        )
    )


def sessionize_operator_scans(
    events: DataFrame, max_gap_minutes: int = 120
) -> DataFrame:
    """Group each operator's scans into sessions with no gap longer than `max_gap_minutes`."""
    event_ts = col("event_ts")
    previous_ts = col("previous_ts")
    is_session_start = previous_ts.isNull() | (
        event_ts > previous_ts + minutes(max_gap_minutes)
    )
    scans = normalise_columns(events, "operator_id", "lot_id")
    return (
        build_ordered_groups(
            scans, ["operator_id"], [event_ts], spread_ties_by="event_id", chained=True
        )
        .before(previous_ts=max_agg(event_ts))
        .through(session_start=max_agg(when(is_session_start, event_ts)))
        .rows.groupBy("operator_id", "session_start")
        .agg(
            F.max(event_ts).alias("session_end"),
            count("*").alias("events"),
            count_distinct("lot_id").alias("lots"),
            F.sum(when(is_finish(), col("item_count")).otherwise(0)).alias(
                "finished_items"
            ),
        )
    )


def labour_minutes(events: DataFrame) -> DataFrame:
    """Compute each lot's operator count, operator minutes with an open visit, and prorated labour minutes.

    A sweep line keeps a running total of elapsed minutes / open lots per operator. Each lot is allocated the
    increase in that total while it is open, so cost scales with the number of visits, not their duration.
    """
    minute, delta = col("minute"), col("step")
    endpoints = stack(
        lit(2),
        to_epoch_minutes("start_ts"),
        lit(1),
        to_epoch_minutes("finish_ts"),
        lit(-1),
    )
    visit_endpoints = normalise_columns(visits(events), "operator_id").select(
        "*", endpoints.alias("minute", "step")
    )
    visit_deltas = materialise(
        visit_endpoints.groupBy("operator_id", "lot_id", minute).agg(
            F.sum(delta).alias("step")
        ),
        "steps",
    )

    # Convert `step` from the change in open visits to the change in open lots.
    open_visits = col("open_visits")
    lot_deltas = (
        build_ordered_groups(visit_deltas, ["operator_id", "lot_id"], [minute])
        .through(open_visits=total(delta))
        .rows
    )
    lot_deltas = lot_deltas.withColumn(
        "step", (open_visits > 0).cast("int") - (open_visits > delta).cast("int")
    )
    # Use decimals so that the difference between two large running totals stays exact.
    prorated_minutes = try_divide(
        (minute - col("previous")).cast("decimal(12,0)"), "open_lots"
    ).cast("decimal(26,14)")
    return (
        build_ordered_groups(
            materialise(lot_deltas, "steps"),
            ["operator_id"],
            [minute, "lot_id"],
            chained=True,
        )
        .before(open_lots=total(delta), previous=max_agg(minute))
        .through(clock=total(prorated_minutes))
        .rows.groupBy("lot_id")
        .agg(
            count_distinct("operator_id").alias("operators"),
            F.sum(-delta * minute).alias("attended_minutes"),
            F.sum(-delta * col("clock").cast("decimal(26,14)"))
            .cast("double")
            .alias("labour_minutes"),
        )
    )


def build_operator_name_history(events: DataFrame) -> DataFrame:
    """Return every name used by each operator ID, flagging the current one.

    Events record the name as of the event time, so this history is the plant's only operator registry.
    """
    name_stats = (
        normalise_columns(events, "operator_id")
        .groupBy("operator_id", "operator_name")
        .agg(
            count("*").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max(struct("event_ts", "event_id")).alias("latest"),
        )
    )
    operator_groups = build_ordered_groups(
        materialise(name_stats, "operator-names"), ["operator_id"], ["operator_name"]
    )
    return operator_groups.overall(newest=max_agg(col("latest"))).rows.select(
        "operator_id",
        "operator_name",
        "events",
        "first_ts",
        col("latest.event_ts").alias("last_ts"),
        (col("latest") == col("newest")).alias("is_current"),
    )
