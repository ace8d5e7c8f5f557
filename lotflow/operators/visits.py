"""Visits: each start matched with the earliest strictly later finish of its lot and stage.

Unlike the pairs used for hourly durations, visits are not inflated by rework or reused lot ids.
Several starts can share one finish.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotflow.functions.clock import minutes_between
from lotflow.functions.events import is_finish, is_restart, is_start, is_start_or_finish
from lotflow.operators.frames import normalise_columns
from lotflow.operators.pairs import LOT_STAGE_KEY, group_by_lot_stage
from lotflow.operators.windows import MergeableAggregate, max_agg, min_agg, count_if_agg


def visits(events: DataFrame) -> DataFrame:
    """Return one row per visit, with the start event's columns, `start_ts`, `finish_ts` and `visit_minutes`.

    Lot ids and stages are normalised.
    """
    groups = group_by_lot_stage(
        normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
    )
    return _to_completed_visits(groups.after(finish_ts=_next_finish_aggregate()).rows)


def visits_with_restarts(events: DataFrame) -> DataFrame:
    """Return each visit with the number of restarts strictly between its start and finish."""
    visit_events = normalise_columns(
        events.filter(is_start_or_finish() | is_restart()), *LOT_STAGE_KEY
    )
    # The next finish has the highest `restarts_ahead` of all later finishes, so max selects its count.
    matched = (
        group_by_lot_stage(visit_events, chained=True)
        .after(restarts_ahead=count_if_agg(is_restart()))
        .after(
            finish_ts=_next_finish_aggregate(),
            restarts_beyond=max_agg(when(is_finish(), col("restarts_ahead"))),
        )
    )
    return _to_completed_visits(matched.rows).select(
        "event_id",
        *LOT_STAGE_KEY,
        "operator_id",
        "item_count",
        "start_ts",
        "finish_ts",
        "visit_minutes",
        (col("restarts_ahead") - col("restarts_beyond")).alias("restarts"),
    )


def _next_finish_aggregate() -> MergeableAggregate:
    return min_agg(when(is_finish(), col("event_ts")))


def _to_completed_visits(matched: DataFrame) -> DataFrame:
    return (
        matched.filter(is_start() & col("finish_ts").isNotNull())
        .withColumnRenamed("event_ts", "start_ts")
        .withColumn("visit_minutes", minutes_between("start_ts", "finish_ts"))
    )
