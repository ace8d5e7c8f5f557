"""Hourly work-in-progress snapshots per route stage, updated incrementally from out-of-order scans.

The board is a running sum of deltas: positive at a start's hour and negative at its finish's hour. Each
batch retracts the previous deltas of the affected lots and stages and adds their new ones, so a late
finish corrects every hour since its start without recomputing those hours from events.

Scans that precede the last finish of the same lot, stage and hour cannot affect any snapshot. They
are dropped from the state, which limits a high-volume catch-all lot to a few rows per hour and batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    desc,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lotflow.functions.clock import (
    at_hour,
    to_epoch_hours,
    ceil_to_epoch_hours,
    from_epoch_hours,
)
from lotflow.functions.events import is_finish, is_start, is_start_or_finish
from lotflow.operators.frames import union_by_name, normalise_columns
from lotflow.operators.grids import route_array, build_route_hour_grid
from lotflow.operators.increments import Increment, apply_deltas
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.schemas import LONG, TEXT, TIME, schema
from lotflow.sources.tables import KeyedTable, Step, Table
from lotflow.streaming.batches import for_each_batch

_METRICS = schema(
    open_visits=LONG, open_lots=LONG, open_items=LONG, unfinished_starts=LONG
)
_COUNTS = schema(finishes=LONG, starts=LONG, items=LONG)
_SCAN_COUNTS = schema(
    schema(lot_id=TEXT, stage=TEXT, hour=LONG, event_ts=TIME), _COUNTS
)
# `shown` is null for hours on dates with no events; those rows only contribute deltas.
_HOURLY_DELTA = schema(schema(stage=TEXT, hour=LONG), _METRICS, shown=LONG)
_BOARD = schema(schema(stage=TEXT, hour_ts=TIME), _METRICS)


class OpenWork:
    """Maintains the work-in-progress table `board` and its supporting state.

    The board covers all 24 hours of every date with an event. Its visit, lot and item counts match
    `reports.flow.compute_work_in_progress`. `unfinished_starts` is the cumulative count of starts with
    no later finish; these never expire, and become visits when a matching finish arrives.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.board = KeyedTable(spark, f"{root}/board", _BOARD, ("stage", "hour_ts"))
        self._steps = KeyedTable(
            spark, f"{root}/steps", _HOURLY_DELTA, ("stage", "hour")
        )
        self._instants = Table(spark, f"{root}/instants", _SCAN_COUNTS)

    def watch(
        self, events: DataFrame, route: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of deduplicated events. The route must not change between runs."""

        def process_batch(batch_df: DataFrame, step: Step) -> None:
            self.advance(batch_df, route, step)

        projected_events = events.select(
            *LOT_STAGE_KEY, "status", "item_count", "event_ts", "event_date"
        )
        return for_each_batch(
            projected_events, process_batch, f"{self.root}/_progress", interval
        )

    def advance(self, batch_df: DataFrame, route: DataFrame, step: Step) -> None:
        """Process one micro-batch and upsert the new or changed board rows."""
        counts_table = self._instants
        deltas_table = self._steps
        counts_table.append(
            _compact_hourly_scans(_instants(batch_df, route), LOT_STAGE_KEY), step
        )

        increment = Increment.of(counts_table.written_by(step))
        previous_counts = increment.narrow(
            counts_table.read(counts_table.version_before(step)), *LOT_STAGE_KEY
        )
        signed_counts = union_by_name(
            [
                previous_counts.withColumn("sign", explode(lit([-1, 1]))),
                increment.rows.withColumn("sign", lit(1)),
            ]
        )
        hour = to_epoch_hours(at_hour(col("event_date"), col("event_hour")))
        visible_hours = build_route_hour_grid(batch_df, route).select(
            "stage", hour.alias("hour"), lit(1).alias("shown")
        )
        deltas_table.upsert(
            apply_deltas(
                deltas_table.read(),
                union_by_name([_compute_signed_deltas(signed_counts), visible_hours]),
                deltas_table.key,
            ),
            step,
        )

        self.board.upsert(
            _compute_running_totals(deltas_table.read()).join(
                self.board.read(), _BOARD.names, "left_anti"
            ),
            step,
        )


def _instants(events: DataFrame, route: DataFrame) -> DataFrame:
    """Count scans of route stages by lot, stage and event time. `hour` is the event time rounded up to the hour."""
    return (
        normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
        .withColumn("route", route_array(route))
        .filter(array_contains("route.stage", col("stage")))
        .groupBy(
            *LOT_STAGE_KEY, ceil_to_epoch_hours("event_ts").alias("hour"), "event_ts"
        )
        .agg(
            count_if(is_finish()).alias("finishes"),
            count_if(is_start()).alias("starts"),
            F.sum(when(is_start(), col("item_count"))).alias("items"),
        )
    )


def _compact_hourly_scans(scan_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the last finish and the starts that remain open, per key and hour."""
    last_finish_ts = F.max(when(col("finishes") > 0, col("event_ts"))).over(
        Window.partitionBy(*keys, "hour")
    )
    is_superseded = (col("event_ts") < last_finish_ts).eqNullSafe(True)
    return (
        scan_counts.withColumn("is_over", is_superseded)
        .filter(~col("is_over"))
        .drop("is_over")
    )


def _compute_signed_deltas(scan_counts: DataFrame) -> DataFrame:
    """Compute hourly deltas per lot and stage, multiplied by `sign`: -1 retracts the old history, 1 adds the new."""
    history_keys = (*LOT_STAGE_KEY, "sign")
    hour_desc_window = Window.partitionBy(*history_keys).orderBy(desc("hour"))
    later_hours_window = hour_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    end_hour = col("until")
    starts = col("starts")
    sign = col("sign")
    intervals = (
        _compact_hourly_scans(scan_counts, history_keys)
        .groupBy(*history_keys, "hour")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS.names))
        .withColumn(
            "until",
            F.min(when(col("finishes") > 0, col("hour"))).over(later_hours_window),
        )
        .filter(starts > 0)
        # Visits overlap only if they share an end hour, so count the lot once, on the earliest of them.
        .withColumn(
            "lots",
            (~end_hour.eqNullSafe(lead(end_hour).over(hour_desc_window))).cast("long"),
        )
    )
    visit_metrics = [
        when(end_hour.isNotNull(), col(name)) for name in ("starts", "lots", "items")
    ]
    metrics = dict(
        zip(_METRICS.names, [*visit_metrics, when(end_hour.isNull(), starts)])
    )

    def build_delta(hour: Column, multiplier: Column) -> Column:
        return struct(
            hour.alias("hour"),
            *((metric * multiplier).alias(name) for name, metric in metrics.items()),
        )

    return intervals.select(
        "stage",
        inline(array(build_delta(col("hour"), sign), build_delta(end_hour, -sign))),
    ).dropna(subset="hour")


def _compute_running_totals(deltas: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("stage").orderBy("hour")
    totals = deltas.withColumns(
        {
            name: zeroifnull(F.sum(name).over(cumulative_window))
            for name in _METRICS.names
        }
    )
    return (
        totals.dropna(subset="shown")
        .withColumn("hour_ts", from_epoch_hours(col("hour")))
        .select(*_BOARD.names)
    )
