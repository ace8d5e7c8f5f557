"""Alerts for start events that have no matching finish by their deadline.

Deadlines are evaluated against stream time, the maximum `received_at` so far. Replaying history
therefore raises the same alerts as live processing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lotflow.functions.clock import minutes
from lotflow.functions.events import is_finish, is_start, is_start_or_finish
from lotflow.operators.frames import (
    cached,
    rebalance_for_write,
    union_by_name,
    normalise_columns,
)
from lotflow.operators.increments import Increment
from lotflow.operators.pairs import LOT_STAGE_KEY, group_by_lot_stage
from lotflow.operators.windows import min_agg
from lotflow.schemas import CHANGE_COLUMN, FINISH, REMOVED, START, TEXT, TIME, schema
from lotflow.sources.tables import KeyedTable, Step
from lotflow.streaming.batches import for_each_batch

_TRACKED_START = schema(
    event_id=TEXT, lot_id=TEXT, stage=TEXT, start_ts=TIME, due_at=TIME
)


class OverdueStarts:
    """Maintains the `alerts` table and its supporting state.

    A start matches any finish for the same lot and stage with a later event time, even if the finish
    was received first. A start still unmatched at `due_at` raises an alert; the first matching finish
    to arrive sets the alert's `cleared_at`.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_minutes: int = 120):
        self.root = root
        self.allowed_minutes = allowed_minutes
        self.alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            schema(_TRACKED_START, cleared_at=TIME),
            ["event_id"],
        )
        # Unmatched starts that are not due yet, so this state is bounded by `allowed_minutes`.
        self._waiting = KeyedTable(
            spark, f"{root}/waiting", _TRACKED_START, ["event_id"]
        )
        self._last_finishes = KeyedTable(
            spark,
            f"{root}/last_finishes",
            schema(lot_id=TEXT, stage=TEXT, event_ts=TIME, received_at=TIME),
            LOT_STAGE_KEY,
        )

    def watch(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the alerting query. Events must arrive in `received_at` order."""
        normalised_events = normalise_columns(
            events.select(
                "event_id", *LOT_STAGE_KEY, "status", "event_ts", "received_at"
            ),
            *LOT_STAGE_KEY,
        )
        return for_each_batch(
            normalised_events, self.advance, f"{self.root}/_progress", interval
        )

    def advance(self, batch_df: DataFrame, step: Step) -> None:
        """Raise and clear alerts for one micro-batch of normalised events."""
        due_at = col("received_at") + minutes(self.allowed_minutes)
        increment = Increment.of(
            batch_df.filter(is_start_or_finish()).withColumns(
                {"due_at": due_at, "known_as": lit("new")}
            )
        )
        stream_time = batch_df.agg(F.max("received_at")).scalar()

        with (
            cached(
                union_by_name([increment.rows, *self._remembered(increment, step)])
            ) as scans,
            cached(_with_overdue_status(scans, stream_time)) as starts,
        ):
            prior_state = col("known_as")
            is_matched = col("cleared_at").isNotNull()
            is_overdue = col("overdue")
            self.alerts.upsert(
                rebalance_for_write(
                    starts.filter(
                        is_overdue & ((prior_state != "alerted") | is_matched)
                    )
                ),
                step,
            )

            is_done_waiting = is_matched | is_overdue
            waiting_changes = starts.filter(
                when(is_done_waiting, prior_state == "waiting").otherwise(
                    prior_state == "new"
                )
            )
            self._waiting.upsert(
                rebalance_for_write(waiting_changes).withColumn(
                    CHANGE_COLUMN, when(is_done_waiting, REMOVED)
                ),
                step,
            )

            # The maxima may come from different rows: any past `received_at` meets every future start's deadline.
            max_timestamps = [
                F.max(name).alias(name) for name in ("event_ts", "received_at")
            ]
            self._last_finishes.upsert(
                scans.filter(is_finish()).groupBy(*LOT_STAGE_KEY).agg(*max_timestamps),
                step,
            )

    def _remembered(self, increment: Increment, step: Step) -> list[DataFrame]:
        """Load the earlier starts and finishes relevant to this batch, from the state preceding `step`."""

        def read_affected_state(table: KeyedTable) -> DataFrame:
            return table.read(
                table.version_before(step),
                narrow=lambda df: increment.narrow(df, *LOT_STAGE_KEY),
            )

        def to_start_events(df: DataFrame, prior_state: str) -> DataFrame:
            starts = df.select(*_TRACKED_START.names).withColumnRenamed(
                "start_ts", "event_ts"
            )
            return starts.withColumns(
                {"status": lit(START), "known_as": lit(prior_state)}
            )

        return [
            to_start_events(
                self._waiting.read(self._waiting.version_before(step)), "waiting"
            ),
            to_start_events(
                read_affected_state(self.alerts).filter(col("cleared_at").isNull()),
                "alerted",
            ),
            read_affected_state(self._last_finishes).withColumn("status", lit(FINISH)),
        ]


def _with_overdue_status(scans: DataFrame, stream_time: Column) -> DataFrame:
    """Return starts with the earliest arrival time of a matching finish and an `overdue` flag as of `stream_time`."""
    with_cleared_at = group_by_lot_stage(scans).after(
        cleared_at=min_agg(when(is_finish(), col("received_at")))
    )
    starts = with_cleared_at.rows.filter(is_start()).withColumnRenamed(
        "event_ts", "start_ts"
    )
    return starts.withColumn(
        "overdue", col("due_at") < coalesce("cleared_at", stream_time)
    )
