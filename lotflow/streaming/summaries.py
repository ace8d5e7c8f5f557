"""Streaming summary updates over events that are already validated and deduplicated."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotflow.jobs.refresh import Refresh, update_cycles, refresh_summaries
from lotflow.operators.hourly import (
    hourly_throughput,
    mean_pair_minutes,
    aggregate_monthly_durations,
)
from lotflow.operators.increments import Increment
from lotflow.schemas import INT, LONG, TEXT, schema
from lotflow.sources.tables import KeyedTable, Step
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import for_each_batch, start_aggregate_upsert

_STAGE_MONTH_KEY = ["stage", "event_year", "event_month"]


def get_monthly_duration_table(spark: SparkSession, path: str) -> KeyedTable:
    table_schema = schema(
        stage=TEXT, event_year=INT, event_month=INT, active_hours=LONG, avg_minutes=INT
    )
    return KeyedTable(spark, path, table_schema, _STAGE_MONTH_KEY)


def start_summaries_stream(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Store each micro-batch, refresh all three summaries once, and append to the refresh log."""
    return _start_store_and_refresh(
        lambda step: refresh_summaries(warehouse), events, warehouse, interval
    )


def start_cycles_stream(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each lot's cycle once, as of the second in which the lot became complete.

    Events must arrive in `received_at` order. The state is one row per open lot.
    """

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        update_cycles(warehouse, Increment.of(batch_df), step, each_second=True)

    return for_each_batch(
        events, process_batch, f"{warehouse.cycles.path}/_progress", interval
    )


def start_throughput_stream(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert finished item totals per stage and hour. The state is one sum per stage and hour."""
    return start_aggregate_upsert(
        hourly_throughput(events), warehouse.throughput, interval
    )


def start_durations_stream(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update hourly mean durations, whichever event of a pair arrives first.

    A stream-stream join would produce every pair and cannot feed an aggregation without a watermark,
    so the events are stored and each micro-batch adds its pairs to running totals.
    """
    return _start_store_and_refresh(
        lambda step: Refresh(warehouse).durations(), events, warehouse, interval
    )


def start_monthly_durations_stream(
    events: DataFrame,
    warehouse: Warehouse,
    monthly_table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Like `start_durations_stream`, but also upsert the mean of every month a micro-batch affects."""

    def refresh_monthly_durations(step: Step) -> None:
        refresh = Refresh(warehouse)
        refresh.durations()
        updated_keys = (
            warehouse.hour_totals.written_by(refresh.step)
            .select(*_STAGE_MONTH_KEY)
            .distinct()
        )
        hourly_totals = warehouse.hour_totals.read(
            narrow=lambda df: df.join(updated_keys, _STAGE_MONTH_KEY, "left_semi")
        )
        hourly_means = hourly_totals.withColumn(
            "avg_minutes", mean_pair_minutes()
        ).dropna(subset="avg_minutes")
        monthly_table.upsert(aggregate_monthly_durations(hourly_means), step)

    return _start_store_and_refresh(
        refresh_monthly_durations, events, warehouse, interval
    )


def _start_store_and_refresh(
    refresh_fn: Callable[[Step], object],
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with warehouse.listed_once():
            warehouse.add_events(batch_df, step)
            refresh_fn(step)

    return for_each_batch(
        events, process_batch, f"{warehouse.root}/_progress/events", interval
    )
