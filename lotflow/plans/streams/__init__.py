"""Plans that replay a stored table through a streaming job in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotflow.functions.clock import month_start
from lotflow.jobs.migrate import INPUTS
from lotflow.operators.listings import union_summaries
from lotflow.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from lotflow.reports.storage import count_rows_per_day
from lotflow.schemas import MESSAGE, RECEIVED_EVENT
from lotflow.sources.dataset import read_events, read_messages, read_route
from lotflow.sources.scratch import create_scratch_folder
from lotflow.streaming import boards, summaries
from lotflow.streaming.alerts import OverdueStarts
from lotflow.streaming.consumer import start_consumer
from lotflow.streaming.drill import fail_and_restart
from lotflow.streaming.open_work import OpenWork
from lotflow.streaming.replay import (
    Inbox,
    deliveries_by_month,
    deliveries_by_time,
    replay,
)


def consume_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages into an empty warehouse and return all three summaries."""
    warehouse = create_empty_warehouse(spark)
    replay(
        read_messages(spark, data_dir),
        lambda messages: start_consumer(messages, warehouse),
    )
    return union_summaries(
        warehouse.cycles.read(), warehouse.throughput.read(), warehouse.durations.read()
    )


def resume_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a consumer failure and restart on a seeded warehouse and return daily row counts per table."""
    warehouse = create_seeded_warehouse(spark, data_dir, *INPUTS)
    batches = [
        df
        for df in deliveries_by_time(read_messages(spark, data_dir))
        if not df.isEmpty()
    ]
    with Inbox(spark, MESSAGE) as inbox:
        for batch_index, batch in enumerate(batches):
            inbox.deliver(batch)
            start_query = (
                fail_and_restart if batch_index == len(batches) // 2 else start_consumer
            )
            start_query(inbox.stream(), warehouse).awaitTermination()
        # A final restart finds no new messages and writes nothing.
        start_consumer(inbox.stream(), warehouse).awaitTermination()
    return count_rows_per_day(warehouse)


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream, deduplicating by id across all history, and return the event table."""
    warehouse = create_empty_warehouse(spark)
    replay(
        read_messages(spark, data_dir),
        lambda messages: start_consumer(messages, warehouse, refresh=False),
    )
    return warehouse.events.read().select(*RECEIVED_EVENT.names)


def stream_message_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages and rejects by reason for each arrival hour."""
    warehouse = create_empty_warehouse(spark)
    stored_messages = read_messages(spark, data_dir)
    replay(
        stored_messages,
        lambda messages: start_consumer(
            messages, warehouse, refresh=False, monitor=True
        ),
    )
    return warehouse.message_health.read()


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly throughput, updating past hours when late events arrive."""
    warehouse = create_empty_warehouse(spark)
    replay(
        read_events(spark, data_dir),
        lambda events: summaries.start_throughput_stream(events, warehouse),
    )
    return warehouse.throughput.read()


def stream_hourly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly mean durations as starts and finishes arrive in any order."""
    warehouse = create_empty_warehouse(spark)
    replay(
        read_events(spark, data_dir),
        lambda events: summaries.start_durations_stream(events, warehouse),
    )
    return warehouse.durations.read()


def stream_monthly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly mean durations as the underlying hourly means are updated."""
    warehouse = create_empty_warehouse(spark)
    table = summaries.get_monthly_duration_table(
        spark, create_scratch_folder(spark, "monthly")
    )
    replay(
        read_events(spark, data_dir),
        lambda events: summaries.start_monthly_durations_stream(
            events, warehouse, table
        ),
    )
    return table.read()


def stream_lot_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each lot's cycle once, when the lot is first detected as complete."""
    warehouse = create_empty_warehouse(spark)
    replay(
        read_events(spark, data_dir),
        lambda events: summaries.start_cycles_stream(events, warehouse),
    )
    return warehouse.cycles.read()


def stream_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summaries once per arrival month and return the refresh log."""
    warehouse = create_empty_warehouse(spark)
    stored_events = read_events(spark, data_dir)
    replay(
        stored_events,
        lambda events: summaries.start_summaries_stream(events, warehouse),
        cut=deliveries_by_month,
    )
    return warehouse.refresh_log.read().select(
        month_start(col("first_received_at")).alias("batch_month"),
        "summary",
        col("new_events").alias("batch_events"),
        "inserted_rows",
        "changed_rows",
        "total_rows",
    )


def stream_lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard table of each lot's latest stage, status and operator."""
    table = boards.lot_status_table(spark, create_scratch_folder(spark, "lot-status"))
    replay(
        read_events(spark, data_dir),
        lambda events: boards.keep_lot_status(events, table),
    )
    return table.read()


def stream_sliding_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each stage's throughput over a one-hour window that slides every five minutes."""
    table = boards.sliding_throughput_table(
        spark, create_scratch_folder(spark, "sliding")
    )
    replay(
        read_events(spark, data_dir),
        lambda events: boards.keep_sliding_throughput(events, table),
    )
    return table.read()


def stream_overdue_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for starts with no finish within two hours, and clear them when the finish arrives."""
    monitor = OverdueStarts(spark, create_scratch_folder(spark, "overdue"))
    replay(read_events(spark, data_dir), monitor.watch)
    return monitor.alerts.read()


def stream_hourly_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly snapshots of open and unfinished work per route stage, updating them for late scans."""
    tracker = OpenWork(spark, create_scratch_folder(spark, "open-work"))
    route = read_route(spark, data_dir)
    replay(read_events(spark, data_dir), lambda events: tracker.watch(events, route))
    return tracker.board.read()
