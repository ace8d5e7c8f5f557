"""Streaming consumer that ingests raw messages as events and refreshes the summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotflow.jobs.concurrency import run_concurrently
from lotflow.jobs.health import record_health
from lotflow.jobs.ingest import quarantine_rejected_messages, store_messages
from lotflow.jobs.refresh import refresh_summaries
from lotflow.schemas import PLANT_ZONE
from lotflow.sources.tables import Step
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import for_each_batch, is_stream_step, state_on_disk
from lotflow.streaming.seen_ids import CONSUMER, SeenIds


def start_consumer(
    messages: DataFrame,
    warehouse: Warehouse,
    zone: str = PLANT_ZONE,
    interval: str | None = None,
    *,
    refresh: bool = True,
    monitor: bool = False,
) -> StreamingQuery:
    """Ingest each micro-batch of messages, quarantine rejected ones, and refresh the summaries.

    Cycles are computed as if a refresh had run at the end of every second of `received_at`, so the
    trigger interval affects only data freshness. Each refresh records its writes in `refresh_log`.
    Duplicate ids are detected using streaming state, without scanning stored events; see `SeenIds`.

    Disable `refresh` to schedule refreshes separately. Enable `monitor` to also update `message_health`.
    """
    # Summarise events loaded while the consumer was stopped before processing any messages. Events
    # from an interrupted batch are summarised when that batch is replayed.
    steps = warehouse.events.steps()
    if refresh and steps and not is_stream_step(steps[-1]):
        refresh_summaries(warehouse)

    checkpoint_dir = f"{warehouse.root}/_progress/messages"
    seen_ids = SeenIds(warehouse, checkpoint_dir)
    seen_ids.seed()

    def record_rejects_and_health(messages_with_ids: DataFrame, step: Step) -> None:
        quarantine_rejected_messages(warehouse, messages_with_ids, zone, step)
        if monitor:
            record_health(warehouse, step)

    def refresh_if_enabled() -> None:
        if refresh:
            refresh_summaries(warehouse, each_second=True)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with seen_ids.opened(batch_df) as (
            batch_messages,
            id_lookup,
        ), warehouse.listed_once():
            # A batch may contain only seed ids and no messages.
            if not batch_messages.isEmpty():
                messages_with_ids = store_messages(
                    warehouse, batch_messages, zone, step, id_lookup
                )
                run_concurrently(
                    warehouse.spark,
                    lambda: record_rejects_and_health(messages_with_ids, step),
                    refresh_if_enabled,
                )

    with state_on_disk(messages.sparkSession):
        return for_each_batch(
            seen_ids.beside(messages, zone),
            process_batch,
            checkpoint_dir,
            interval,
            "update",
            CONSUMER,
        )
