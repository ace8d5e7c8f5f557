"""Plans for publishing messages and ingesting them into the event table."""

from pyspark.sql import DataFrame, SparkSession

from lotflow.jobs import ingest, publish
from lotflow.jobs.refresh import refresh_summaries
from lotflow.operators.decoding import message_times, decode_valid_events
from lotflow.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from lotflow.reports.output import build_monthly_overview
from lotflow.schemas import EVENT, RECEIVED_EVENT
from lotflow.sources.dataset import read_messages, read_messages_to_decode, read_table
from lotflow.sources.messages import open_messages
from lotflow.sources.scratch import create_scratch_folder


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into flat, typed events with defaults and calendar columns."""
    return decode_valid_events(
        read_messages_to_decode(spark, data_dir).select("message_id", "body")
    )


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant-local time, stored timestamp and calendar columns derived from each producer timestamp string."""
    return message_times(read_messages_to_decode(spark, data_dir))


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message backlog into the event table and return the appended events."""
    warehouse = create_seeded_warehouse(spark, data_dir, "events")
    load = ingest.ingest_messages(warehouse, read_messages(spark, data_dir))
    return warehouse.events.written_by(load).select(*RECEIVED_EVENT.names)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message backlog and return the quarantined messages with their reject reasons."""
    warehouse = create_seeded_warehouse(spark, data_dir, "events")
    ingest.ingest_messages(warehouse, read_messages(spark, data_dir))
    return warehouse.rejects.read().select("message_id", "body", "reject_reason")


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog, repair and replay the quarantined messages, and return the recovered events."""
    warehouse = create_seeded_warehouse(spark, data_dir, "events")
    ingest.ingest_messages(warehouse, read_messages(spark, data_dir))
    return warehouse.events.written_by(ingest.replay_quarantine(warehouse)).select(
        "message_id", *EVENT.names
    )


def load_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a producer's typed events without a JSON round trip and return the event table."""
    warehouse = create_empty_warehouse(spark)
    ingest.load_typed_events(warehouse, read_table(spark, data_dir, "outbound_events"))
    return warehouse.events.read().select(*EVENT.names)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a producer's events as message files and return the published messages."""
    published = publish.publish_events(
        read_table(spark, data_dir, "outbound_events"),
        create_scratch_folder(spark, "outbox"),
    )
    return published.select("event_id", "stage_position", "wire_time", "body")


def publish_consume_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events, ingest the files, refresh the summaries and return monthly metrics per stage."""
    outbox = create_scratch_folder(spark, "outbox")
    warehouse = create_empty_warehouse(spark)
    publish.publish_events(read_table(spark, data_dir, "outbound_events"), outbox)
    ingest.ingest_messages(warehouse, open_messages(spark, outbox, "lines"))
    refresh_summaries(warehouse)
    return build_monthly_overview(
        warehouse.events.read(), warehouse.throughput.read(), warehouse.durations.read()
    )
