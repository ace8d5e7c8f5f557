"""Data quality checks for events and stored summaries."""

from pyspark.sql import DataFrame, SparkSession

from lotflow.operators.decoding import decode_valid_events
from lotflow.reports import quality, revisions
from lotflow.sources.dataset import read_events, read_messages_to_decode, read_table
from lotflow.sources.scratch import materialise


def relabel_stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose reported stage position does not match the stage name."""
    return quality.find_mislabelled_positions(read_events(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, distinguishing harmless redeliveries from conflicting payloads that are dropped."""
    decoded_events = materialise(
        decode_valid_events(read_messages_to_decode(spark, data_dir)), "decoded"
    )
    return quality.find_duplicate_ids(decoded_events, read_events(spark, data_dir))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift that causes no rejects: keys the decoder ignores and integers it defaults to 0."""
    return quality.detect_schema_drift(read_messages_to_decode(spark, data_dir))


def key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots, stages and operators with multiple spellings that normalise to the same key."""
    return quality.key_spellings(read_events(spark, data_dir))


def audit_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored events for suspicious codes, counts, keys or timestamps."""
    return quality.audit_events(read_events(spark, data_dir))


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaired starts and finishes, which are excluded from the durations."""
    return quality.unmatched_events(read_events(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag and out-of-order events by day."""
    return quality.compute_arrival_lags(read_events(spark, data_dir))


def late_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of hourly aggregates revised by late events."""
    return revisions.late_event_revisions(read_events(spark, data_dir))


def reconcile_hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, missing and orphaned rows in the stored hourly tables."""
    stored_summaries = [
        read_table(spark, data_dir, name)
        for name in ("stored_throughput", "stored_durations")
    ]
    return revisions.reconcile_hourly(read_events(spark, data_dir), *stored_summaries)


def frozen_cycle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose write-once cycle no longer matches their full event history."""
    return revisions.frozen_cycle_drift(read_events(spark, data_dir))
