"""Event ingestion: route each input row to the event table or to quarantine."""

from collections.abc import Callable
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
)

from lotflow.functions.clock import to_local_time
from lotflow.jobs.restore import restore_lots
from lotflow.operators.decoding import decode_messages, decode_valid_events
from lotflow.operators.deduplication import new_events
from lotflow.operators.frames import cached, repartition_small_input, union_by_name
from lotflow.operators.increments import Increment
from lotflow.operators.validation import is_valid, validate_typed_events
from lotflow.schemas import (
    EVENT,
    FIRST_STAGE,
    LAST_STAGE,
    MESSAGE,
    PLANT_ZONE,
    STORED_EVENT,
)
from lotflow.settings import MAX_BROADCAST_KEYS, MAX_BROADCAST_ROWS
from lotflow.sources.scratch import materialise
from lotflow.sources.tables import Step
from lotflow.sources.warehouse import Warehouse

# Takes candidate events and returns the subset of their `event_id`s that are already stored.
IdLookup = Callable[[Increment], DataFrame]


def ingest_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    zone: str = PLANT_ZONE,
    step: Step | None = None,
) -> Step:
    """Append valid messages with new ids to the event table and quarantine the rest.

    Validation runs before deduplication, so an invalid message does not reserve its id. Reloading the same
    messages stores no events; with the same `step`, it does not quarantine them as duplicates either.
    Returns the step, which can be passed to `Table.written_by` to read the rows from this load.
    """
    step = step or Step(f"load-{uuid4().hex}")
    if not warehouse.rejects.has(step):
        quarantine_rejected_messages(
            warehouse, store_messages(warehouse, messages, zone, step), zone, step
        )
    return step


def store_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    zone: str,
    step: Step,
    lookup: IdLookup | None = None,
) -> DataFrame:
    """Append valid messages with new ids to the event table.

    Returns all messages, with a `message_id` column, for `quarantine_rejected_messages`.
    Without a `lookup`, all stored event ids are scanned, which is suitable for a one-off load.
    """
    messages = _assign_message_ids(warehouse, messages, step)
    if not warehouse.events.has(step):
        message_count = messages.count()
        candidates = decode_valid_events(
            repartition_small_input(messages, "message_id", message_count), zone
        )
        _append_new_events(
            warehouse, Increment.of(candidates, at_most=message_count), step, lookup
        )
    return messages


def quarantine_rejected_messages(
    warehouse: Warehouse, messages: DataFrame, zone: str, step: Step
) -> None:
    """Append the messages that `step` did not store to `rejects`, each with its reject reason."""
    if warehouse.rejects.has(step):
        return
    # Only rejected messages are decoded a second time, so the bodies never need to be cached.
    rejected = _exclude_stored_messages(
        messages, warehouse.events.written_by(step).select("message_id")
    )
    warehouse.rejects.append(
        decode_messages(rejected, zone).fillna("duplicate_id", ["reject_reason"]), step
    )


def load_typed_events(
    warehouse: Warehouse,
    outbound_events: DataFrame,
    first_stage: str = FIRST_STAGE,
    last_stage: str = LAST_STAGE,
    zone: str = PLANT_ZONE,
    step: Step | None = None,
) -> Step:
    """Load a producer's typed events directly, dropping duplicates and setting `received_at` to the current time."""
    step = step or Step(f"load-{uuid4().hex}")
    validation_results = validate_typed_events(outbound_events, first_stage, last_stage)
    valid_events = validation_results.filter(is_valid()).select(
        *EVENT.names,
        to_local_time(current_timestamp(), zone).alias("received_at"),
        lit(None).cast("long").alias("message_id"),
    )
    _append_new_events(
        warehouse, Increment.of(valid_events, at_most=outbound_events.count()), step
    )
    warehouse.typed_rejects.append(
        validation_results.filter(~is_valid()).select("sent.*", "reject_reason"), step
    )
    return step


def replay_quarantine(warehouse: Warehouse, zone: str = PLANT_ZONE) -> Step:
    """Store quarantined messages that are valid after repair, and remove them from quarantine.

    See `decode_messages` for the repairs. A message whose id has since been stored remains quarantined.
    """
    version = warehouse.rejects.version()
    step = Step("replay", version)
    rejects = warehouse.rejects.read(version)
    is_retryable = col("reject_reason").isin("bad_type", "bad_timestamp")
    retryable = rejects.filter(is_retryable).withColumnRenamed(
        "reject_reason", "first_reason"
    )
    _append_new_events(
        warehouse,
        Increment.of(
            decode_valid_events(retryable, zone, repair=True), at_most=retryable.count()
        ),
        step,
    )

    recovered = warehouse.events.written_by(step)
    if not recovered.isEmpty():
        # Message ids are not unique across loads, so join on all event columns.
        unrecovered = decode_messages(retryable, zone, repair=True).join(
            recovered, STORED_EVENT.names, "left_anti"
        )
        remaining_rejects = unrecovered.select(
            *MESSAGE.names, col("first_reason").alias("reject_reason")
        )
        warehouse.rejects.rewrite(
            remaining_rejects.unionByName(rejects.filter(~is_retryable)), covers=version
        )
    return step


def _assign_message_ids(
    warehouse: Warehouse, messages: DataFrame, step: Step
) -> DataFrame:
    """Add a `message_id` column if it is missing. Generated ids are persisted so they are stable across retries."""
    if "message_id" in messages.columns:
        return messages.select(*MESSAGE.names)
    warehouse.landed.append(
        messages.withColumn("message_id", monotonically_increasing_id()), step
    )
    return warehouse.landed.written_by(step)


def _exclude_stored_messages(messages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Anti-join on `message_id`, shuffling bodies only if neither the stored nor the rejected ids can be broadcast."""
    spark = messages.sparkSession
    if stored_ids.count() <= MAX_BROADCAST_ROWS.value(spark):
        return messages.join(broadcast(stored_ids), "message_id", "left_anti")
    rejected_ids = materialise(
        messages.select("message_id").join(stored_ids, "message_id", "left_anti"),
        "left-out",
    )
    if rejected_ids.count() <= MAX_BROADCAST_KEYS.value(spark):
        rejected_ids = broadcast(rejected_ids)
    return union_by_name(
        [
            messages.join(rejected_ids, "message_id", "left_semi"),
            messages.filter(isnull("message_id")),
        ]
    )


def _append_new_events(
    warehouse: Warehouse,
    candidates: Increment,
    step: Step,
    lookup: IdLookup | None = None,
) -> None:
    """Append candidates whose ids are in neither the live table nor the archive, restoring their archived lots first."""
    with cached(candidates.rows) as candidates_df, ExitStack() as cache_stack:
        # Populate the cache up front so the stored-id lookup and the write do not both compute it.
        candidates_df.count()
        new_df = new_events(
            candidates_df,
            (
                lookup(candidates)
                if lookup
                else _scan_stored_event_ids(warehouse, candidates)
            ),
        )
        if warehouse.archive.version():
            restore_lots(
                warehouse, Increment.of(cache_stack.enter_context(cached(new_df)))
            )
        warehouse.events.append(new_df, step)


def _scan_stored_event_ids(warehouse: Warehouse, candidates: Increment) -> DataFrame:
    def filter_by_ids(events: DataFrame) -> DataFrame:
        return candidates.narrow(events, "event_id")

    stored_events = [
        filter_by_ids(warehouse.events.read()),
        warehouse.archive.read(narrow=filter_by_ids),
    ]
    return union_by_name(stored_events).select("event_id")
