"""Event id deduplication for the consumer, backed by Spark's keyed state store.

The stream counts valid messages per event id, with no watermark or TTL. An id was stored before a
batch if and only if its total count exceeds its count within that batch. Each batch therefore looks up
only its own ids and does not scan stored events, regardless of the size of the history.

Ids stored by other jobs are added to the counts as seeds, which are written when the consumer starts.
Until the state is guaranteed to include them, batches are also checked against those ids directly.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lotflow.jobs.ingest import IdLookup
from lotflow.jobs.restore import get_restore_steps
from lotflow.operators.decoding import decode_valid_events
from lotflow.operators.frames import union_by_name, normalise_columns
from lotflow.operators.increments import Increment
from lotflow.schemas import MESSAGE, TEXT, schema
from lotflow.sources.files import TemporaryFolder
from lotflow.sources.tables import Step, Table
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import is_stream_step

# Stream kind that identifies the consumer's own writes, which need no seeding.
CONSUMER = "consumer"


class SeenIds:
    """Tracks seen event ids under the stream's `checkpoint_dir`, so a new checkpoint is seeded from scratch."""

    def __init__(self, warehouse: Warehouse, checkpoint_dir: str):
        self._warehouse = warehouse
        self._progress_dir = checkpoint_dir
        self._seeds = Table(
            warehouse.spark, f"{checkpoint_dir}/seeds", schema(event_id=TEXT)
        )

    def seed(self) -> None:
        """Append the ids stored by other jobs since the consumer last started to the seed table."""
        for events in self._unseeded():
            self._seeds.append(events, Step("seed", self._warehouse.events.version()))

    def beside(self, messages: DataFrame, zone: str) -> DataFrame:
        """Union the message stream with a count row for each duplicate id in a batch. Requires update output mode."""
        messages = messages.select(
            *(name for name in MESSAGE.names if name in messages.columns)
        )
        incoming_ids = decode_valid_events(
            messages.withColumn("message_id", lit(0)), zone
        ).select("event_id")
        return union_by_name(
            [
                messages,
                _count_by_event_id(incoming_ids.union(self._seeds.follow())).filter(
                    col("sightings") > 1
                ),
            ]
        )

    @contextmanager
    def opened(self, batch_df: DataFrame) -> Iterator[tuple[DataFrame, IdLookup]]:
        """Split a micro-batch from `beside` into its messages and a lookup for ids that are already stored.

        Each action on the batch would update the state again, so it is materialised once for the block.
        """
        spark = self._warehouse.spark
        staging_dir = TemporaryFolder(spark, self._progress_dir, "batch")
        try:
            batch_df.write.mode("append").parquet(staging_dir.path)
            staged_df = spark.read.schema(batch_df.schema).parquet(staging_dir.path)
            duplicate_counts = staged_df.select("event_id", "sightings").filter(
                col("sightings").isNotNull()
            )
            yield staged_df.filter(col("sightings").isNull()).drop(
                *duplicate_counts.columns
            ), partial(self._stored, duplicate_counts)
        finally:
            staging_dir.remove()

    def _stored(self, duplicate_counts: DataFrame, candidates: Increment) -> DataFrame:
        batch_counts = _count_by_event_id(candidates.rows).toDF("event_id", "in_batch")
        counted_ids = (
            duplicate_counts.join(batch_counts, "event_id")
            .filter(col("sightings") > col("in_batch"))
            .select("event_id")
        )
        uncounted_ids = union_by_name([self._recent_seeds(), *self._unseeded()]).select(
            "event_id"
        )
        return counted_ids.union(candidates.narrow(uncounted_ids, "event_id"))

    def _unseeded(self) -> list[DataFrame]:
        """Return any events stored by other jobs since the last seed.

        Fall back to all events if there is no seed yet or those writes have been compacted.
        """
        events_table = self._warehouse.events
        seed_steps = self._seeds.steps()
        steps_since_seed = (
            set(events_table.steps(after=seed_steps[-1].number))
            - set(get_restore_steps(events_table))
            if seed_steps
            else set()
        )
        external_steps = {
            step for step in steps_since_seed if not is_stream_step(step, CONSUMER)
        }
        if not seed_steps or not external_steps <= set(
            events_table.uncompacted_steps()
        ):
            return [self._warehouse.all_events()]
        return [events_table.written_by(*external_steps)] if external_steps else []

    def _recent_seeds(self) -> DataFrame:
        """Return the seeds written since the consumer's last commit, which a replayed batch was planned without."""
        events_table = self._warehouse.events
        consumer_steps = [
            step for step in events_table.steps() if is_stream_step(step, CONSUMER)
        ]
        last_counted_version = (
            events_table.version_before(consumer_steps[-1]) if consumer_steps else 0
        )
        return self._seeds.written_by(
            *(
                seed_step
                for seed_step in self._seeds.steps()
                if seed_step.number > last_counted_version
            )
        )


def _count_by_event_id(events: DataFrame) -> DataFrame:
    return (
        normalise_columns(events, "event_id")
        .groupBy("event_id")
        .agg(count("*").alias("sightings"))
    )
