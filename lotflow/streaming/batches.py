"""Helpers for processing micro-batches with effectively exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotflow.sources.tables import KeyedTable, Step

_STREAM_JOB_PREFIX = "stream-"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# With changelog checkpointing, each batch persists only its changes and snapshots run in the background.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Step], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
    kind: str = "",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and a step that is stable across replays.

    `kind` lets `is_stream_step` distinguish this stream's steps from those of other streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint. Include the query id so new batches are not skipped as committed.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Step(f"{_STREAM_JOB_PREFIX}{kind}{query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def is_stream_step(step: Step, kind: str = "") -> bool:
    return step.job.startswith(_STREAM_JOB_PREFIX + kind)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
    }
    unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_aggregate_upsert(
    aggregated_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, step: Step) -> None:
        if table.has(step):
            # Spark commits the aggregation state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, step)

    return for_each_batch(
        aggregated_df,
        upsert_batch,
        f"{table.path}/_progress",
        interval,
        output_mode="update",
    )
