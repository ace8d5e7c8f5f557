"""Live shop-floor dashboard tables, maintained by upserting streaming aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from lotflow.functions.events import is_finish
from lotflow.operators.cycles import lot_status
from lotflow.operators.frames import normalise_columns
from lotflow.schemas import INT, LONG, TEXT, TIME, schema
from lotflow.sources.tables import KeyedTable
from lotflow.streaming.batches import start_aggregate_upsert, state_on_disk


def lot_status_table(spark: SparkSession, path: str) -> KeyedTable:
    table_schema = schema(
        lot_id=TEXT,
        last_stage=TEXT,
        last_status=INT,
        last_operator_id=TEXT,
        last_item_count=INT,
        last_ts=TIME,
        events=LONG,
        completed=BooleanType(),
    )
    return KeyedTable(spark, path, table_schema, ["lot_id"])


def keep_lot_status(
    events: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain each lot's latest event by event time. A late-arriving older event does not overwrite it.

    State is never evicted, so it grows with the number of lots.
    """
    with state_on_disk(events.sparkSession):
        return start_aggregate_upsert(lot_status(events), table, interval)


def sliding_throughput_table(spark: SparkSession, path: str) -> KeyedTable:
    table_schema = schema(
        stage=TEXT, window_start=TIME, window_end=TIME, finishes=LONG, total_items=LONG
    )
    return KeyedTable(spark, path, table_schema, ["stage", "window_start"])


def keep_sliding_throughput(
    events: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    length: str = "60 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain finish counts and item totals per stage over sliding windows of local event time."""
    windowed_throughput = (
        normalise_columns(events.filter(is_finish()), "stage")
        .groupBy("stage", window("event_ts", length, slide))
        .agg(count("*").alias("finishes"), F.sum("item_count").alias("total_items"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return start_aggregate_upsert(windowed_throughput, table, interval)
