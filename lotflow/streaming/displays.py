"""Dashboard and alert queries, sourced from the stored events to stay consistent with the summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotflow.sources.tables import KeyedTable
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming import boards
from lotflow.streaming.alerts import OverdueStarts
from lotflow.streaming.batches import state_on_disk
from lotflow.streaming.open_work import OpenWork

DISPLAYS = ("lots", "output", "overdue", "work")


def read_event_stream(warehouse: Warehouse) -> DataFrame:
    """Stream ingested events, deduplicated by id. Duplicates occur only when a failed write was retried."""
    return warehouse.events.follow().dropDuplicates(["event_id"])


def get_display_table(spark: SparkSession, display: str, path: str) -> KeyedTable:
    if display == "overdue":
        return OverdueStarts(spark, path).alerts
    if display == "work":
        return OpenWork(spark, path).board
    return {"lots": boards.lot_status_table, "output": boards.sliding_throughput_table}[
        display
    ](spark, path)


def start_display(
    display: str,
    warehouse: Warehouse,
    path: str,
    interval: str | None = None,
    route: DataFrame | None = None,
) -> StreamingQuery:
    """Start the query that maintains one of `DISPLAYS` under `path`. Only "work" requires the planned `route`."""
    spark = warehouse.spark
    events = read_event_stream(warehouse)
    with state_on_disk(spark):
        if display == "overdue":
            return OverdueStarts(spark, path).watch(events, interval)
        if display == "work":
            return OpenWork(spark, path).watch(events, route, interval)
        start_query = {
            "lots": boards.keep_lot_status,
            "output": boards.keep_sliding_throughput,
        }[display]
        return start_query(events, get_display_table(spark, display, path), interval)
