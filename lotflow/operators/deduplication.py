"""Deduplication on the event table's primary key: the first valid event per ID is kept and never overwritten."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from lotflow.functions.text import normalised

ARRIVAL_ORDER = ("received_at", "message_id")


def new_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest-arriving event for each normalised ID that is not already in `existing`.

    Spark also applies the `= 1` filter on the map side, so even a heavily duplicated ID is
    shuffled only once per input partition. The anti-join reuses that shuffle.
    """
    arrival_rank = row_number().over(Window.partitionBy("_id").orderBy(*ARRIVAL_ORDER))
    return (
        incoming.withColumn("_id", normalised("event_id"))
        .withColumn("_arrival", arrival_rank)
        .filter(col("_arrival") == 1)
        .join(existing.select(normalised("event_id").alias("_id")), "_id", "left_anti")
        .select(*incoming.columns)
    )
