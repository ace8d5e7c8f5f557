"""Replay a stored table through a streaming job, to rebuild the job's tables or to test it."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lit, timestamp_add
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotflow.functions.clock import month_start, to_epoch_seconds
from lotflow.sources.scratch import create_temporary_folder


def deliveries_by_time(rows: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split `rows` into `count` batches covering equal ranges of `received_at`, aligned to whole seconds."""
    min_second, max_second = rows.agg(
        to_epoch_seconds(F.min("received_at")), to_epoch_seconds(F.max("received_at"))
    ).first()
    if min_second is None:
        return [rows]
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    boundary_seconds = [
        min_second + (max_second + 1 - min_second) * index // count
        for index in range(count + 1)
    ]
    bounds = [
        timestamp_add("SECOND", lit(second), epoch) for second in boundary_seconds
    ]
    received_at = col("received_at")
    return [
        rows.filter((received_at >= lower) & (received_at < upper))
        for lower, upper in zip(bounds, bounds[1:])
    ]


def deliveries_by_month(rows: DataFrame) -> list[DataFrame]:
    """Split `rows` into one batch per calendar month of `received_at`."""
    received_at = col("received_at")
    months = sorted(
        row[0] for row in rows.select(month_start(received_at)).distinct().collect()
    )
    return [
        rows.filter(
            (received_at >= lit(month)) & (received_at < add_months(lit(month), 1))
        )
        for month in months
    ]


class Inbox:
    """A streaming file source backed by a temporary directory. Each delivery is one multi-file micro-batch."""

    def __init__(self, spark: SparkSession, columns: StructType):
        self.spark = spark
        self.columns = columns
        self._folder = create_temporary_folder(spark, "inbox")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def deliver(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._folder.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.columns).parquet(self._folder.path)


def replay(
    rows: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    cut: Callable[[DataFrame], Sequence[DataFrame]] = deliveries_by_time,
) -> None:
    """Split `rows` into batches with `cut`, and run a streaming job after writing each batch to its source.

    `start_query` must start the job on the given stream without a trigger interval. Every run after
    the first resumes from the job's checkpoint.
    """
    with Inbox(rows.sparkSession, rows.schema) as inbox:
        for batch_df in cut(rows):
            inbox.deliver(batch_df)
            start_query(inbox.stream()).awaitTermination()
