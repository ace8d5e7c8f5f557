"""Listings of stored data: the event timeline and the combined summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lotflow.functions.text import normalised
from lotflow.operators.frames import union_by_name
from lotflow.operators.windows import with_row_number
from lotflow.schemas import CALENDAR_COLUMNS, EVENT, HOUR_KEY

# The metric column of each summary table.
AMOUNT_COLUMNS = {
    "cycles": "cycle_minutes",
    "throughput": "total_items",
    "durations": "avg_minutes",
}


def timeline(events: DataFrame) -> DataFrame:
    """Sort and number all events by lot, timestamp, stage and event id. Lot ids sort lexicographically."""
    keyed = events.select(
        *EVENT.names,
        normalised("lot_id").alias("lot_key"),
        normalised("stage").alias("stage_key")
    )
    return with_row_number(
        keyed, ["lot_key", "event_ts", "stage_key", "event_id"], "line_no"
    ).drop("lot_key", "stage_key")


def union_hourly_summaries(throughput: DataFrame, durations: DataFrame) -> DataFrame:
    """Union both hourly tables into rows of summary, stage, calendar columns and amount."""
    combined = union_by_name(
        [
            _with_summary_columns("throughput", throughput),
            _with_summary_columns("durations", durations),
        ]
    )
    return combined.select("summary", *HOUR_KEY, "amount")


def union_summaries(
    cycles: DataFrame, throughput: DataFrame, durations: DataFrame
) -> DataFrame:
    """Union all three summaries into a common schema. `subject` is the lot id or stage as stored."""
    per_lot = _with_summary_columns("cycles", cycles).withColumnRenamed(
        "lot_id", "subject"
    )
    hourly = union_hourly_summaries(throughput, durations).withColumnRenamed(
        "stage", "subject"
    )
    return union_by_name([per_lot, hourly]).select(
        "summary", "subject", *CALENDAR_COLUMNS, "cycle_start", "cycle_end", "amount"
    )


def _with_summary_columns(summary_name: str, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "summary": lit(summary_name),
            "amount": col(AMOUNT_COLUMNS[summary_name]).cast("long"),
        }
    )
