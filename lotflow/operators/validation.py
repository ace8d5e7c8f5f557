"""Validation rules for the event table, shared by all ingestion paths.

Unknown codes, negative counts and empty strings are accepted; `reports.quality` flags them later.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from lotflow.functions.arithmetic import any_of
from lotflow.functions.clock import (
    calendar_columns,
    is_storable,
    round_to_storage_precision,
)
from lotflow.functions.events import get_stage_position
from lotflow.functions.text import longer_than
from lotflow.operators.frames import with_column_no_pushdown
from lotflow.schemas import FIRST_STAGE, LAST_STAGE, TEXT_LIMITS


def with_stored_time(df: DataFrame) -> DataFrame:
    """Derive `event_ts` and the calendar columns from `wall_ts`; all are null if it cannot be stored.

    Calendar columns use the unrounded timestamp, so 23:59:59.999 is stored as midnight with hour 23.
    """
    for projection in _stored_time_projections():
        df = df.withColumns(projection)
    return df


@cache
def _stored_time_projections() -> list[dict[str, Column]]:
    wall_ts = col("wall_ts")
    event_ts = col("event_ts")
    return [
        {"event_ts": when(is_storable(wall_ts), round_to_storage_precision(wall_ts))},
        {
            "wall_ts": when(is_storable(event_ts), wall_ts),
            "event_ts": when(is_storable(event_ts), event_ts),
        },
        calendar_columns(wall_ts),
    ]


@cache
def content_fault() -> Column:
    """Return the reject reason for a flattened row, or null if it is valid. Apply `with_stored_time` first."""
    return (
        when(any_of(col(name).isNull() for name in TEXT_LIMITS), "missing_field")
        .when(col("event_ts").isNull(), "bad_timestamp")
        .when(
            any_of(longer_than(name, limit) for name, limit in TEXT_LIMITS.items()),
            "too_long",
        )
    )


def is_valid() -> Column:
    return col("reject_reason").isNull()


def with_stage_position(
    events: DataFrame, first_stage: str = FIRST_STAGE, last_stage: str = LAST_STAGE
) -> DataFrame:
    """Add `stage_position` as a producer does, by exact match on the first and last stage names."""
    return events.withColumn(
        "stage_position", get_stage_position(col("stage"), first_stage, last_stage)
    )


def validate_typed_events(
    events: DataFrame, first_stage: str = FIRST_STAGE, last_stage: str = LAST_STAGE
) -> DataFrame:
    """Add the event columns and a `reject_reason` to a producer's typed events, without a JSON round trip.

    The original row is preserved in the `sent` struct.
    """
    flattened = with_stage_position(
        events.withColumn("sent", struct("*")), first_stage, last_stage
    ).withColumns(
        {
            "operator_id": col("operator_info.operator_id"),
            "operator_name": col("operator_info.operator_name"),
            "wall_ts": col("event_ts"),
        }
    )
    return with_column_no_pushdown(
        with_stored_time(flattened), "reject_reason", content_fault()
    )
