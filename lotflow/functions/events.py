"""Predicates and labels derived from event columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from lotflow.schemas import FINISH, FIRST, LAST, MIDDLE, RESTART, START


def is_start() -> Column:
    return col("status") == START


def is_finish() -> Column:
    return col("status") == FINISH


def is_restart() -> Column:
    return col("status") == RESTART


def is_start_or_finish() -> Column:
    return col("status").isin(START, FINISH)


def is_cycle_start() -> Column:
    """Match start events that the producer labelled as belonging to the first stage."""
    return is_start() & (col("stage_position") == FIRST)


def is_cycle_end() -> Column:
    """Match finish events that the producer labelled as belonging to the last stage."""
    return is_finish() & (col("stage_position") == LAST)


def status_sort_key() -> Column:
    """Return the tie-breaker for events with the same timestamp: finishes, then restarts, then starts."""
    return when(is_finish(), 0).when(is_start(), 2).otherwise(1)


def get_stage_position(
    stage: Column, first_stage: Column | str, last_stage: Column | str
) -> Column:
    """Map a stage name to its `stage_position`. Anything but the first or last stage, including null, is `MIDDLE`."""
    return (
        when(stage == first_stage, FIRST)
        .when(stage == last_stage, LAST)
        .otherwise(MIDDLE)
    )
