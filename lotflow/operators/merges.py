"""Change sets for merging recomputed aggregates into a stored hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lotflow.functions.text import normalised
from lotflow.schemas import (
    CALENDAR_COLUMNS,
    CHANGE_COLUMN,
    CHANGED,
    CONFIRMED,
    HOUR_KEY,
    INSERTED,
    REMOVED,
)


def build_upsert_changes(
    target: DataFrame, source: DataFrame, metric_col: str
) -> DataFrame:
    """Build one change per source row, which updates `metric_col` for an existing hour or inserts a new hour.

    Stages are matched on their normalised names, and matched rows keep the target's spelling. Target
    rows with no match in the source are left unchanged.
    """
    existing = target.select(
        normalised("stage").alias("stage"),
        *CALENDAR_COLUMNS,
        col("stage").alias("stored_stage"),
        col(metric_col).alias("stored_amount"),
    )
    change_type = (
        when(col("stored_stage").isNull(), INSERTED)
        .when(col("stored_amount").eqNullSafe(col(metric_col)), CONFIRMED)
        .otherwise(CHANGED)
    )
    return source.join(existing, list(HOUR_KEY), "left").select(
        coalesce("stored_stage", "stage").alias("stage"),
        *CALENDAR_COLUMNS,
        metric_col,
        change_type.alias(CHANGE_COLUMN),
    )


def build_overwrite_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Build the changes that make `target` match `source` exactly, deleting hours missing from `source`."""
    changes = target.select(*HOUR_KEY).join(
        source.withColumn(CHANGE_COLUMN, lit(CHANGED)), list(HOUR_KEY), "full"
    )
    return changes.fillna(REMOVED, [CHANGE_COLUMN])
