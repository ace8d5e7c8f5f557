"""Corrections for stored events: misspelled stages, incorrect stage positions and duplicate scans."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    lit,
    ltrim,
    pandas_udf,
    size,
    when,
)

from lotflow.functions.events import get_stage_position
from lotflow.functions.text import normalised
from lotflow.operators.windows import (
    build_ordered_groups,
    count_if_agg,
    join_skewed_lookup,
)
from lotflow.schemas import FIRST_STAGE, LAST_STAGE
from lotflow.sources.scratch import materialise

DOUBLE_SCAN = "double_scan"


def with_corrections(
    events: DataFrame,
    route: DataFrame,
    first_stage: str = FIRST_STAGE,
    last_stage: str = LAST_STAGE,
) -> DataFrame:
    """Add `right_stage`, `right_position`, and the `reasons`, if any, for updating or deleting each event.

    - `stage_name`: the stage is not on the route, but matches exactly one route stage when leading
      spaces and accents are ignored.
    - `stage_position`: the sender's position does not match the corrected stage.
    - `double_scan`: an event with the same lot, corrected stage, status and timestamp was received earlier.
    """
    keyed = events.withColumns(
        {"_lot": normalised("lot_id"), "_stage": normalised("stage")}
    )
    joined = join_skewed_lookup(
        keyed, _map_misspelled_stages(keyed, route), "_stage", spread_by="event_id"
    )
    scans = joined.withColumns(
        {
            "right_stage": coalesce("_name", "stage"),
            "_stage": coalesce("_name", "_stage"),
        }
    )
    position = get_stage_position(
        col("_stage"), normalised(lit(first_stage)), normalised(lit(last_stage))
    )
    reasons = array(
        when(col("_name").isNotNull(), "stage_name"),
        when(col("stage_position") != position, "stage_position"),
        when(col("_earlier") > 0, DOUBLE_SCAN),
    )
    scan_groups = build_ordered_groups(
        scans, ["_lot", "_stage", "status", "event_ts"], ["received_at", "event_id"]
    )
    return scan_groups.before(_earlier=count_if_agg(lit(True))).rows.select(
        *events.columns,
        "right_stage",
        position.alias("right_position"),
        array_compact(reasons).alias("reasons")
    )


def apply_corrections(annotated_events: DataFrame) -> DataFrame:
    """Drop the duplicate scans and apply the stage and position corrections found by `with_corrections`."""
    deduplicated = annotated_events.where(~array_contains("reasons", DOUBLE_SCAN))
    return deduplicated.withColumns(
        {"stage": col("right_stage"), "stage_position": col("right_position")}
    )


def _map_misspelled_stages(events: DataFrame, route: DataFrame) -> DataFrame:
    """Build a lookup from each misspelled `_stage` to its canonical route stage, `_name`."""
    route_stages = route.select(normalised("stage").alias("_stage"))
    candidates = route_stages.groupBy(_strip_accents("_stage").alias("bare")).agg(
        collect_set("_stage").alias("names")
    )
    unknown_stages = (
        events.select("_stage").distinct().join(route_stages, "_stage", "left_anti")
    )
    matched = unknown_stages.withColumn("bare", _strip_accents("_stage")).join(
        candidates.where(size("names") == 1), "bare"
    )
    return materialise(
        matched.select("_stage", col("names")[0].alias("_name")), "stage-names"
    )


def _strip_accents(col_name: str) -> Column:
    """Remove leading spaces and nonspacing marks. Uses a UDF because Spark has no built-in Unicode decomposition."""

    @pandas_udf("string")
    def remove_marks(texts: pd.Series) -> pd.Series:
        decomposed = texts.str.normalize("NFD")
        return decomposed.map(
            lambda text: "".join(
                char for char in text if unicodedata.category(char) != "Mn"
            )
        )

    return ltrim(remove_marks(col_name))
