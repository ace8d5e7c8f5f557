"""Gap filling for reports, so they include stages and periods with no events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    inline,
    left,
    lit,
    sequence,
    sort_array,
    struct,
)

from lotflow.functions.text import normalised

# Length of the ISO date prefix that identifies a period at each grain.
_LABEL_LENGTHS = {
    "day": len("yyyy-MM-dd"),
    "month": len("yyyy-MM"),
    "year": len("yyyy"),
}


def route_array(route: DataFrame) -> Column:
    """Return the planned route as an array of (`step_no`, normalised `stage`) structs, in route order.

    The route is the plant's layout, so it has only a few steps regardless of event volume.
    """
    step = struct("step_no", normalised("stage").alias("stage"))
    return route.agg(sort_array(collect_list(step))).scalar()


def expand_by_route_step(df: DataFrame, route: DataFrame) -> DataFrame:
    """Repeat each row of an aggregated DataFrame for every route step."""
    return df.withColumn("_route", route_array(route)).select(
        *df.columns, inline("_route")
    )


def build_route_hour_grid(events: DataFrame, route: DataFrame) -> DataFrame:
    """Return one row per route step and hour for every date that has an event."""
    dates = events.select("event_date").distinct()
    return expand_by_route_step(dates, route).withColumn(
        "event_hour", explode(sequence(lit(0), lit(23)))
    )


def explode_periods(date_col: Column, *grains: str) -> Column:
    """Explode a date into one (`grain`, `period_label`) row per grain. The "all" grain covers every date."""

    def period_label(grain: str) -> Column:
        return (
            lit(grain)
            if grain == "all"
            else left(date_col.cast("string"), lit(_LABEL_LENGTHS[grain]))
        )

    return inline(
        array(
            *(
                struct(lit(g).alias("grain"), period_label(g).alias("period_label"))
                for g in grains
            )
        )
    )
