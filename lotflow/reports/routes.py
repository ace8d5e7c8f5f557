"""Reports comparing actual lot routes with the planned route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    collect_set,
    count_if,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from lotflow.functions.clock import minutes_between
from lotflow.functions.events import is_finish, is_start, is_start_or_finish
from lotflow.operators.frames import normalise_columns
from lotflow.operators.grids import expand_by_route_step, route_array
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.windows import (
    nearest_non_null_agg,
    build_ordered_groups,
    join_skewed_lookup,
)
from lotflow.sources.scratch import materialise


def with_step_no(events: DataFrame, route: DataFrame) -> DataFrame:
    """Normalise events and add each stage's `step_no`, which is null for stages not on the route."""
    return join_skewed_lookup(
        normalise_columns(events, *LOT_STAGE_KEY),
        normalise_columns(route, "stage"),
        "stage",
        "event_id",
    )


def route_conformance(events: DataFrame, route: DataFrame) -> DataFrame:
    """Return the furthest step, skipped stages, and off-route and backward move counts for each lot with a finish."""
    step_no = col("step_no")
    finishes = with_step_no(events.filter(is_finish()), route)
    lot_groups = build_ordered_groups(
        finishes,
        ["lot_id"],
        ["event_ts", zeroifnull(step_no)],
        spread_ties_by="event_id",
    )
    lot_stats = (
        lot_groups.before(previous_step=nearest_non_null_agg(step_no))
        .rows.groupBy("lot_id")
        .agg(
            F.max(step_no).alias("furthest_step"),
            collect_set(step_no).alias("finished_steps"),
            count_if(step_no.isNull()).alias("off_route"),
            count_if(step_no < col("previous_step")).alias("backward_moves"),
        )
    )

    def was_skipped(route_step: Column) -> Column:
        return (route_step["step_no"] < col("furthest_step")) & ~array_contains(
            "finished_steps", route_step["step_no"]
        )

    violation_count = size("skipped_stages") + col("off_route") + col("backward_moves")
    return (
        lot_stats.withColumn("route", route_array(route))
        .withColumn("skipped_stages", F.filter("route", was_skipped)["stage"])
        .select(
            "lot_id", "furthest_step", "skipped_stages", "off_route", "backward_moves"
        )
        .withColumn("conforms", violation_count == 0)
    )


def route_variants(events: DataFrame) -> DataFrame:
    """Return each distinct stage sequence, ordered by first finish, with its share of lots and median time span."""
    lot_stages = (
        normalise_columns(events, *LOT_STAGE_KEY)
        .groupBy(*LOT_STAGE_KEY)
        .agg(
            F.min(when(is_finish(), col("event_ts"))).alias("first_finish"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    finished_stage = when(
        col("first_finish").isNotNull(), struct("first_finish", "stage")
    )
    lot_routes = (
        lot_stages.groupBy("lot_id")
        .agg(
            sort_array(collect_list(finished_stage))["stage"].alias("stages"),
            minutes_between(F.min("first_ts"), F.max("last_ts")).alias("span"),
        )
        .filter(size("stages") > 0)
        .withColumn("route", array_join("stages", " > "))
    )
    variant_stats = build_histogram(lot_routes, ["route"], "span").agg(
        row_count().alias("lots"), percentile(50).alias("median_span")
    )
    variants = materialise(variant_stats, "route-variants")
    lot_share = col("lots") / variants.agg(F.sum("lots")).scalar()
    return variants.select("route", "lots", lot_share.alias("lot_share"), "median_span")


def route_funnel(events: DataFrame, route: DataFrame) -> DataFrame:
    """Count the lots in each weekly cohort that started, finished or got no further than each route step."""
    step_no = col("step_no")
    lot_progress = (
        with_step_no(events, route)
        .groupBy("lot_id")
        .agg(
            trunc(F.min("event_ts").cast("date"), "week").alias("cohort_week"),
            sort_array(collect_set(when(is_start(), step_no))).alias("started"),
            sort_array(collect_set(when(is_finish(), step_no))).alias("finished"),
            F.max(when(is_start_or_finish(), step_no)).alias("furthest"),
        )
    )
    pattern_counts = lot_progress.groupBy(
        "cohort_week", "started", "finished", "furthest"
    ).count()

    def count_lots_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        expand_by_route_step(pattern_counts, route)
        .groupBy("cohort_week", "stage", step_no)
        .agg(
            F.sum("count").alias("cohort_lots"),
            count_lots_if(array_contains("started", step_no)).alias("started_lots"),
            count_lots_if(array_contains("finished", step_no)).alias("finished_lots"),
            count_lots_if(col("furthest") == step_no).alias("furthest_lots"),
        )
    )
