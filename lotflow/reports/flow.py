"""Production flow reports: work in progress, queues, rework and item losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from lotflow.functions.clock import (
    at_hour,
    to_epoch_hours,
    to_epoch_minutes,
    minutes,
    minutes_between,
    month_start,
    ceil_to_epoch_hours,
)
from lotflow.functions.events import (
    is_cycle_end,
    status_sort_key,
    is_finish,
    is_restart,
    is_start,
    is_start_or_finish,
)
from lotflow.operators.cycles import cycle_spans
from lotflow.operators.frames import union_by_name, normalise_columns
from lotflow.operators.grids import route_array, build_route_hour_grid
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.visits import visits
from lotflow.operators.windows import nearest_non_null_agg, build_ordered_groups
from lotflow.schemas import ABANDONED_AFTER_MINUTES, FINISH


def with_previous_scan(events: DataFrame, *columns: str) -> DataFrame:
    """Return start and finish scans with a `previous` struct of `columns` from the lot's preceding start or finish."""
    scans = normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
    scans_by_lot = build_ordered_groups(
        scans, ["lot_id"], ["event_ts", status_sort_key(), "event_id"]
    )
    return scans_by_lot.before(previous=nearest_non_null_agg(struct(*columns))).rows


def item_count_changes(events: DataFrame) -> DataFrame:
    """Return scans whose item count differs from the lot's previous scan."""
    item_change = col("item_count").cast("long") - col("previous.item_count")
    return (
        with_previous_scan(events, "stage", "item_count")
        .filter(item_change != 0)
        .select(
            "event_id",
            *LOT_STAGE_KEY,
            "item_count",
            col("previous.stage").alias("previous_stage"),
            col("previous.item_count").alias("previous_count"),
            item_change.alias("item_change"),
        )
    )


def handoffs(events: DataFrame) -> DataFrame:
    """Return starts that directly follow a finish of the same lot, with its stage, time and items in `previous`."""
    scans = with_previous_scan(events, "stage", "status", "event_ts", "item_count")
    return scans.filter(is_start() & (col("previous.status") == FINISH))


def stage_handoffs(events: DataFrame) -> DataFrame:
    """Compute handoff frequency and wait time percentiles for each stage-to-stage transition."""
    transitions = handoffs(events).withColumns(
        {"from_stage": col("previous.stage"), "to_stage": col("stage")}
    )
    stats = build_histogram(
        transitions,
        ["from_stage", "to_stage"],
        minutes_between("previous.event_ts", "event_ts"),
    ).agg(
        row_count().alias("handoffs"),
        percentile(50).alias("p50_wait"),
        percentile(90).alias("p90_wait"),
    )
    share = col("handoffs") / F.sum("handoffs").over(Window.partitionBy("from_stage"))
    return stats.select(
        "from_stage",
        "to_stage",
        "handoffs",
        share.alias("handoff_share"),
        "p50_wait",
        "p90_wait",
    )


def compute_work_in_progress(events: DataFrame, route: DataFrame) -> DataFrame:
    """Count the open visits, lots and items in every route stage at each hour boundary."""
    return count_open_spans_per_hour(
        visits(events), build_route_hour_grid(events, route)
    ).toDF("stage", "hour_ts", "open_visits", "open_lots", "open_items")


def compute_stage_queues(
    events: DataFrame, route: DataFrame, timeout_minutes: int = ABANDONED_AFTER_MINUTES
) -> DataFrame:
    """Count the lots and items queued for every route stage at each hour boundary.

    Between a finish and the start that directly follows it, a lot is queued for that start's stage. If no
    scan has followed yet, it is queued for the next route stage up to the latest arrival time, unless the
    finish ended its cycle. Such open waits are treated as abandoned and no longer counted after
    `timeout_minutes`. Item counts come from the finish event.
    """
    wait_bounds = col("previous.event_ts").alias("start_ts"), col("event_ts").alias(
        "finish_ts"
    )
    closed_waits = handoffs(events).select(
        *LOT_STAGE_KEY, "previous.item_count", *wait_bounds
    )
    waits = union_by_name(
        [closed_waits, _get_open_waits(events, route, timeout_minutes)]
    )
    return count_open_spans_per_hour(
        waits, build_route_hour_grid(events, route)
    ).select(
        "stage",
        "hour_ts",
        col("lots").alias("waiting_lots"),
        col("items").alias("waiting_items"),
    )


def _get_open_waits(
    events: DataFrame, route: DataFrame, timeout_minutes: int
) -> DataFrame:
    awaits_next_stage = (is_finish() & ~is_cycle_end()).alias("goes_on")
    scan = struct(
        col("event_ts").alias("start_ts"),
        status_sort_key(),
        "event_id",
        "stage",
        "item_count",
        awaits_next_stage,
    )
    stages = col("route.stage")
    wait_end = least(
        col("now") + expr("INTERVAL 1 MICROSECOND"),
        col("start_ts") + minutes(timeout_minutes),
    )
    return (
        normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
        .groupBy("lot_id")
        .agg(F.max(scan).alias("last"))
        .filter("last.goes_on")
        .select("lot_id", "last.stage", "last.item_count", "last.start_ts")
        .withColumns(
            {
                "route": route_array(route),
                "now": events.agg(F.max("received_at")).scalar(),
            }
        )
        .withColumn(
            "stage",
            get(stages, nullifzero(array_position(stages, col("stage"))).cast("int")),
        )
        .withColumn("finish_ts", wait_end)
        .filter(col("stage").isNotNull() & (col("start_ts") < col("finish_ts")))
    )


def count_open_spans_per_hour(spans: DataFrame, grid: DataFrame) -> DataFrame:
    """Count the `spans`, `lots` and `items` with `start_ts <= hour < finish_ts` for each stage and hour of `grid`.

    Each span becomes one positive and one negative delta, regardless of its length. Deltas are
    pre-aggregated per lot and hour, so the running sums process at most one row per hour.
    """

    def build_delta(ts_column: str, sign: int) -> Column:
        item_delta = col("item_count").cast("long") * sign
        return struct(
            ceil_to_epoch_hours(ts_column).alias("hour"),
            lit(sign).alias("spans"),
            item_delta.alias("items"),
        )

    def sum_by_hour(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
        return df.groupBy(*keys, "hour").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    deltas = spans.select(
        *LOT_STAGE_KEY,
        inline(array(build_delta("start_ts", 1), build_delta("finish_ts", -1))),
    )
    open_span_count = F.sum("spans").over(
        Window.partitionBy(*LOT_STAGE_KEY).orderBy("hour")
    )
    lot_deltas = (
        sum_by_hour(deltas, list(LOT_STAGE_KEY), ["spans", "items"])
        .withColumn("level", open_span_count)
        .withColumn(
            "lots",
            (col("level") > 0).cast("int") - (col("level") > col("spans")).cast("int"),
        )
    )

    measures = ["spans", "lots", "items"]
    hours = grid.select(
        "stage", at_hour(col("event_date"), col("event_hour")).alias("hour_ts")
    )
    running_window = Window.partitionBy("stage").orderBy("hour")
    return (
        union_by_name(
            [
                sum_by_hour(lot_deltas, ["stage"], measures),
                hours.withColumn("hour", to_epoch_hours("hour_ts")),
            ]
        )
        .select(
            "stage",
            "hour_ts",
            *(
                zeroifnull(F.sum(name).over(running_window)).alias(name)
                for name in measures
            ),
        )
        .filter(col("hour_ts").isNotNull())
    )


def compute_flow_efficiency(events: DataFrame) -> DataFrame:
    """Split each positive cycle time into the minutes covered by a visit and the minutes spent waiting."""
    # Only the longest of the visits starting in the same minute matters, so each lot has at most one
    # interval per calendar minute.
    intervals = (
        visits(events)
        .groupBy("lot_id", to_epoch_minutes("start_ts").alias("begin"))
        .agg(to_epoch_minutes(F.max("finish_ts")).alias("end"))
    )
    preceding_window = (
        Window.partitionBy("lot_id")
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = intervals.withColumn(
        "begin", greatest("begin", F.max("end").over(preceding_window))
    )

    overlap = least("end", to_epoch_minutes("cycle_end")) - greatest(
        "begin", to_epoch_minutes("cycle_start")
    )
    cycle_minutes = col("cycle_minutes")
    worked_minutes = col("worked_minutes")
    return (
        cycle_spans(events)
        .filter(cycle_minutes > 0)
        .join(disjoint_intervals, "lot_id", "left")
        .groupBy("lot_id", cycle_minutes)
        .agg(
            F.sum(
                when(col("end").isNotNull() & (overlap > 0), overlap).otherwise(0)
            ).alias("worked_minutes")
        )
        .withColumns(
            {
                "waiting_minutes": cycle_minutes - worked_minutes,
                "efficiency": worked_minutes / cycle_minutes,
            }
        )
    )


def compute_stage_outcomes(events: DataFrame) -> DataFrame:
    """Return `first_finish`, `restarts` and a `reworked` flag for each lot and stage it finished.

    Rework requires finishes at two different timestamps, so a duplicate scan does not count as rework.
    """
    finish_time = when(is_finish(), col("event_ts"))
    return (
        normalise_columns(events.filter(is_finish() | is_restart()), *LOT_STAGE_KEY)
        .groupBy(*LOT_STAGE_KEY)
        .agg(
            F.min(finish_time).alias("first_finish"),
            (F.max(finish_time) > F.min(finish_time)).alias("reworked"),
            count_if(is_restart()).alias("restarts"),
        )
        .filter(col("first_finish").isNotNull())
    )


def stage_rework(events: DataFrame) -> DataFrame:
    """Compute rework, restarts and first-pass yield by stage and month of each lot's first finish in that stage."""
    is_reworked = col("reworked")
    is_restarted = col("restarts") > 0
    return (
        compute_stage_outcomes(events)
        .groupBy("stage", month_start(col("first_finish")).alias("finish_month"))
        .agg(
            count("*").alias("lots"),
            count_if(is_reworked).alias("reworked_lots"),
            count_if(is_restarted).alias("restarted_lots"),
            F.sum("restarts").alias("restarts"),
            (count_if(~is_reworked & ~is_restarted) / count("*")).alias(
                "first_pass_yield"
            ),
        )
    )
