"""Start-finish pair aggregates, used to compute hourly durations.

Every start pairs with every strictly later finish of its lot and stage, so start, finish, start,
finish yields three pairs. The count grows quadratically for a reused lot id, so pairs are never
materialised: a start at minute `s` followed by `n` finishes whose minutes sum to `t` has `n` pairs
totalling `t - n * s` minutes, where `n` and `t` are running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from lotflow.functions.arithmetic import exact_weighted_sum
from lotflow.functions.clock import to_epoch_minutes
from lotflow.functions.events import (
    status_sort_key,
    is_finish,
    is_start,
    is_start_or_finish,
)
from lotflow.operators.frames import normalise_columns
from lotflow.operators.windows import (
    MergeableAggregate,
    OrderedGroups,
    max_agg,
    min_agg,
    build_ordered_groups,
    count_if_agg,
    total,
)
from lotflow.schemas import HOUR_KEY, WIDE_DECIMAL

LOT_STAGE_KEY = ("lot_id", "stage")


def group_by_lot_stage(events: DataFrame, chained: bool = False) -> OrderedGroups:
    """Group normalised events by lot and stage, ordered so that a finish follows a start only if strictly later."""
    return build_ordered_groups(
        events,
        LOT_STAGE_KEY,
        ["event_ts", status_sort_key()],
        spread_ties_by="event_id",
        chained=chained,
    )


def to_weighted_scans(events: DataFrame) -> DataFrame:
    """Convert start and finish events to weighted rows.

    A row represents `weight` events whose offsets from its `event_ts` sum to `extra_minutes`. Here
    each row is one event with no offset; an incremental refresh pre-aggregates historical events.
    """
    scans = normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
    return scans.withColumns({"weight": lit(1), "extra_minutes": lit(0)})


def aggregate_pair_totals(
    weighted_scans: DataFrame, marked: Column | None = None
) -> DataFrame:
    """Compute `pairs` and total `pair_minutes` for each stage and start hour that has a pair.

    `weighted_scans` is the output of `to_weighted_scans`. With a `marked` condition, `marked_pairs` and
    `marked_pair_minutes` give the same totals for the pairs in which either event satisfies it.
    """
    weight = col("weight")
    extra_minutes = col("extra_minutes")
    epoch_minute = to_epoch_minutes("event_ts")

    def build_finish_aggs(
        condition: Column, prefix: str
    ) -> dict[str, MergeableAggregate]:
        metrics = {
            "finishes": weight,
            "finish_minutes": weight * epoch_minute + extra_minutes,
        }
        return {
            prefix + name: total(when(condition, metric))
            for name, metric in metrics.items()
        }

    def build_pair_aggs(
        finish_count: Column, finish_minutes: Column, prefix: str
    ) -> list[Column]:
        start_offset = zeroifnull(
            F.sum(
                when(extra_minutes > 0, finish_count.cast(WIDE_DECIMAL) * extra_minutes)
            )
        )
        pair_minutes = (
            exact_weighted_sum(finish_minutes - finish_count * epoch_minute, weight)
            - start_offset
        )
        return [
            exact_weighted_sum(finish_count, weight).alias(f"{prefix}pairs"),
            pair_minutes.alias(f"{prefix}pair_minutes"),
        ]

    finish_aggs = build_finish_aggs(is_finish(), "")
    pair_aggs = build_pair_aggs(col("finishes"), col("finish_minutes"), "")
    if marked is not None:
        # A marked start counts all later finishes; an unmarked start counts only the marked ones.
        finish_totals = [
            when(marked, col(name)).otherwise(col(f"marked_{name}"))
            for name in finish_aggs
        ]
        finish_aggs |= build_finish_aggs(is_finish() & marked, "marked_")
        pair_aggs += build_pair_aggs(*finish_totals, "marked_")
    paired_starts = (
        group_by_lot_stage(weighted_scans)
        .after(**finish_aggs)
        .rows.filter(is_start() & (col("finishes") > 0))
    )
    return paired_starts.groupBy(*HOUR_KEY).agg(*pair_aggs)


def aggregate_pairs_per_start(events: DataFrame) -> DataFrame:
    """Return the pair count and the total, minimum and maximum duration for each start that has a pair."""
    epoch_minute = to_epoch_minutes("event_ts")
    finish_minute = when(is_finish(), epoch_minute)
    return (
        group_by_lot_stage(to_weighted_scans(events))
        .after(
            pairs=count_if_agg(is_finish()),
            finish_minutes=total(finish_minute),
            first_finish=min_agg(finish_minute),
            last_finish=max_agg(finish_minute),
        )
        .rows.filter(is_start() & (col("pairs") > 0))
        .select(
            "event_id",
            *LOT_STAGE_KEY,
            col("event_ts").alias("start_ts"),
            "pairs",
            (col("finish_minutes") - col("pairs") * epoch_minute).alias(
                "total_minutes"
            ),
            (col("first_finish") - epoch_minute).alias("min_minutes"),
            (col("last_finish") - epoch_minute).alias("max_minutes"),
        )
    )
