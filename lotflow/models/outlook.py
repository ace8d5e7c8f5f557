"""Completion estimates for open lots, based on historical lots with known outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    sequence,
    struct,
    timestamp_add,
    try_divide,
    when,
)

from lotflow.functions.clock import minutes_between
from lotflow.functions.events import is_cycle_end, status_sort_key, is_finish
from lotflow.operators.frames import normalise_columns
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.operators.windows import (
    max_agg,
    min_agg,
    build_ordered_groups,
    join_skewed_lookup,
)
from lotflow.schemas import ABANDONED_AFTER_MINUTES
from lotflow.sources.scratch import materialise


def open_lot_outlook(
    events: DataFrame, abandoned_after: int = ABANDONED_AFTER_MINUTES
) -> DataFrame:
    """Estimate `expected_end` and `completion_chance` for each lot without a last-stage finish.

    The reference time (`now`) is the latest `received_at`. A lot with no event for over `abandoned_after`
    minutes is `abandoned`, with probability 0 and a null end. Other lots are matched to completed and
    abandoned lots that were once in the same state (in or after the same stage) and stayed idle about as
    long or longer. In-progress lots are excluded from these statistics. If there is no match, all stages
    are pooled; if there is no history at all, the estimates are null.

    The expected end is the last event time plus the typical idle time (or `now`, if later), plus the
    typical remaining time.
    """
    event_ts, now = col("event_ts"), col("now")
    order_by = [event_ts, status_sort_key(), "event_id"]
    lot_groups = build_ordered_groups(
        normalise_columns(events, *LOT_STAGE_KEY), ["lot_id"], order_by, chained=True
    )
    history = (
        lot_groups.overall(
            closed_at=min_agg(when(is_cycle_end(), event_ts)), last_ts=max_agg(event_ts)
        )
        .after(next_ts=min_agg(event_ts))
        .rows.select(
            *LOT_STAGE_KEY,
            is_finish().alias("stage_finished"),
            event_ts,
            "next_ts",
            "last_ts",
            "closed_at",
        )
        .withColumn("now", events.agg(F.max("received_at")).scalar())
        .withColumn(
            "abandoned",
            col("closed_at").isNull()
            & (minutes_between("last_ts", now) > abandoned_after),
        )
    )
    history = materialise(history, "lot-history")

    join_key = struct(
        "stage", "stage_finished", col("idle").cast("int").alias("idle")
    ).alias("place")
    idle_stats = materialise(
        _aggregate_idle_history(history, abandoned_after), "precedents"
    )
    typical_durations = (
        expm1(try_divide(F.sum(name), F.sum("completed"))).alias(name)
        for name in ("pause", "rest")
    )
    estimates = struct(
        (F.sum("completed") / F.sum("cases")).alias("chance"), *typical_durations
    )
    open_lots = (
        history.filter(col("closed_at").isNull() & col("next_ts").isNull())
        .withColumn("idle", _log2_bucket(minutes_between(event_ts, now)))
        .select("*", join_key, idle_stats.agg(estimates).scalar().alias("pooled"))
    )
    matched = join_skewed_lookup(
        open_lots,
        idle_stats.groupBy(join_key).agg(estimates.alias("own")),
        "place",
        spread_by="lot_id",
    )

    def add_duration(start: Column, field: str) -> Column:
        return timestamp_add(
            "MINUTE",
            F.round(coalesce(f"own.{field}", f"pooled.{field}")).cast("long"),
            start,
        )

    is_active = ~col("abandoned")
    return matched.select(
        *LOT_STAGE_KEY,
        "stage_finished",
        "last_ts",
        "abandoned",
        when(
            is_active,
            add_duration(greatest(add_duration(event_ts, "pause"), now), "rest"),
        ).alias("expected_end"),
        when(is_active, coalesce("own.chance", "pooled.chance"))
        .otherwise(0.0)
        .alias("completion_chance"),
    )


def _aggregate_idle_history(history: DataFrame, abandoned_after: int) -> DataFrame:
    """Aggregate outcome counts and log-duration sums of past events by stage state and `idle` bucket.

    Each event counts toward its own bucket and every shorter one.
    """
    is_completed = col("event_ts") < col("closed_at")
    idle_minutes = minutes_between("event_ts", "next_ts")
    remaining_minutes = minutes_between("next_ts", "closed_at")
    return (
        history.filter(is_completed | col("abandoned"))
        .groupBy(
            "stage",
            "stage_finished",
            _log2_bucket(least(idle_minutes, lit(abandoned_after))).alias("idle"),
        )
        .agg(
            count("*").alias("cases"),
            count_if(is_completed).alias("completed"),
            F.sum(
                when(is_completed, log1p(least(idle_minutes, lit(abandoned_after))))
            ).alias("pause"),
            F.sum(log1p(remaining_minutes)).alias("rest"),
        )
        .withColumn("idle", explode(sequence(lit(0), "idle")))
    )


def _log2_bucket(minutes: Column) -> Column:
    """Bucket durations by powers of two, so values in a bucket differ by less than a factor of two."""
    return floor(log2(greatest(minutes, lit(1))))
