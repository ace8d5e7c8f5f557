"""Reconciliation of stored or earlier metrics against values recomputed from all events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, when

from lotflow.functions.arithmetic import integer_divide
from lotflow.functions.clock import minutes, minutes_between
from lotflow.functions.events import is_cycle_end, is_finish, is_cycle_start
from lotflow.operators.cycles import with_cycle_bounds, flag_on_time_arrivals
from lotflow.operators.frames import normalise_columns
from lotflow.operators.hourly import hourly_means, hourly_throughput
from lotflow.operators.listings import union_hourly_summaries
from lotflow.operators.pairs import aggregate_pair_totals, to_weighted_scans
from lotflow.schemas import HOUR_KEY


def late_event_revisions(
    events: DataFrame, allowed_lateness_minutes: int = 60
) -> DataFrame:
    """Return hourly metrics that change when late-arriving events are included."""
    is_late = col("received_at") > col("event_ts") + minutes(allowed_lateness_minutes)
    throughput = (
        normalise_columns(events.filter(is_finish()), "stage")
        .groupBy(lit("throughput").alias("summary"), *HOUR_KEY)
        .agg(
            F.sum(when(~is_late, col("item_count"))).alias("punctual_value"),
            F.sum("item_count").alias("final_value"),
        )
    )
    on_time_pairs = nullifzero(col("pairs") - col("marked_pairs"))
    durations = aggregate_pair_totals(to_weighted_scans(events), marked=is_late).select(
        lit("durations").alias("summary"),
        *HOUR_KEY,
        integer_divide(
            col("pair_minutes") - col("marked_pair_minutes"), on_time_pairs
        ).alias("punctual_value"),
        integer_divide(col("pair_minutes"), col("pairs")).alias("final_value"),
    )
    return throughput.unionByName(durations).filter(
        ~col("punctual_value").eqNullSafe(col("final_value"))
    )


def reconcile_hourly(
    events: DataFrame, throughput: DataFrame, durations: DataFrame
) -> DataFrame:
    """Return mismatches between stored and recomputed hourly metrics, as `differs`, `missing` or `unsupported`."""
    join_keys = ["summary", *HOUR_KEY]
    stored = normalise_columns(
        union_hourly_summaries(throughput, durations), "stage"
    ).toDF(*join_keys, "stored_value")
    recomputed = union_hourly_summaries(
        hourly_throughput(events), hourly_means(events)
    ).toDF(*join_keys, "fresh_value")
    mismatch_type = (
        when(col("is_stored").isNull(), "missing")
        .when(col("fresh_value").isNull(), "unsupported")
        .when(~col("stored_value").eqNullSafe(col("fresh_value")), "differs")
    )
    joined = stored.withColumn("is_stored", lit(True)).join(
        recomputed, join_keys, "full"
    )
    return (
        joined.withColumn("verdict", mismatch_type)
        .filter(col("verdict").isNotNull())
        .drop("is_stored")
    )


def frozen_cycle_drift(events: DataFrame) -> DataFrame:
    """Return lots whose cycle bounds, frozen at first completion, have been extended by later-arriving events."""
    boundary_events = flag_on_time_arrivals(
        with_cycle_bounds(events.filter(is_cycle_start() | is_cycle_end()))
    )
    is_on_time = col("seen_in_time")
    lot_bounds = boundary_events.groupBy("lot_id").agg(
        F.min(when(is_on_time, col("cycle_start"))).alias("frozen_start"),
        F.max(when(is_on_time, col("cycle_end"))).alias("frozen_end"),
        F.min("cycle_start").alias("current_start"),
        F.max("cycle_end").alias("current_end"),
    )
    frozen_minutes = minutes_between("frozen_start", "frozen_end")
    current_minutes = minutes_between("current_start", "current_end")
    has_drifted = (col("frozen_start") != col("current_start")) | (
        col("frozen_end") != col("current_end")
    )
    return lot_bounds.filter(has_drifted).select(
        "lot_id",
        "frozen_start",
        "frozen_end",
        frozen_minutes.alias("frozen_minutes"),
        "current_start",
        "current_end",
        current_minutes.alias("current_minutes"),
        (current_minutes - frozen_minutes).alias("drift_minutes"),
    )
