"""Approximate aggregates using sketches whose size does not grow with the number of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from lotflow.functions.text import normalised
from lotflow.operators.frames import normalise_columns
from lotflow.operators.grids import explode_periods
from lotflow.operators.visits import visits

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def estimate_duration_percentiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of visit minutes per stage and month. Each estimate is an observed value."""
    estimates = percentile_approx(
        "visit_minutes", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        visits(events)
        .groupBy("stage", "event_year", "event_month")
        .agg(count("*").alias("visits"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{pct}_minutes": col("estimates")[index]
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def build_daily_lot_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of lot ids per stage and day."""
    # Hash the ids first: the sketch skips empty strings, but an empty id also counts as a lot.
    sketch = hll_sketch_agg(xxhash64(normalised("lot_id")), _HLL_LG_CONFIG_K)
    daily_groups = normalise_columns(events, "stage").groupBy("stage", "event_date")
    return daily_groups.agg(count("*").alias("events"), sketch.alias("lot_sketch"))


def estimate_active_lots(sketches: DataFrame) -> DataFrame:
    """Estimate distinct lots per stage by day, month and all time using only `build_daily_lot_sketches` output."""
    return (
        sketches.select("*", explode_periods(col("event_date"), "day", "month", "all"))
        .groupBy("stage", "grain", "period_label")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("lot_sketch")).alias("approx_lots"),
        )
    )


def estimate_frequent_lots(events: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Find lots with at least `1 / inverse_support` of a month's events, without shuffling by lot id.

    The sketch error is under 20% of that support threshold, and the filter cuts off at 75% of it. No
    qualifying lot is therefore missed, and no lot below half the threshold is returned.
    """
    top_lots = call_function(
        "approx_top_k",
        normalised("lot_id"),
        lit(2 * inverse_support),
        lit(20 * inverse_support),
    )
    return (
        events.groupBy("event_year", "event_month")
        .agg(count("*").alias("month_events"), top_lots.alias("top"))
        .select("*", inline("top").alias("lot_id", "approx_events"))
        .filter(col("approx_events") * inverse_support >= col("month_events") * 0.75)
        .select("event_year", "event_month", "lot_id", "month_events", "approx_events")
    )
