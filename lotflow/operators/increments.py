"""Incremental summary updates that avoid reshuffling the full event history.

Events can arrive arbitrarily late, so there is no state expiry or watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    minute,
    when,
    xxhash64,
)

from lotflow.functions.clock import to_epoch_hours, hour_start
from lotflow.functions.text import normalised
from lotflow.operators.cycles import (
    with_cycle_bounds,
    aggregate_lot_progress,
    flag_on_time_arrivals,
)
from lotflow.operators.frames import union_by_name
from lotflow.operators.hourly import hourly_throughput
from lotflow.operators.pairs import (
    LOT_STAGE_KEY,
    aggregate_pair_totals,
    to_weighted_scans,
)
from lotflow.schemas import CALENDAR_COLUMNS, HOUR_KEY, LOT_PROGRESS
from lotflow.settings import MAX_BROADCAST_KEYS
from lotflow.sources.scratch import materialise

_SCAN_COLUMNS = (
    *LOT_STAGE_KEY,
    "status",
    *CALENDAR_COLUMNS,
    "event_ts",
    "event_id",
    "weight",
    "extra_minutes",
)


@dataclass(frozen=True)
class Increment:
    """A batch of at most `size` new rows, with joins for finding the matching historical rows.

    The join key is a hash of the key columns. If the batch has few enough distinct keys, they are
    broadcast and history is filtered during the scan. Otherwise only the hashes are shuffled to find the
    keys common to both sides. Historical rows are shuffled only if those are still too many to broadcast.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, at_most: int | None = None) -> Increment:
        """Create an increment. Pass a known upper bound on the row count as `at_most` to skip counting."""
        return cls(rows, rows.count() if at_most is None else at_most)

    def narrow(self, history: DataFrame, *keys: str) -> DataFrame:
        """Filter `history` to the rows whose normalised `keys` match a new row.

        On a hash collision, all rows of the colliding key are included too.
        """
        key_hash = xxhash64(*map(normalised, keys))
        return history.join(
            self._keys_for(history, key_hash), key_hash == col("_key"), "left_semi"
        )

    def flag(self, history: DataFrame, name: str, *keys: Column) -> DataFrame:
        """Flag the rows of `history` whose `keys` match a new row. Hash collisions can cause false positives."""
        key_hash = xxhash64(*keys)
        joined = history.join(
            self._keys_for(history, key_hash), key_hash == col("_key"), "left"
        )
        return joined.withColumn(name, col("_key").isNotNull()).drop("_key")

    def _keys_for(self, history: DataFrame, key_hash: Column) -> DataFrame:
        """Return the distinct key hashes of the new rows. Hashes absent from `history` may be omitted."""
        keys = self.rows.select(key_hash.alias("_key"))
        max_keys = MAX_BROADCAST_KEYS.value(self.rows.sparkSession)
        if self.size <= max_keys or _distinct_count_at_most(keys, max_keys):
            return broadcast(keys.distinct())
        history_keys = history.select(key_hash.alias("_key")).distinct()
        shared_keys = materialise(
            keys.distinct().join(history_keys, "_key", "left_semi"), "shared-keys"
        )
        return (
            broadcast(shared_keys) if shared_keys.count() <= max_keys else shared_keys
        )


def _distinct_count_at_most(keys: DataFrame, max_keys: int) -> bool:
    """Return True only for at most `max_keys` distinct keys. Estimates first to avoid shuffling many keys for a count."""
    return (
        keys.agg(approx_count_distinct("_key")).first()[0] <= max_keys
        and keys.distinct().count() <= max_keys
    )


def update_lot_progress(
    open_lots: DataFrame, events: DataFrame, freeze_on_completion: bool
) -> DataFrame:
    """Compute lot progress from new `events` and the previous progress of open lots.

    With `freeze_on_completion`, a lot stops updating at the end of the `received_at` second in which it
    completed, so the result does not depend on micro-batch boundaries.
    """
    updates = with_cycle_bounds(events).select(
        *LOT_PROGRESS.names, "received_at", "event_id"
    )
    previous = open_lots.withColumns(
        {"received_at": expr("TIMESTAMP_NTZ '0001-01-01'"), "event_id": lit("")}
    )
    combined = updates.unionByName(previous)
    return aggregate_lot_progress(
        flag_on_time_arrivals(combined).filter("seen_in_time")
        if freeze_on_completion
        else combined
    )


def get_historical_scans(history: DataFrame, increment: Increment) -> DataFrame:
    """Return the historical starts and finishes that new events can pair with.

    If a lot and stage has no new event in an hour, each new event is either before or after all its events
    in that hour, so they are pre-aggregated into weighted rows before the shuffle. This avoids shuffling
    the full history of the catch-all lot, which appears in every increment.
    """
    related = increment.narrow(history, *LOT_STAGE_KEY)
    bucket_ts = when(col("in_active_hour"), col("event_ts")).otherwise(
        hour_start(col("event_ts"))
    )
    return (
        to_weighted_scans(
            increment.flag(
                related,
                "in_active_hour",
                *map(normalised, LOT_STAGE_KEY),
                to_epoch_hours("event_ts"),
            )
        )
        .groupBy(
            *LOT_STAGE_KEY, "status", *CALENDAR_COLUMNS, bucket_ts.alias("event_ts")
        )
        .agg(
            count("*").alias("weight"),
            F.sum(when(col("in_active_hour"), 0).otherwise(minute("event_ts"))).alias(
                "extra_minutes"
            ),
        )
        .withColumn("event_id", lit(""))
    )


def compute_hourly_deltas(old_scans: DataFrame, events: DataFrame) -> DataFrame:
    """Compute hourly item, pair and pair-minute deltas from new `events` and the output of `get_historical_scans`.

    A pair is new if either of its events is new, so a late finish updates the hour of a historical start.
    """
    new_scans = to_weighted_scans(events).select(
        *_SCAN_COLUMNS, lit(True).alias("is_new")
    )
    totals = aggregate_pair_totals(
        new_scans.unionByName(old_scans.withColumn("is_new", lit(False))),
        marked=col("is_new"),
    )
    pair_deltas = totals.filter(col("marked_pairs") > 0).select(
        *HOUR_KEY,
        col("marked_pairs").alias("pairs"),
        col("marked_pair_minutes").alias("pair_minutes"),
    )
    return union_by_name([hourly_throughput(events), pair_deltas])


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return updated totals for the keys present in `deltas`, summing every non-key column."""
    metric_cols = [name for name in deltas.columns if name not in keys]
    return (
        union_by_name(
            [deltas.withColumn("_added", lit(True)), totals.select(*deltas.columns)]
        )
        .groupBy(*keys)
        .agg(
            bool_or("_added").alias("_added"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .filter("_added")
        .drop("_added")
    )
