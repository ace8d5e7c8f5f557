"""Correct the event table and restate summaries that an incremental refresh would never update."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, struct, when

from lotflow.jobs.refresh import refresh_summaries
from lotflow.jobs.restore import restore_lots
from lotflow.operators.corrections import apply_corrections, with_corrections
from lotflow.operators.cycles import (
    completed,
    with_cycle_bounds,
    is_complete,
    aggregate_lot_progress,
)
from lotflow.operators.frames import normalise_columns
from lotflow.operators.hourly import (
    hourly_throughput,
    narrow_means_to_int32,
    mean_pair_minutes,
)
from lotflow.operators.listings import union_summaries
from lotflow.operators.pairs import aggregate_pair_totals, to_weighted_scans
from lotflow.schemas import CALENDAR_COLUMNS, HOUR_KEY
from lotflow.sources.scratch import materialise
from lotflow.sources.tables import Step
from lotflow.sources.warehouse import Warehouse


def correct_and_restate(warehouse: Warehouse, route: DataFrame) -> None:
    """Apply `with_corrections` to the events and rebuild all three summaries from the result.

    This updates otherwise immutable cycles and deletes rows with no underlying events, including imported rows.
    The original events are saved in `corrections` and the changed values in `restatements`. Events are
    overwritten last, so a retry after an earlier failure finds the same corrections. A run that finds none
    restates nothing.

    Archived lots are first restored to the live table so that they are corrected too.
    """
    restore_lots(warehouse)
    refresh_summaries(warehouse)
    version = warehouse.events.version()
    step = Step("correction", version)
    annotated_events = materialise(
        with_corrections(warehouse.events.read(version), route), "corrections"
    )
    invalid_events = annotated_events.filter(size("reasons") > 0)
    if invalid_events.isEmpty():
        return

    corrected_events = apply_corrections(annotated_events)
    rebuilt = _compute_summaries(corrected_events)
    before = union_summaries(
        warehouse.cycles.read(), warehouse.throughput.read(), warehouse.durations.read()
    )
    after = union_summaries(
        rebuilt["cycles"], rebuilt["throughput"], rebuilt["durations"]
    )
    warehouse.corrections.append(invalid_events, step)
    warehouse.restatements.append(
        _diff_summaries(normalise_columns(before, "subject"), after), step
    )
    for name, df in rebuilt.items():
        table = warehouse.tables()[name]
        table.rewrite(df, covers=table.version())
    warehouse.events.rewrite(
        corrected_events, covers=version, partition_by=["event_date"]
    )
    refresh_summaries(warehouse)


def _compute_summaries(events: DataFrame) -> dict[str, DataFrame]:
    """Compute the three summaries and the state needed by later incremental refreshes."""
    lots = materialise(aggregate_lot_progress(with_cycle_bounds(events)), "lots")
    hours = materialise(
        hourly_throughput(events).join(
            aggregate_pair_totals(to_weighted_scans(events)), list(HOUR_KEY), "full"
        ),
        "hours",
    )
    return {
        "cycles": completed(lots),
        "open_lots": lots.filter(~is_complete()),
        "hour_totals": hours,
        "throughput": hours.dropna(subset="total_items"),
        "durations": narrow_means_to_int32(
            hours.filter(col("pairs") > 0).withColumn(
                "avg_minutes", mean_pair_minutes()
            )
        ),
    }


def _diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return summary rows that were added, removed or changed in amount. Cycles are matched on lot only."""

    def to_keyed_rows(df: DataFrame, alias: str) -> DataFrame:
        join_key = struct(
            "summary",
            "subject",
            when(col("summary") != "cycles", struct(*CALENDAR_COLUMNS)).alias("hour"),
        )
        return df.select(
            join_key.alias("key"), struct(*CALENDAR_COLUMNS, "amount").alias(alias)
        )

    old_amount = col("old.amount")
    new_amount = col("new.amount")
    changed = (
        to_keyed_rows(before, "old")
        .join(to_keyed_rows(after, "new"), "key", "full")
        .filter(~old_amount.eqNullSafe(new_amount))
    )
    calendar = (
        coalesce(f"new.{name}", f"old.{name}").alias(name) for name in CALENDAR_COLUMNS
    )
    return changed.select(
        "key.summary",
        "key.subject",
        *calendar,
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
    )
