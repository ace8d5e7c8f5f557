"""Archive old, completed lots to keep the live event table small.

A refresh reads related history only from the live table, so its cost scales with the active lots rather
than the plant's full history. Ingestion still deduplicates against archived ids, and restores a lot before
storing a new event for it; see `jobs.restore`. Archiving does not affect the summaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lotflow.functions.text import normalised
from lotflow.jobs.refresh import refresh_summaries
from lotflow.operators.cycles import closed_lots
from lotflow.operators.frames import normalise_columns
from lotflow.operators.increments import Increment
from lotflow.operators.windows import join_skewed_lookup
from lotflow.settings import MAX_BROADCAST_KEYS
from lotflow.sources.scratch import materialise
from lotflow.sources.tables import Step
from lotflow.sources.warehouse import Warehouse


def archive_lots(warehouse: Warehouse, cutoff: datetime) -> None:
    """Refresh the summaries, then move all events of the `closed_lots` to the archive, unchanged.

    Events are removed from the live table only after they are written to the archive. If a run fails
    between the two writes, the next run completes the move using the same set of lots.
    """
    refresh_summaries(warehouse)
    live_table = warehouse.events
    archive_table = warehouse.archive
    version = live_table.version()
    step = Step("archive", version)
    events = live_table.read(version)
    lots = (
        _distinct_lot_ids(archive_table.written_by(step))
        if archive_table.has(step)
        else closed_lots(events, cutoff)
    )
    # Events with a null lot id stay in the live table.
    selected_lots = Increment.of(materialise(lots.dropna(), "closed-lots"))
    if not selected_lots.size:
        return
    flagged_events = _flag_selected_lots(events, selected_lots)
    archive_table.append(flagged_events.filter("is_chosen"), step)
    live_table.rewrite(
        flagged_events.filter("NOT is_chosen"),
        covers=version,
        partition_by=["event_date"],
    )


def _distinct_lot_ids(events: DataFrame) -> DataFrame:
    return normalise_columns(events.select("lot_id"), "lot_id").distinct()


def _flag_selected_lots(events: DataFrame, lots: Increment) -> DataFrame:
    """Add an `is_chosen` flag for events belonging to `lots`, which must be distinct and all present in `events`.

    If the lot hashes are small enough to broadcast, events are flagged during the scan. Otherwise they are
    shuffled once with a skew-aware join, so a hot key such as a catch-all lot does not overload one task.
    """
    if lots.size <= MAX_BROADCAST_KEYS.value(events.sparkSession):
        flagged_events = lots.flag(events, "is_chosen", normalised("lot_id"))
        # A hash collision would flag an extra lot, so verify the distinct count.
        if _distinct_lot_ids(flagged_events.filter("is_chosen")).count() == lots.size:
            return flagged_events
    lot_lookup = lots.rows.select(
        col("lot_id").alias("lot"), lit(True).alias("is_chosen")
    )
    flagged_events = join_skewed_lookup(
        events.withColumn("lot", normalised("lot_id")), lot_lookup, "lot", "event_id"
    )
    return materialise(
        flagged_events.drop("lot").fillna(False, ["is_chosen"]), "marked-events"
    )
