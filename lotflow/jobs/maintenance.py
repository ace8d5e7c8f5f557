"""Warehouse maintenance: backfills and compaction."""

from pyspark.sql import DataFrame

from lotflow.jobs.refresh import Refresh
from lotflow.operators.hourly import (
    hourly_means_in_month,
    hourly_throughput,
    narrow_means_to_int32,
    in_month,
)
from lotflow.operators.merges import build_overwrite_changes
from lotflow.sources.tables import Table
from lotflow.sources.warehouse import Warehouse


def backfill_month(
    warehouse: Warehouse, year: int, month: int, events: DataFrame | None = None
) -> None:
    """Overwrite one month of both hourly tables with aggregates recomputed from the events.

    Unlike a refresh, this also deletes the month's rows that have no source events. Other months are
    left untouched. `events` defaults to all events in the warehouse, including archived ones.
    """
    events = warehouse.all_events() if events is None else events
    backfills = [
        (warehouse.throughput, hourly_throughput(events.filter(in_month(year, month)))),
        (
            warehouse.durations,
            narrow_means_to_int32(hourly_means_in_month(events, year, month)),
        ),
    ]
    for table, recomputed in backfills:
        table.upsert(
            build_overwrite_changes(
                table.read().filter(in_month(year, month)), recomputed
            )
        )


def compact_events(event_table: Table) -> None:
    """Compact an event table's small files, partitioning the output by `event_date`.

    Readers continue to use the old files until the new ones are verified to contain the same rows.
    """
    event_table.compact(partition_by=["event_date"])


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact the archive and the append-based tables; the other keyed tables compact automatically.

    Returns the superseded paths, which a retention policy can delete once active readers have finished.
    Returns an empty list while a refresh is pending, since it may still need any of those paths.
    """
    is_up_to_date = Refresh(warehouse).is_done()
    compact_events(warehouse.events)
    for table in (
        warehouse.rejects,
        warehouse.typed_rejects,
        warehouse.cycles,
        warehouse.refresh_log,
    ):
        table.compact()
    if warehouse.archive.version():
        warehouse.archive.compact()
    tables = warehouse.tables().values() if is_up_to_date else []
    return [path for table in tables for path in table.superseded_paths()]
