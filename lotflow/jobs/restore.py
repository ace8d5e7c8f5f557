"""Restore archived lots to the live event table.

Events missing from the live table are appended to it before they are deleted from the archive. A
failure between the two writes therefore loses no data, and a retry creates no duplicates.
"""

from pyspark.sql.functions import lit

from lotflow.operators.frames import cached, rebalance_for_write
from lotflow.operators.increments import Increment
from lotflow.schemas import CHANGE_COLUMN, REMOVED
from lotflow.sources.tables import Step, Table
from lotflow.sources.warehouse import Warehouse

_JOB = "restore"


def restore_lots(warehouse: Warehouse, requested: Increment | None = None) -> None:
    """Restore all archived events for the lots in `requested`, or for every lot if it is omitted."""
    live = warehouse.events
    archive = warehouse.archive
    if not archive.version():
        return
    with cached(
        archive.read(
            narrow=lambda df: requested.narrow(df, "lot_id") if requested else df
        )
    ) as archived_events:
        to_restore = Increment.of(archived_events)
        if not to_restore.size:
            return
        missing = archived_events.join(
            to_restore.narrow(live.read().select("event_id"), "event_id"),
            "event_id",
            "left_anti",
        )
        # Live displays consume only unpartitioned writes, so they do not treat restored events as new.
        live.append(
            rebalance_for_write(missing),
            Step(_JOB, live.version()),
            partition_by=["event_year"],
        )
        archive.append(
            rebalance_for_write(archived_events).withColumn(
                CHANGE_COLUMN, lit(REMOVED)
            ),
            Step(_JOB, archive.version()),
        )


def get_restore_steps(table: Table, since_version: int = 0) -> list[Step]:
    """Return the restore steps written to the live or archive `table` after `since_version`."""
    return [
        step
        for step in table.steps()
        if step.job == _JOB and step.number >= since_version
    ]
