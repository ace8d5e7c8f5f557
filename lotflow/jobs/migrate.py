"""Initialise a warehouse from the tables of a previous installation."""

from collections.abc import Iterable

from lotflow.sources.dataset import read_table, table_path
from lotflow.sources.warehouse import Warehouse

# Maps each warehouse table to its source table.
INPUTS = {
    "events": "stage_events",
    "cycles": "stored_cycles",
    "throughput": "stored_throughput",
    "durations": "stored_durations",
}


def migrate(
    warehouse: Warehouse, data_dir: str, table_names: Iterable[str] = tuple(INPUTS)
) -> None:
    """Create writable copies of the named tables in the warehouse. Rerunning is a no-op.

    The event table is a shallow clone: it references the existing files and writes new data to its own.
    """
    for name in table_names:
        if name == "events":
            warehouse.adopt_events(table_path(data_dir, INPUTS[name]))
        else:
            warehouse.import_summaries(
                **{name: read_table(warehouse.spark, data_dir, INPUTS[name])}
            )
