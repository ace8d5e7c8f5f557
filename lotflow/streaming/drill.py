"""Recovery drill that injects a mid-batch failure into the consumer and then restarts it."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotflow.schemas import PLANT_ZONE
from lotflow.sources.tables import KeyedTable, Step
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.consumer import start_consumer

_OUTAGE_MESSAGE = "outage staged by the recovery drill"


class _UnavailableTable(KeyedTable):
    def upsert(self, df: DataFrame, step: Step | None = None) -> None:
        raise OSError(_OUTAGE_MESSAGE)


def fail_and_restart(
    messages: DataFrame, warehouse: Warehouse, zone: str = PLANT_ZONE
) -> StreamingQuery:
    """Fail the next batch at its last summary write, after its events are stored, and return the restarted query.

    The warehouse's summaries must be up to date beforehand, and at least one message must be pending.
    """
    failing_warehouse = Warehouse(warehouse.spark, warehouse.root)
    durations = warehouse.durations
    failing_warehouse.durations = _UnavailableTable(
        durations.spark, durations.path, durations.columns, durations.key
    )
    try:
        start_consumer(messages, failing_warehouse, zone).awaitTermination()
    except StreamingQueryException as error:
        if _OUTAGE_MESSAGE not in str(error):
            raise
        return start_consumer(messages, warehouse, zone)
    raise RuntimeError("the drill found no batch to interrupt")
