"""The tables maintained by the ingest and refresh jobs, under one root directory."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotflow import schemas
from lotflow.schemas import HOUR_KEY, MONTH_COLUMNS
from lotflow.sources.tables import KeyedTable, Step, Table

_IMPORT = Step("import")


class Warehouse:
    """The collection of tables under `root`. Tables that have not been written yet read as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")

        self.events = Table(spark, f"{root}/events", schemas.STORED_EVENT)
        self.archive = KeyedTable(
            spark, f"{root}/archive", schemas.STORED_EVENT, ["event_id"]
        )
        self.rejects = Table(spark, f"{root}/rejects", schemas.REJECTED_MESSAGE)
        self.typed_rejects = Table(
            spark, f"{root}/typed_rejects", schemas.REJECTED_EVENT
        )
        self.cycles = Table(spark, f"{root}/cycles", schemas.CYCLE)
        self.throughput = KeyedTable(
            spark, f"{root}/throughput", schemas.THROUGHPUT, HOUR_KEY, MONTH_COLUMNS
        )
        self.durations = KeyedTable(
            spark, f"{root}/durations", schemas.DURATION, HOUR_KEY, MONTH_COLUMNS
        )
        self.refresh_log = Table(spark, f"{root}/refresh_log", schemas.REFRESH_ENTRY)
        self.overflows = Table(spark, f"{root}/overflows", schemas.OVERFLOW)
        self.corrections = Table(spark, f"{root}/corrections", schemas.CORRECTED_EVENT)
        self.restatements = Table(spark, f"{root}/restatements", schemas.RESTATEMENT)
        self.message_health = KeyedTable(
            spark, f"{root}/message_health", schemas.MESSAGE_HEALTH, schemas.HEALTH_KEY
        )

        # Messages that arrived without ids, stored with the ids assigned during ingest.
        self.landed = Table(spark, f"{root}/landed", schemas.MESSAGE)
        # State for incremental refresh, which avoids reprocessing the full event history.
        self.open_lots = KeyedTable(
            spark, f"{root}/open_lots", schemas.LOT_PROGRESS, ["lot_id"]
        )
        self.hour_totals = KeyedTable(
            spark, f"{root}/hour_totals", schemas.HOUR_TOTALS, HOUR_KEY, MONTH_COLUMNS
        )

    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache every table's commit log for one batch of the writer job. See `Table.listed_once`."""
        with ExitStack() as stack:
            for table in self.tables().values():
                stack.enter_context(table.listed_once())
            yield

    def all_events(self) -> DataFrame:
        """Return live and archived events without duplicates, even during an incomplete archive or restore."""
        live_events = self.events.read()
        return live_events.unionByName(
            self.archive.read().join(
                live_events.select("event_id"), "event_id", "left_anti"
            )
        )

    def adopt_events(self, path: str) -> None:
        """Bootstrap from an existing Parquet event table, which is read in place and never modified."""
        self.events.adopt(path, _IMPORT)

    def import_summaries(self, **summaries: DataFrame) -> None:
        """Import a previous installation's summaries once per table, passed as `cycles=..., throughput=...`."""
        for name, df in summaries.items():
            self.tables()[name].append(df, _IMPORT)

    def add_events(self, events: DataFrame, step: Step) -> None:
        """Append events that are known to be valid and new. Use `jobs.ingest` for raw input."""
        self.events.append(events.withColumn("message_id", lit(None)), step)

    def register_views(self) -> None:
        """Register the current snapshots of all tables and `all_events` as temporary views of the same names."""
        self.all_events().createOrReplaceTempView("all_events")
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
