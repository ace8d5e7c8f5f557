"""Plans that compute, merge, maintain and read the cycle, throughput and duration summaries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from lotflow.jobs import maintenance, refresh
from lotflow.jobs.archive import archive_lots
from lotflow.jobs.ingest import ingest_messages
from lotflow.jobs.migrate import INPUTS
from lotflow.jobs.restate import correct_and_restate
from lotflow.jobs.restore import get_restore_steps
from lotflow.operators import cycles, hourly
from lotflow.operators.frames import normalise_columns
from lotflow.operators.listings import union_hourly_summaries, union_summaries, timeline
from lotflow.operators.pairs import aggregate_pairs_per_start
from lotflow.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from lotflow.reports.storage import summarize_events_per_date, get_lot_locations
from lotflow.schemas import DATE, HOUR_KEY, RECEIVED_EVENT, schema
from lotflow.sources.dataset import read_events, read_messages, read_route, read_table
from lotflow.sources.scratch import create_scratch_folder
from lotflow.sources.tables import Step, Table


def lot_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cycle time of every completed lot from its full event history."""
    return cycles.lot_cycles(read_events(spark, data_dir))


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum finished items per stage and hour."""
    return hourly.hourly_throughput(read_events(spark, data_dir))


def hourly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes from start to finish per stage and start hour."""
    return hourly.hourly_duration(read_events(spark, data_dir))


def monthly_stage_duration(
    spark: SparkSession,
    data_dir: str,
    stage: str = "CHECKOUT",
    year: int = 2025,
    month: int = 4,
) -> DataFrame:
    """Compute the mean duration for the given stage and month from its hourly means."""
    hourly_means = hourly.hourly_means_in_month(
        hourly.filter_by_stage(read_events(spark, data_dir), stage), year, month
    )
    return hourly.monthly_duration(hourly_means, stage, year, month)


def start_finish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start-finish pairs per start event, to help explain an unexpected hourly mean duration."""
    return aggregate_pairs_per_start(read_events(spark, data_dir))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events ordered by lot, time and stage, to trace each lot through the plant."""
    return timeline(read_events(spark, data_dir))


def list_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored summaries as temp views under their table names and return their union."""
    table_names = [INPUTS[summary] for summary in ("cycles", "throughput", "durations")]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return union_summaries(*map(spark.table, table_names))


def append_new_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly completed lots to the stored cycles and return the updated table."""
    table = create_seeded_warehouse(spark, data_dir, "cycles").cycles
    refresh.append_cycles(table, lot_cycles(spark, data_dir))
    return table.read()


def upsert_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed hourly totals into the stored throughput and return the updated table."""
    table = create_seeded_warehouse(spark, data_dir, "throughput").throughput
    refresh.upsert_hourly(table, hourly_throughput(spark, data_dir), "total_items")
    return table.read()


def upsert_hourly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed hourly means into the stored durations and return the updated table."""
    table = create_seeded_warehouse(spark, data_dir, "durations").durations
    refresh.upsert_hourly(table, hourly_duration(spark, data_dir), "avg_minutes")
    return table.read()


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events into all three stored summaries and return write metrics for each."""
    warehouse = create_seeded_warehouse(spark, data_dir, *INPUTS)
    log_entries = refresh.refresh_summaries(warehouse)
    summaries = union_summaries(
        warehouse.cycles.read(), warehouse.throughput.read(), warehouse.durations.read()
    )
    updated_count = col("changed_rows") + col("confirmed_rows")
    return log_entries.join(
        summaries.groupBy("summary").agg(F.sum("amount").alias("amount")),
        "summary",
        "left",
    ).select(
        "summary",
        "inserted_rows",
        updated_count.alias("updated_rows"),
        (col("total_rows") - col("inserted_rows") - updated_count).alias("kept_rows"),
        col("total_rows").alias("final_rows"),
        zeroifnull("amount").alias("amount"),
    )


def incremental_hourly_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 4, 24)
) -> DataFrame:
    """Load both hourly tables from events received before `since`, then apply the rest as one incremental batch."""
    events = read_events(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    is_recent = col("received_at") >= lit(since)
    for batch_index, batch in enumerate(
        [events.filter(~is_recent), events.filter(is_recent)]
    ):
        warehouse.add_events(batch, Step("delivery", batch_index))
        refresh_job = refresh.Refresh(warehouse)
        refresh_job.throughput()
        refresh_job.durations()
    return warehouse.throughput.read().join(
        warehouse.durations.read(), list(HOUR_KEY), "full"
    )


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 1
) -> DataFrame:
    """Recompute one month of both stored hourly tables and return all their rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, "throughput", "durations")
    maintenance.backfill_month(warehouse, year, month, read_events(spark, data_dir))
    return normalise_columns(
        union_hourly_summaries(warehouse.throughput.read(), warehouse.durations.read()),
        "stage",
    )


def correct_events_and_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stage names, positions and duplicate scans, restate the summaries, and return the changed values."""
    warehouse = create_seeded_warehouse(spark, data_dir, "events")
    correct_and_restate(warehouse, read_route(spark, data_dir))
    return warehouse.restatements.read()


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by arrival and event date, compact them by event date, and summarize each date."""
    table = Table(
        spark,
        create_scratch_folder(spark, "events"),
        schema(RECEIVED_EVENT, arrival_date=DATE),
    )
    partition_columns = ["arrival_date", "event_date"]
    events = read_events(spark, data_dir).withColumn(
        "arrival_date", col("received_at").cast("date")
    )
    table.append(
        events.hint("rebalance", *partition_columns), partition_by=partition_columns
    )
    maintenance.compact_events(table)
    return summarize_events_per_date(table.read())


def archive_closed_lots(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Archive lots closed before `cutoff`, ingest the message backlog, and return each lot's storage location."""
    warehouse = create_seeded_warehouse(spark, data_dir, "events")
    archive_lots(warehouse, cutoff)
    ingest_messages(warehouse, read_messages(spark, data_dir))
    archive = warehouse.archive
    return get_lot_locations(
        warehouse.events.read(),
        archive.read(),
        archive.written_by(*get_restore_steps(archive)),
    )
