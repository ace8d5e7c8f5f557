"""Incrementally refresh the three summary tables from the event table.

Every write is tagged with the event table version that it covers, so each table tracks its own
progress. A refresh that failed between two writes can be completed by rerunning it.

A refresh reads only the affected months of the hourly tables.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from lotflow.functions.clock import minutes_between
from lotflow.jobs.concurrency import run_concurrently
from lotflow.jobs.restore import get_restore_steps
from lotflow.operators.cycles import completed, is_complete, exclude_lots_with_cycle
from lotflow.operators.frames import cached, rebalance_for_write, union_by_name
from lotflow.operators.hourly import (
    narrow_means_to_int32,
    in_months_of,
    mean_pair_minutes,
)
from lotflow.operators.increments import (
    Increment,
    apply_deltas,
    compute_hourly_deltas,
    update_lot_progress,
    get_historical_scans,
)
from lotflow.operators.listings import AMOUNT_COLUMNS
from lotflow.operators.merges import build_upsert_changes
from lotflow.schemas import (
    CHANGE_COLUMN,
    CHANGED,
    CONFIRMED,
    HOUR_KEY,
    INSERTED,
    REMOVED,
)
from lotflow.sources.tables import KeyedTable, Step, Table
from lotflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_JOB = "refresh"


def refresh_summaries(warehouse: Warehouse, each_second: bool = False) -> DataFrame:
    """Apply new events to cycles, then throughput, then durations.

    Returns the three refresh log rows for this run, or for the previous run if there are no new events.
    See `update_lot_progress` for `each_second`.
    """

    def refresh_hourly_tables() -> None:
        refresh.throughput()
        refresh.durations()

    with warehouse.listed_once():
        refresh = Refresh(warehouse)
        if refresh.is_done():
            return refresh.report()
        run_concurrently(
            warehouse.spark, lambda: refresh.cycles(each_second), refresh.hour_totals
        )
        run_concurrently(
            warehouse.spark, refresh_hourly_tables, refresh.record_overflows
        )
        refresh.write_log()
        report = refresh.report()
    if log.isEnabledFor(logging.INFO):
        for entry in report.collect():
            log.info(
                "%s: %d rows inserted, %d changed",
                entry.summary,
                entry.inserted_rows,
                entry.changed_rows,
            )
    return report


class Refresh:
    """The idempotent steps of one refresh, pinned to the event table version at construction time."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.step = Step(_JOB, warehouse.events.version())
        self._own_months: Column | None = None

    def cycles(self, each_second: bool = False) -> None:
        open_lots = self.warehouse.open_lots
        if not open_lots.has(self.step):
            update_cycles(
                self.warehouse,
                Increment.of(self._events_new_to(open_lots)),
                self.step,
                each_second,
            )

    def hour_totals(self) -> None:
        """Add new events to the exact totals from which both hourly tables are derived.

        Those tables cannot be incremented directly: means are truncated, and imported rows hold values
        with no underlying stored events.
        """
        totals = self.warehouse.hour_totals
        if not totals.has(self.step):
            increment = Increment.of(self._events_new_to(totals))
            with cached(
                get_historical_scans(self._events_known_to(totals), increment)
            ) as history:
                self._own_months = in_months_of(history, increment.rows)
                stored = totals.read().filter(self._own_months)
                totals.upsert(
                    apply_deltas(
                        stored, compute_hourly_deltas(history, increment.rows), HOUR_KEY
                    ),
                    self.step,
                )

    def throughput(self) -> None:
        """Upsert throughput for only the hours affected by new events."""
        table = self.warehouse.throughput
        if not table.has(self.step):
            updates = self._hours_new_to(table).filter(col("total_items").isNotNull())
            table.upsert(
                build_upsert_changes(
                    self._months_new_to(table), updates, "total_items"
                ),
                self.step,
            )

    def durations(self) -> None:
        """Upsert durations for the affected hours. A late finish event affects the hours of earlier start events."""
        table = self.warehouse.durations
        if not table.has(self.step):
            updates = (
                self._hours_new_to(table)
                .filter(col("pairs") > 0)
                .withColumn("avg_minutes", mean_pair_minutes())
            )
            table.upsert(
                build_upsert_changes(
                    self._months_new_to(table),
                    narrow_means_to_int32(updates),
                    "avg_minutes",
                ),
                self.step,
            )

    def record_overflows(self) -> None:
        """Record the exact minutes of cycles and means that overflow int32 because of a mistyped year."""
        cycles = self.warehouse.cycles
        refresh_log = self.warehouse.refresh_log
        lots = cycles.written_by(
            *_get_unprocessed_steps(refresh_log, cycles)
        ).withColumnRenamed("lot_id", "subject")
        lots = lots.withColumns(
            {
                "summary": lit("cycles"),
                "minutes": minutes_between("cycle_start", "cycle_end"),
            }
        )
        hours = self._hours_new_to(refresh_log).withColumnRenamed("stage", "subject")
        hours = hours.withColumns(
            {"summary": lit("durations"), "minutes": mean_pair_minutes()}
        )
        overflows = union_by_name([lots, hours]).filter(
            ~col("minutes").between(-(2**31), 2**31 - 1)
        )
        if count := overflows.count():
            log.warning(
                "%d figures are too large for their tables; see the table overflows",
                count,
            )
            self.warehouse.overflows.append(
                overflows.withColumn("event_version", lit(self.step.number)), self.step
            )

    def write_log(self) -> None:
        """Append to the refresh log. Counts come from the written files, so a retry reports the same values."""
        refresh_log = self.warehouse.refresh_log
        count_dfs = [
            self._row_counts(summary).withColumn("summary", lit(summary))
            for summary in AMOUNT_COLUMNS
        ]
        count_columns = [
            f"{state}_rows" for state in (INSERTED, CHANGED, CONFIRMED, "total")
        ]
        count_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_columns]

        arrival_stats = self._events_new_to(refresh_log).agg(
            struct(
                F.count("*").alias("new_events"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        entries = (
            union_by_name(count_dfs)
            .groupBy("summary")
            .agg(*count_exprs)
            .withColumn("arrivals", arrival_stats.scalar())
        )
        refresh_log.append(
            entries.select(
                "*", "arrivals.*", lit(self.step.number).alias("event_version")
            ),
            self.step,
        )

    def is_done(self) -> bool:
        return self.warehouse.refresh_log.has(self.step)

    def report(self) -> DataFrame:
        return self.warehouse.refresh_log.written_by(self.step)

    def _row_counts(self, summary: str) -> DataFrame:
        """Return partial counts for a summary's log entry. Count the full table only if another job has written to it."""
        table = self.warehouse.tables()[summary]
        refresh_log = self.warehouse.refresh_log
        steps = _get_unprocessed_steps(refresh_log, table)
        last_logged_step = Step(_JOB, _last_processed_version(refresh_log))
        change_type = (
            CHANGE_COLUMN if isinstance(table, KeyedTable) else f"'{INSERTED}'"
        )
        flags = (
            f"bigint({change_type} = '{state}') AS {state}_rows"
            for state in (INSERTED, CHANGED, CONFIRMED)
        )
        written = table.written_by(*steps).selectExpr(*flags)
        if table.version_before(last_logged_step) + 1 + len(steps) == table.version():
            entries = refresh_log.read().filter(
                col("event_version") == last_logged_step.number
            )
            previous_total = entries.filter(col("summary") == summary).select(
                "total_rows"
            )
            return union_by_name(
                [written.withColumn("total_rows", col("inserted_rows")), previous_total]
            )
        return union_by_name(
            [written, table.read().agg(F.count("*").alias("total_rows"))]
        )

    def _events_new_to(self, target: Table) -> DataFrame:
        events = self.warehouse.events
        processed_version = _last_processed_version(target)
        return events.appended(
            after=processed_version,
            through=self.step.number,
            but=get_restore_steps(events, processed_version),
        )

    def _events_known_to(self, target: Table) -> DataFrame:
        """Return the live events that `target` has processed, including all events restored from the archive."""
        events = self.warehouse.events
        processed_version = _last_processed_version(target)
        return union_by_name(
            [
                events.read(processed_version),
                *map(events.written_by, get_restore_steps(events, processed_version)),
            ]
        )

    def _hours_new_to(self, target: Table) -> DataFrame:
        """Return the current totals of the hours that changed since `target` was last refreshed."""
        self.hour_totals()
        totals = self.warehouse.hour_totals
        steps = _get_unprocessed_steps(target, totals)
        changed_hours = totals.written_by(*steps)
        return (
            changed_hours
            if len(steps) == 1
            else totals.read().join(changed_hours, list(HOUR_KEY), "left_semi")
        )

    def _months_new_to(self, target: KeyedTable) -> DataFrame:
        """Return the rows of `target` in the months that contain its changed hours (see `_hours_new_to`)."""
        totals = self.warehouse.hour_totals
        steps = _get_unprocessed_steps(target, totals)
        can_reuse_filter = steps == [self.step] and self._own_months is not None
        return target.read().filter(
            self._own_months
            if can_reuse_filter
            else in_months_of(totals.written_by(*steps))
        )


def upsert_hourly(table: KeyedTable, updates: DataFrame, amount_column: str) -> None:
    """Upsert hourly values: update matched hours, insert new hours and leave the rest unchanged."""
    table.upsert(build_upsert_changes(table.read(), updates, amount_column))


def append_cycles(table: Table, cycles: DataFrame) -> None:
    """Append cycles for lots that have none yet. Existing cycles are never updated."""
    table.append(exclude_lots_with_cycle(cycles, table.read()))


def update_cycles(
    warehouse: Warehouse, events: Increment, step: Step, each_second: bool
) -> None:
    """Append the cycles completed by new events, and save the progress of lots that are still open."""

    def filter_to_affected_lots(df: DataFrame) -> DataFrame:
        return events.narrow(df, "lot_id")

    cycles = warehouse.cycles
    open_lots = warehouse.open_lots
    completed_lot_ids = filter_to_affected_lots(
        cycles.read(cycles.version_before(step)).select("lot_id")
    )
    with (
        cached(open_lots.read(narrow=filter_to_affected_lots)) as previous_progress,
        cached(
            exclude_lots_with_cycle(
                update_lot_progress(previous_progress, events.rows, each_second),
                completed_lot_ids,
            )
        ) as lots,
    ):
        cycles.append(rebalance_for_write(completed(lots)), step)
        open_lots.upsert(
            rebalance_for_write(lots).withColumn(
                CHANGE_COLUMN, when(is_complete(), REMOVED)
            ),
            step,
        )


def _last_processed_version(table: Table) -> int:
    """Return the latest event table version that `table` has processed."""
    return max((step.number for step in table.steps() if step.job == _JOB), default=0)


def _get_unprocessed_steps(target: Table, source: Table) -> list[Step]:
    processed_version = _last_processed_version(target)
    return [
        step
        for step in source.steps()
        if step.job == _JOB and step.number > processed_version
    ]
