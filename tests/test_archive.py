"""Tests for archiving and restoring closed lots. The invalid message is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lotflow.jobs.archive import archive_lots
from lotflow.jobs.ingest import ingest_messages
from lotflow.jobs.maintenance import backfill_month, compact_warehouse
from lotflow.jobs.refresh import refresh_summaries
from lotflow.jobs.restore import restore_lots, get_restore_steps
from lotflow.operators.cycles import closed_lots
from lotflow.operators.hourly import hourly_duration, hourly_throughput
from lotflow.operators.increments import Increment
from lotflow.reports.storage import get_lot_locations
from lotflow.schemas import MESSAGE
from lotflow.settings import MAX_BROADCAST_KEYS, MAX_BROADCAST_ROWS
from lotflow.sources.tables import Step
from tests.support import (
    assert_same_rows,
    at,
    to_message_body,
    make_event,
    make_df,
    make_messages_df,
    get_physical_plan,
    setting,
    collect_tuples,
)

CUTOFF = at("11:00")


def make_cycle(lot_id: str, end_time: str = "09:00", **overrides) -> list[dict]:
    return [
        make_event(lot_id, "PICKING", 0, "08:00"),
        make_event(lot_id.lower(), "FATURAMENTO", 1, end_time, **overrides),
    ]


STORED_EVENTS = [
    *make_cycle("A"),
    *make_cycle("B"),
    make_event("OPEN", "PICKING", 0, "08:00"),
]
LATE_FINISH = make_event("a ", "PICKING", 1, "08:40", item_count=3)
MESSAGES = [
    to_message_body(LATE_FINISH),
    to_message_body(STORED_EVENTS[2], id=STORED_EVENTS[2]["event_id"].upper()),
    to_message_body(make_event("B", "PICKING", 1, "08:10"), Status="done"),
]
EXPECTED_LOCATIONS = [
    ("A", "restored", 3, 23, at("12:00")),
    ("B", "archived", 2, 20, at("09:00")),
    ("OPEN", "live", 1, 10, at("08:00")),
]


@pytest.fixture
def plant(spark, warehouse):
    warehouse.add_events(make_df(spark, STORED_EVENTS), Step("delivery"))
    return warehouse


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by disabling lookup table broadcasts and Spark's automatic broadcast joins."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), setting(
        spark, MAX_BROADCAST_ROWS.key, 0
    ):
        yield


def capture_write_plans(monkeypatch, *targets) -> list[str]:
    """Patch each (table, method name) pair and return a list that records each written DataFrame's physical plan."""
    plans = []

    def wrap_write(write):
        return lambda df, *args, **kwargs: plans.append(get_physical_plan(df)) or write(
            df, *args, **kwargs
        )

    for table, method_name in targets:
        monkeypatch.setattr(table, method_name, wrap_write(getattr(table, method_name)))
    return plans


def filters_as_it_scans(plan: str) -> bool:
    shuffle_nodes = ("SortMergeJoin", "ShuffledHashJoin", "Window")
    return "BroadcastHashJoin" in plan and not any(
        node in plan for node in shuffle_nodes
    )


def collect_lot_locations(warehouse) -> list[tuple]:
    archive = warehouse.archive
    return collect_tuples(
        get_lot_locations(
            warehouse.events.read(),
            archive.read(),
            archive.written_by(*get_restore_steps(archive)),
        )
    )


def test_lot_is_closed_only_if_complete_and_inactive_since_before_cutoff(spark):
    rows = [
        *STORED_EVENTS,
        *make_cycle("TIMED", "11:00", received_at="10:00"),
        *make_cycle("LATE", received_at="11:00"),
    ]
    rows += [*make_cycle("RESTARTED"), make_event("RESTARTED", "CORTE", 2, "12:00")]
    assert collect_tuples(closed_lots(make_df(spark, rows), CUTOFF)) == [("A",), ("B",)]


def test_archiving_preserves_events_and_summaries(spark, plant):
    archive_lots(plant, CUTOFF)
    assert collect_tuples(plant.events.read(), "lot_id") == [("OPEN",)]
    ingest_messages(plant, make_messages_df(spark, MESSAGES))
    assert collect_lot_locations(plant) == EXPECTED_LOCATIONS
    assert collect_tuples(plant.rejects.read(), "message_id", "reject_reason") == [
        (1, "duplicate_id"),
        (2, "bad_type"),
    ]

    assert set(collect_tuples(refresh_summaries(plant), "new_events")) == {(1,)}
    all_events_df = make_df(spark, [*STORED_EVENTS, LATE_FINISH])
    for run_maintenance in (lambda: None, lambda: backfill_month(plant, 2025, 4)):
        run_maintenance()
        assert_same_rows(plant.durations.read(), hourly_duration(all_events_df))
        assert_same_rows(plant.throughput.read(), hourly_throughput(all_events_df))

    compact_warehouse(plant)
    restore_lots(plant)
    assert plant.archive.read().isEmpty()
    assert collect_tuples(plant.events.read(), "event_id", "lot_id") == collect_tuples(
        all_events_df, "event_id", "lot_id"
    )


def test_interrupted_archive_and_restore_do_not_lose_or_duplicate_events(
    spark, plant, monkeypatch
):
    def fail_write(*args, **kwargs):
        raise OSError("unavailable")

    cases = [
        (lambda: archive_lots(plant, CUTOFF), plant.events, "rewrite"),
        (
            lambda: ingest_messages(plant, make_messages_df(spark, MESSAGES)),
            plant.archive,
            "append",
        ),
    ]
    for run_job, table, second_write_method in cases:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(table, second_write_method, fail_write)
            run_job()
        assert collect_tuples(plant.all_events(), "event_id") == [
            (row["event_id"],) for row in STORED_EVENTS
        ]
        run_job()
    assert collect_lot_locations(plant) == EXPECTED_LOCATIONS


def test_archiving_filters_events_without_shuffling_them(
    plant, large_tables, monkeypatch
):
    plans = capture_write_plans(
        monkeypatch, (plant.archive, "append"), (plant.events, "rewrite")
    )
    archive_lots(plant, CUTOFF)
    assert list(map(filters_as_it_scans, plans)) == [True, True]
    assert collect_tuples(plant.archive.read(), "lot_id") == [
        ("A",),
        ("B",),
        ("a",),
        ("b",),
    ]
    assert collect_tuples(plant.events.read(), "lot_id") == [("OPEN",)]


def test_large_load_with_few_duplicate_ids_does_not_shuffle_history(
    spark, large_tables
):
    increment = Increment.of(
        make_df(spark, [STORED_EVENTS[0], *make_cycle("C"), *make_cycle("D")])
    )
    with setting(spark, MAX_BROADCAST_KEYS.key, 2):
        matched_df = increment.narrow(make_df(spark, STORED_EVENTS), "event_id")
    assert filters_as_it_scans(get_physical_plan(matched_df))
    assert collect_tuples(matched_df, "event_id") == [(STORED_EVENTS[0]["event_id"],)]


def test_large_load_finds_rejects_without_shuffling_message_bodies(
    spark, plant, large_tables, monkeypatch
):
    null_id_df = make_df(
        spark, [{"message_id": None, "received_at": at("12:00"), "body": None}], MESSAGE
    )
    plans = capture_write_plans(monkeypatch, (plant.rejects, "append"))
    ingest_messages(plant, make_messages_df(spark, MESSAGES).union(null_id_df))
    assert list(map(filters_as_it_scans, plans)) == [True]
    expected_rejects = [(1, "duplicate_id"), (2, "bad_type"), (None, "null_message")]
    assert (
        collect_tuples(plant.rejects.read(), "message_id", "reject_reason")
        == expected_rejects
    )


def test_lot_locations_are_unchanged_when_key_broadcast_is_disabled(
    spark, plant, large_tables
):
    with setting(spark, MAX_BROADCAST_KEYS.key, 0):
        archive_lots(plant, CUTOFF)
        ingest_messages(plant, make_messages_df(spark, MESSAGES))
    assert collect_lot_locations(plant) == EXPECTED_LOCATIONS
    assert collect_tuples(plant.rejects.read(), "message_id", "reject_reason") == [
        (1, "duplicate_id"),
        (2, "bad_type"),
    ]


def test_hash_collision_with_closed_lot_does_not_archive_open_lot(
    spark, plant, monkeypatch
):
    plant.add_events(
        make_df(spark, [make_event("C", "PICKING", 0, "08:00")]), Step("delivery", 1)
    )
    monkeypatch.setattr(
        F, "xxhash64", lambda col, *other_cols: length(col).cast("long")
    )
    archive_lots(plant, CUTOFF)
    assert collect_tuples(plant.archive.read(), "lot_id") == [
        ("A",),
        ("B",),
        ("a",),
        ("b",),
    ]
    assert collect_tuples(plant.events.read(), "lot_id") == [("C",), ("OPEN",)]


def test_retry_archives_lots_selected_by_interrupted_run(plant, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(plant.events, "rewrite", lambda *args, **kwargs: None)
        archive_lots(plant, CUTOFF)
    archive_lots(plant, at("07:00"))
    assert collect_tuples(plant.archive.read(), "lot_id") == [
        ("A",),
        ("B",),
        ("a",),
        ("b",),
    ]
    assert collect_tuples(plant.events.read(), "lot_id") == [("OPEN",)]
