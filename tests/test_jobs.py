"""Tests for the batch jobs. The invalid messages used here are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from lotflow.jobs.ingest import ingest_messages, load_typed_events, replay_quarantine
from lotflow.jobs.maintenance import backfill_month, compact_events, compact_warehouse
from lotflow.jobs.refresh import (
    Refresh,
    append_cycles,
    upsert_hourly,
    refresh_summaries,
)
from lotflow.jobs.restate import correct_and_restate
from lotflow.operators.cycles import lot_cycles
from lotflow.operators.deduplication import new_events
from lotflow.operators.hourly import hourly_throughput
from lotflow.schemas import CYCLE, OUTBOUND_EVENT, ROUTE_STEP, STORED_EVENT
from lotflow.schemas import THROUGHPUT as THROUGHPUT_COLUMNS
from lotflow.settings import MAX_BROADCAST_KEYS, MAX_UNMERGED_WRITES
from lotflow.sources.tables import Step
from tests.support import (
    at,
    body,
    to_message_body,
    make_event,
    make_df,
    make_messages_df,
    get_physical_plan,
    setting,
    collect_tuples,
)
from tests.worked_example import (
    EXPECTED_CYCLES,
    FIRST_BATCH,
    SECOND_BATCH,
    EXPECTED_THROUGHPUT,
    assert_final_summaries,
)

LOG_COLUMNS = ("summary", "new_events", "inserted_rows", "changed_rows", "total_rows")


def deliver(warehouse, rows: list[dict]) -> None:
    warehouse.add_events(
        make_df(warehouse.spark, rows), Step("delivery", warehouse.events.version())
    )


def unavailable(*arguments, **options):
    raise OSError("unavailable")


def test_ingest_keeps_first_valid_message_per_id(spark, warehouse):
    bodies = [
        body(Status="x"),
        body(QuantidadeItens=1),
        body(id="K-01 ", QuantidadeItens=2),
        body(id=" k-01"),
        None,
    ]
    ingest_messages(warehouse, make_messages_df(spark, bodies))
    assert collect_tuples(warehouse.events.read(), "event_id", "item_count") == [
        (" k-01", 10),
        ("k-01", 1),
    ]
    assert collect_tuples(
        warehouse.rejects.read(), "message_id", "body", "reject_reason"
    ) == [
        (0, bodies[0], "bad_type"),
        (2, bodies[2], "duplicate_id"),
        (4, None, "null_message"),
    ]


def test_events_are_partially_deduplicated_before_shuffle(spark):
    events_df = make_df(spark, FIRST_BATCH, STORED_EVENT)
    assert "row_number(), 1, Partial" in get_physical_plan(
        new_events(events_df, events_df)
    )


def test_reingesting_messages_does_not_duplicate_events(spark, warehouse, monkeypatch):
    messages_df = make_messages_df(spark, [body(), "{"])
    step = Step("backlog")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.rejects, "append", unavailable)
        ingest_messages(warehouse, messages_df, step=step)
    ingest_messages(warehouse, messages_df, step=step)
    assert collect_tuples(warehouse.rejects.read(), "reject_reason") == [
        ("malformed_json",)
    ]
    ingest_messages(warehouse, messages_df)
    assert warehouse.events.read().count() == 1


def test_typed_events_with_out_of_range_timestamps_are_quarantined_unchanged(
    spark, warehouse
):
    operator = {"operator_id": "op-1", "operator_name": "Operator 1"}
    timestamps = [
        "1752-12-31 23:59:59.9999",
        "2025-04-30 23:59:59.999",
        "9999-12-31 23:59:59.999",
    ]
    rows = [
        make_event("A", "picking", 0, ts, operator_info=operator) for ts in timestamps
    ]
    load_typed_events(warehouse, make_df(spark, rows, OUTBOUND_EVENT))
    assert collect_tuples(
        warehouse.events.read(), "event_ts", "event_hour", "stage_position"
    ) == [(at("2025-05-01"), 23, 1)]
    rejects = collect_tuples(
        warehouse.typed_rejects.read(), "event_ts", "reject_reason"
    )
    assert rejects == [
        (at(timestamps[0]), "bad_timestamp"),
        (at(timestamps[2]), "bad_timestamp"),
    ]


def test_quarantine_replay_is_idempotent_and_retains_unrecovered_rejects(
    spark, warehouse, monkeypatch
):
    ingest_messages(
        warehouse,
        make_messages_df(
            spark, [body(id="a", Status="1"), body(id="b", Status="1"), body(id="b")]
        ),
    )
    # Message IDs restart at 0 in the second load.
    ingest_messages(
        warehouse,
        make_messages_df(spark, [body(id="c", Status="fim"), body(id="A", Status="2")]),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.rejects, "rewrite", unavailable)
        replay_quarantine(warehouse)
    replay_quarantine(warehouse)

    assert warehouse.events.written_by(replay_quarantine(warehouse)).isEmpty()
    assert collect_tuples(warehouse.events.read(), "event_id", "status") == [
        ("a", 1),
        ("b", 1),
    ]
    expected_rejects = [
        body(id="A", Status="2"),
        body(id="b", Status="1"),
        body(id="c", Status="fim"),
    ]
    assert collect_tuples(warehouse.rejects.read(), "body") == [
        (payload,) for payload in expected_rejects
    ]


@pytest.mark.parametrize(
    "most_keys", [MAX_BROADCAST_KEYS.default, 0], ids=["few keys", "many keys"]
)
def test_late_events_update_hourly_summaries_but_not_cycles(
    spark, warehouse, most_keys
):
    duplicate = FIRST_BATCH[1] | {"item_count": 99}
    with setting(spark, MAX_BROADCAST_KEYS.key, most_keys):
        for batch in (FIRST_BATCH, [*SECOND_BATCH, duplicate]):
            ingest_messages(
                warehouse,
                make_messages_df(spark, [to_message_body(row) for row in batch]),
            )
            report_df = refresh_summaries(warehouse)
    assert_final_summaries(warehouse)
    expected_log = [
        ("cycles", 3, 0, 0, 3),
        ("durations", 3, 1, 2, 5),
        ("throughput", 3, 2, 1, 8),
    ]
    assert collect_tuples(report_df, *LOG_COLUMNS) == expected_log

    rewritten_df = warehouse.durations.written_by(Refresh(warehouse).step)
    assert set(collect_tuples(rewritten_df, "event_date")) == {
        (date(2024, 12, 31),),
        (date(2025, 4, 1),),
    }
    versions = [table.version() for table in warehouse.tables().values()]
    refresh_summaries(warehouse)
    assert [table.version() for table in warehouse.tables().values()] == versions


@pytest.mark.parametrize(
    "failing", ["open_lots", "hour_totals", "throughput", "durations", "refresh_log"]
)
def test_refresh_recovers_after_failed_run(warehouse, monkeypatch, failing):
    deliver(warehouse, FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.tables()[failing], "append", unavailable)
        refresh_summaries(warehouse)
    deliver(warehouse, SECOND_BATCH)
    report_df = refresh_summaries(warehouse)
    assert_final_summaries(warehouse)
    assert collect_tuples(report_df, "inserted_rows", "total_rows") == [
        (3, 3),
        (5, 5),
        (8, 8),
    ]


def test_duration_overflow_does_not_block_refresh(warehouse):
    start_ts = "1753-01-01 00:00"
    end_ts = "9999-12-31 23:59"
    deliver(
        warehouse,
        [
            make_event("A", "PICKING", 0, start_ts),
            make_event("A", "PICKING", 1, end_ts, stage_position=2),
        ],
    )
    refresh_summaries(warehouse)
    assert collect_tuples(
        warehouse.cycles.read(), "cycle_start", "cycle_end", "cycle_minutes"
    ) == [(at(start_ts), at(end_ts), None)]
    assert collect_tuples(warehouse.durations.read(), "event_year", "avg_minutes") == [
        (1753, None)
    ]
    assert collect_tuples(warehouse.throughput.read(), "event_year", "total_items") == [
        (9999, 10)
    ]
    expected_minutes = int((at(end_ts) - at(start_ts)).total_seconds()) // 60
    overflows = collect_tuples(
        warehouse.overflows.read(), "summary", "subject", "minutes"
    )
    assert overflows == [
        ("cycles", "A", expected_minutes),
        ("durations", "PICKING", expected_minutes),
    ]

    deliver(warehouse, [make_event("A", "PICKING", 0, start_ts)])
    assert ("durations", 0, 1) in collect_tuples(
        refresh_summaries(warehouse), "summary", "changed_rows", "confirmed_rows"
    )


def test_refresh_prunes_unaffected_month_partitions_of_hourly_tables(spark, warehouse):
    with setting(spark, MAX_UNMERGED_WRITES.key, 0):
        january_events = [
            make_event("A", "CORTE", 0, "2025-01-05 08:00"),
            make_event("A", "CORTE", 1, "2025-01-05 08:30"),
        ]
        march_events = [
            make_event("B", "CORTE", 0, "2025-03-31 23:00"),
            make_event("B", "CORTE", 1, "2025-03-31 23:20"),
        ]
        deliver(warehouse, january_events + march_events)
        refresh_summaries(warehouse)
    # Corrupt the January partition files so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes()
        for file in Path(warehouse.root).glob("*/*/*/event_month=1/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"spoiled")
    deliver(warehouse, [make_event("B", "CORTE", 1, "2025-04-01 00:40")])
    Refresh(warehouse).throughput()
    Refresh(warehouse).durations()
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert len(original_contents) == 3
    assert collect_tuples(warehouse.durations.read(), "event_month", "avg_minutes") == [
        (1, 30),
        (3, 60),
    ]
    assert collect_tuples(
        warehouse.throughput.read(), "event_month", "total_items"
    ) == [(1, 10), (3, 10), (4, 10)]


def test_refresh_log_recounts_rows_after_write_by_another_job(spark, warehouse):
    deliver(warehouse, FIRST_BATCH)
    refresh_summaries(warehouse)
    imported_df = make_df(
        spark, [make_event("", "GONE", 1, "08:00", total_items=1)], THROUGHPUT_COLUMNS
    )
    warehouse.import_summaries(throughput=imported_df)
    deliver(warehouse, SECOND_BATCH)
    assert collect_tuples(refresh_summaries(warehouse), "total_rows") == [
        (3,),
        (5,),
        (9,),
    ]


def test_compaction_between_refreshes_does_not_double_count(spark, warehouse):
    with setting(spark, MAX_UNMERGED_WRITES.key, 1):
        deliver(warehouse, FIRST_BATCH)
        refresh_summaries(warehouse)
        deliver(warehouse, SECOND_BATCH)
        events_before = collect_tuples(warehouse.events.read())
        compact_events(warehouse.events)
        refresh_summaries(warehouse)
    assert_final_summaries(warehouse)
    assert collect_tuples(warehouse.events.read()) == events_before
    partition_dirs = sorted(
        Path(file).parent.name for file in warehouse.events.read().inputFiles()
    )
    assert partition_dirs == sorted(
        {f"event_date={row['event_date']}" for row in FIRST_BATCH}
    )


def test_paths_superseded_by_compaction_are_safe_to_delete(warehouse):
    deliver(warehouse, FIRST_BATCH)
    assert compact_warehouse(warehouse) == []
    refresh_summaries(warehouse)
    superseded_paths = compact_warehouse(warehouse)
    assert superseded_paths
    for path in map(Path, superseded_paths):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    deliver(warehouse, SECOND_BATCH)
    refresh_summaries(warehouse)
    assert_final_summaries(warehouse)


def test_merge_is_idempotent_and_preserves_stored_key_spelling(spark, warehouse):
    stale_rows = [
        make_event("a ", "picking ", 1, ts, total_items=1, cycle_minutes=1)
        for ts in ("08:00", "2024-01-01 08:00")
    ]
    warehouse.import_summaries(
        throughput=make_df(spark, stale_rows, THROUGHPUT_COLUMNS),
        cycles=make_df(spark, stale_rows, CYCLE),
    )
    events_df = make_df(spark, FIRST_BATCH + SECOND_BATCH)
    for _ in range(2):
        upsert_hourly(warehouse.throughput, hourly_throughput(events_df), "total_items")
        append_cycles(warehouse.cycles, lot_cycles(events_df))
        expected_picking = [
            ("picking ", 2024, 1, date(2024, 1, 1), 8, 1),
            ("picking ", 2025, 4, date(2025, 4, 1), 8, 15),
        ]
        assert (
            collect_tuples(warehouse.throughput.read())
            == EXPECTED_THROUGHPUT[:-1] + expected_picking
        )
        assert collect_tuples(warehouse.cycles.read(), "lot_id") == [
            (EXPECTED_CYCLES[1][0],),
            (EXPECTED_CYCLES[2][0],),
            ("a ",),
            ("a ",),
        ]


def test_interrupted_correction_resumes_idempotently_and_carries_into_next_refresh(
    spark, warehouse, monkeypatch
):
    route_df = make_df(
        spark,
        [{"stage": stage} for stage in ("PICKING", "FATURAMENTO", "AVÓ", "AVÔ")],
        ROUTE_STEP,
    )
    rows = [
        make_event("A", " pícking", 0, "07:00"),
        make_event("A", "PICKING", 0, "08:00"),
        make_event("A", "AVO", 2, "08:00"),
    ]
    deliver(
        warehouse,
        [
            *rows,
            make_event("A", "FATURAMENTO", 1, "09:00"),
            make_event("a", "FATURAMENTO", 1, "09:00"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.throughput, "rewrite", unavailable)
        correct_and_restate(warehouse, route_df)
    correct_and_restate(warehouse, route_df)
    versions = [table.version() for table in warehouse.tables().values()]
    correct_and_restate(warehouse, route_df)

    assert [table.version() for table in warehouse.tables().values()] == versions
    expected_originals = [
        ("A", " pícking", ["stage_name", "stage_position"]),
        ("a", "FATURAMENTO", ["double_scan"]),
    ]
    assert (
        collect_tuples(warehouse.corrections.read(), "lot_id", "stage", "reasons")
        == expected_originals
    )
    restatements = collect_tuples(
        warehouse.restatements.read(), "summary", "old_amount", "new_amount"
    )
    assert restatements == [("cycles", 60, 120), ("throughput", 20, 10)]
    deliver(
        warehouse,
        [
            make_event("A", "PICKING", 1, "08:30"),
            make_event("B", "FATURAMENTO", 1, "09:30", item_count=1),
        ],
    )
    refresh_summaries(warehouse)
    assert collect_tuples(warehouse.durations.read(), "event_hour", "avg_minutes") == [
        (7, 90),
        (8, 30),
    ]
    assert collect_tuples(warehouse.throughput.read(), "event_hour", "total_items") == [
        (8, 10),
        (9, 11),
    ]


def test_backfill_overwrites_only_target_month(spark, warehouse):
    stale_rows = [
        make_event("", "GONE", 1, ts, total_items=1)
        for ts in ("08:00", "2025-01-01 08:00")
    ]
    warehouse.import_summaries(
        throughput=make_df(spark, stale_rows, THROUGHPUT_COLUMNS)
    )
    deliver(warehouse, FIRST_BATCH + SECOND_BATCH)
    for _ in range(2):
        backfill_month(warehouse, 2025, 4)
        april_rows = [row for row in EXPECTED_THROUGHPUT if row[2] == 4]
        assert collect_tuples(warehouse.throughput.read()) == sorted(
            [*april_rows, ("GONE", 2025, 1, date(2025, 1, 1), 8, 1)]
        )
    assert set(
        collect_tuples(warehouse.throughput.appended(after=1, through=3), "event_month")
    ) == {(4,)}
