import pytest

from lotflow.cli import main
from lotflow.schemas import MESSAGE, OUTBOUND_EVENT, ROUTE_STEP
from tests.support import (
    to_message_body,
    make_event,
    make_df,
    collect_tuples,
    write_dataset,
)
from tests.worked_example import FIRST_BATCH, SECOND_BATCH, EXPECTED_THROUGHPUT


@pytest.fixture
def lotflow(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_publish_to_report(spark, lotflow, tmp_path):
    operator = {"operator_info": {"operator_id": "op-1", "operator_name": "Operator 1"}}
    for name, rows in {"first": FIRST_BATCH, "second": SECOND_BATCH}.items():
        make_df(spark, [row | operator for row in rows], OUTBOUND_EVENT).write.parquet(
            str(tmp_path / name)
        )
    warehouse_dir = tmp_path / "plant"
    queue_dir = tmp_path / "queue"

    lotflow("publish", tmp_path / "first", queue_dir)
    lotflow("consume", warehouse_dir, queue_dir)
    assert "|CHECKOUT|26 " in lotflow("monthly", warehouse_dir, "CHECKOUT", 2025, 4)

    assert "stored 0 events, quarantined 20" in lotflow(
        "ingest", warehouse_dir, queue_dir, "--load-id", "again"
    )
    assert "recovered 0 events" in lotflow("replay", warehouse_dir)
    assert "stored 3 events, quarantined 0" in lotflow(
        "load", warehouse_dir, tmp_path / "second"
    )
    assert "throughput" in lotflow("refresh", warehouse_dir)
    assert f"{warehouse_dir}/events/" in lotflow("compact", warehouse_dir)
    assert "|CHECKOUT|21 " in lotflow("monthly", warehouse_dir, "CHECKOUT", 2025, 4)
    assert "|-45 " in lotflow(
        "sql", warehouse_dir, "SELECT min(cycle_minutes) FROM cycles"
    )


def test_migrates_dataset_and_runs_plans(spark, lotflow, tmp_path):
    data_dir = write_dataset(tmp_path, stage_events=FIRST_BATCH + SECOND_BATCH)
    warehouse_dir = tmp_path / "plant"
    lotflow("migrate", warehouse_dir, data_dir)
    lotflow("backfill", warehouse_dir, 2025, 4)
    assert "|CHECKOUT|21 " in lotflow("monthly", warehouse_dir, "CHECKOUT", 2025, 4)
    lotflow("archive", warehouse_dir, "2026-01-01")
    assert "|3 " in lotflow(
        "sql", warehouse_dir, "SELECT count(DISTINCT upper(rtrim(lot_id))) FROM archive"
    )
    assert FIRST_BATCH[0]["event_id"] in lotflow("timeline", warehouse_dir, "--rows", 1)

    lotflow("run", "hourly_throughput", data_dir, "--output", tmp_path / "result")
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "result")))
        == EXPECTED_THROUGHPUT
    )


@pytest.mark.parametrize(
    ("display", "measure", "expected"),
    [
        ("lots", "sum(events)", 21),
        ("output", "sum(finishes)", 8 * 12),
        ("overdue", "count(*)", 4),
        ("work", "count_if(date(hour_ts) = '2025-04-05')", 24),
    ],
)
def test_displays_reflect_stored_events(
    spark, lotflow, tmp_path, display, measure, expected
):
    events = [
        *FIRST_BATCH,
        *(row | {"status": 2} for row in FIRST_BATCH),
        make_event("A", "CORTE", 2, "2025-04-05"),
    ]
    messages = [
        row | {"message_id": message_id, "body": to_message_body(row)}
        for message_id, row in enumerate(events)
    ]
    make_df(spark, messages, MESSAGE).write.parquet(str(tmp_path / "queue"))
    lotflow("ingest", tmp_path / "plant", tmp_path / "queue")
    make_df(spark, [{"stage": "CORTE", "step_no": 1}], ROUTE_STEP).write.parquet(
        str(tmp_path / "route")
    )
    lotflow(
        "watch",
        display,
        tmp_path / "display",
        tmp_path / "plant",
        "--route",
        tmp_path / "route",
    )
    lotflow("show", display, tmp_path / "display", "--output", tmp_path / "result")
    assert (
        spark.read.parquet(str(tmp_path / "result")).selectExpr(measure).first()[0]
        == expected
    )


def test_rejects_invalid_arguments_before_writing(lotflow, tmp_path):
    with pytest.raises(SystemExit, match="no tables"):
        lotflow("refresh", tmp_path / "mistyped")
    with pytest.raises(SystemExit):
        lotflow("ingest", tmp_path / "plant", tmp_path, "--zone", "Mars/Base")
    assert list(tmp_path.iterdir()) == []


def test_help_lists_plans(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "lot_cycles" in capsys.readouterr().out
