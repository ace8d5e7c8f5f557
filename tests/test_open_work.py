"""Tests for the streaming open-work board. `test_plans` compares it with reference SQL on larger inputs."""

import pytest

from lotflow.schemas import ROUTE_STEP
from lotflow.sources.tables import Step
from lotflow.streaming.open_work import OpenWork
from tests.support import at, make_event, make_df, collect_tuples


def test_late_scans_create_and_shorten_visits_and_batch_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    open_work = OpenWork(spark, str(tmp_path))
    route_df = make_df(spark, [{"stage": "corte ", "step_no": 1}], ROUTE_STEP)

    def process_batch(batch_id: int, *rows: dict) -> None:
        open_work.advance(
            make_df(spark, list(rows)), route_df, Step("stream", batch_id)
        )

    def get_hourly_metrics(*hours: str) -> list[tuple]:
        metrics_by_hour = {
            row[1]: row[2:] for row in collect_tuples(open_work.board.read())
        }
        return [metrics_by_hour.get(at(hour)) for hour in hours]

    def fail_write(*args):
        raise OSError("unavailable")

    process_batch(
        0,
        make_event("A", "CORTE", 0, "08:00"),
        make_event("a", "corte", 0, "08:30", item_count=5),
    )
    assert get_hourly_metrics("07:00", "08:00", "09:00") == [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 2),
    ]

    shared_finish = make_event("A", "CORTE", 1, "2025-04-03 10:00")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(open_work.board, "upsert", fail_write)
        process_batch(1, shared_finish)
    process_batch(1, shared_finish)
    assert get_hourly_metrics("08:00", "09:00", "2025-04-02 09:00") == [
        (1, 1, 10, 0),
        (2, 1, 15, 0),
        None,
    ]

    # The 08:30 finish closes the first visit, but not the one starting at 08:30. The restart event adds its date to the board.
    process_batch(
        2,
        make_event("A", "CORTE", 1, "08:30"),
        make_event("B", "OFF ROUTE", 2, "2025-04-02 12:00"),
    )
    assert get_hourly_metrics("08:00", "09:00", "2025-04-02 09:00") == [
        (1, 1, 10, 0),
        (1, 1, 5, 0),
        (1, 1, 5, 0),
    ]
    assert get_hourly_metrics("2025-04-03 09:00", "2025-04-03 10:00") == [
        (1, 1, 5, 0),
        (0, 0, 0, 0),
    ]
    assert open_work.board.written_by(Step("stream", 2)).count() == 15 + 24 + 10
