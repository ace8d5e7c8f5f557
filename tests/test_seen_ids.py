"""Tests that the consumer deduplicates event IDs using its state, regardless of which job stored them."""

import pytest
from pyspark.errors import StreamingQueryException

from lotflow.jobs.ingest import ingest_messages
from lotflow.schemas import MESSAGE
from lotflow.sources.tables import Step
from lotflow.streaming.consumer import start_consumer
from lotflow.streaming.replay import Inbox
from tests.support import body, make_event, make_df, make_messages_df, collect_tuples


@pytest.fixture
def consume(spark, warehouse):
    def run_consumer(*event_ids: str) -> list[int]:
        """Send messages with the given IDs, run the consumer and return each micro-batch's input row count."""
        if event_ids:
            inbox.deliver(
                make_messages_df(spark, [body(id=event_id) for event_id in event_ids])
            )
        query = start_consumer(inbox.stream(), warehouse, refresh=False)
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    with Inbox(spark, MESSAGE) as inbox:
        yield run_consumer


def load(warehouse, *event_ids: str) -> None:
    rows = [
        make_event("A", "CORTE", 0, "2024-01-01 08:00", event_id=event_id)
        for event_id in event_ids
    ]
    warehouse.add_events(
        make_df(warehouse.spark, rows), Step("load", warehouse.events.version())
    )


def test_batch_does_not_scan_historical_events_after_state_is_seeded(
    warehouse, consume, monkeypatch
):
    load(warehouse, *(f"old-{i}" for i in range(5000)))
    consume("first", "OLD-1 ")

    original_scan = warehouse.events._scan
    scanned_commits = set()
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse.events,
            "_scan",
            lambda commits: scanned_commits.update(commits) or original_scan(commits),
        )
        [num_input_rows] = consume("old-2", "First", "second", "SECOND")
    assert num_input_rows < 10 and {commit.version for commit in scanned_commits} == {
        warehouse.events.version()
    }
    assert collect_tuples(
        warehouse.events.appended(after=1, through=3), "event_id"
    ) == [("first",), ("second",)]
    assert (
        collect_tuples(warehouse.rejects.read(), "reject_reason")
        == [("duplicate_id",)] * 4
    )


def test_deduplicates_against_ids_stored_between_batch_failure_and_replay(
    spark, warehouse, consume, monkeypatch
):
    def fail_write(*args):
        raise OSError("unavailable")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.events, "append", fail_write)
        consume("a", "b")
    ingest_messages(warehouse, make_messages_df(spark, [body(id="A"), body(id="C")]))
    consume("c", "d")
    assert collect_tuples(warehouse.events.read(), "event_id") == [
        ("A",),
        ("C",),
        ("b",),
        ("d",),
    ]

    load(warehouse, "E")
    warehouse.events.compact()
    version = warehouse.events.version()
    consume()
    assert warehouse.events.version() == version
    consume("e", "B", "f")
    assert collect_tuples(
        warehouse.events.appended(after=version, through=version + 1), "event_id"
    ) == [("f",)]


def test_running_consumer_deduplicates_against_ids_stored_between_batches(
    spark, warehouse
):
    with Inbox(spark, MESSAGE) as inbox:
        query = start_consumer(
            inbox.stream(), warehouse, interval="1 second", refresh=False
        )
        try:
            query.processAllAvailable()
            load(warehouse, "A")
            inbox.deliver(
                make_messages_df(spark, [body(id="a"), body(id="b")]).coalesce(1)
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(warehouse.events.read(), "event_id") == [("A",), ("b",)]
