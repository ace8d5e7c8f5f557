import json
from pathlib import Path

from lotflow.jobs.ingest import ingest_messages, load_typed_events
from lotflow.jobs.publish import publish_events
from lotflow.plans import messages as plans
from lotflow.schemas import EVENT, OUTBOUND_EVENT
from lotflow.sources.dataset import read_table
from lotflow.sources.messages import open_messages
from lotflow.sources.warehouse import Warehouse
from tests.support import (
    STAGE_POSITIONS,
    assert_same_rows,
    at,
    collect_dicts,
    make_event,
    make_df,
    read_rows,
    collect_tuples,
)


def test_message_bodies_preserve_row_values_and_key_order(spark, awkward_dir):
    rows = read_rows(awkward_dir, "outbound_events")
    published = collect_dicts(plans.publish_events(spark, awkward_dir))
    assert sorted(message["event_id"] for message in published) == sorted(
        row["event_id"] for row in rows
    )

    rows_by_id = {row["event_id"]: row for row in rows}
    for message in published:
        row = rows_by_id[message["event_id"]]
        operator = row["operator_info"]
        assert at(message["wire_time"]).replace(tzinfo=None) == row["event_ts"]
        assert json.loads(message["body"], object_pairs_hook=list) == [
            ("id", row["event_id"]),
            ("Origem", row["origin"]),
            ("Processo", row["process"]),
            ("Canal", row["channel"]),
            ("Etapa", row["stage"]),
            ("IdentificadorExterno", row["lot_id"]),
            ("Status", row["status"]),
            (
                "Operador",
                operator
                and [
                    ("Id", operator["operator_id"]),
                    ("Nome", operator["operator_name"]),
                ],
            ),
            ("QuantidadeItens", row["item_count"]),
            ("TipoEtapaNoCliclo", STAGE_POSITIONS.get(row["stage"], 1)),
            ("DataHoraEvento", message["wire_time"]),
        ]


def test_timestamps_at_dst_transitions_use_pre_transition_offset(spark, tmp_path):
    expected = {
        "2018-01-15 12:00": "2018-01-15T12:00:00-02:00",
        "2018-02-17 23:30": "2018-02-17T23:30:00-02:00",
        "2018-11-04 00:30": "2018-11-04T00:30:00-03:00",
        "2025-03-09 02:30:10.120": "2025-03-09T02:30:10.12-03:00",
        "2025-04-01 08:00:00.000001": "2025-04-01T08:00:00.000001-03:00",
    }
    outbound_df = make_df(
        spark, [make_event("A", "CORTE", 0, ts) for ts in expected], OUTBOUND_EVENT
    )
    published_df = publish_events(outbound_df, str(tmp_path))
    assert collect_tuples(published_df, "event_ts", "wire_time") == [
        (at(ts), wire_time) for ts, wire_time in expected.items()
    ]

    lines = [
        line
        for file in Path(tmp_path).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == [
        payload for (payload,) in collect_tuples(published_df, "body")
    ]


def test_json_round_trip_matches_direct_load(spark, awkward_dir, warehouse, tmp_path):
    outbound_df = read_table(spark, awkward_dir, "outbound_events")
    outbox_dir = str(tmp_path / "outbox")
    publish_events(outbound_df, outbox_dir)
    ingest_messages(warehouse, open_messages(spark, outbox_dir, "lines"))
    direct_warehouse = Warehouse(spark, str(tmp_path / "direct"))
    load_typed_events(direct_warehouse, outbound_df)

    assert_same_rows(
        warehouse.events.read().select(*EVENT.names),
        direct_warehouse.events.read().select(*EVENT.names),
    )
    assert (
        warehouse.events.read().count() + warehouse.rejects.read().count()
        == outbound_df.count()
    )
    invalid_df = warehouse.rejects.read().filter("reject_reason != 'duplicate_id'")
    assert collect_tuples(
        direct_warehouse.typed_rejects.read(), "reject_reason"
    ) == collect_tuples(invalid_df, "reject_reason")
