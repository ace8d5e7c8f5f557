"""Synthetic test data for a small plant, covering a wide range of edge cases.

Timestamps often tie and span New Year and a daylight-saving transition, a third of the events are
skewed to one lot, keys vary in case and padding, and many messages are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta

from tests.support import ABSENT, STAGE_POSITIONS, to_message_body, make_event

ROUTE = ["PICKING", "CORTE", "INSPEÇÃO", "CHECKOUT", "NEVER USED", "FATURAMENTO"]

_STAGES = (
    ["PICKING"] * 3
    + ["CORTE", "INSPEÇÃO", "INSPECAO", " CORTE", "", "CHECKOUT"]
    + ["FATURAMENTO"] * 3
)
_LOTS = [
    "",
    " 7",
    "7",
    "1000",
    "999",
    "LOTE-É",
    "Ａ",
    "\U0001f455",
    *(f"OF-{n}" for n in range(40)),
]
_DAYS = [datetime(2024, 12, 31, 22), datetime(2025, 3, 9, 0)]
_DAYS += [datetime(2025, 3, 24, 7) + timedelta(n) for n in range(34)]
_LAGS = [
    0,
    0,
    0.4,
    1,
    1.001,
    -1,
    -1.001,
    -90,
    3600,
    3600.5,
    3601,
    7200,
    7200.001,
    86400 * 3,
    86400 * 40,
]
_CORRUPTIONS = [
    {"Status": "1"},
    {"Status": None},
    {"Status": ABSENT, "status": 1},
    {"QuantidadeItens": "-007"},
    {"QuantidadeItens": 1.0},
    {"IdentificadorExterno": 1000},
    {"Operador": "op-1"},
    {"Operador": None},
    {"Canal": "x" * 51},
    {"Nota": {"Status": [1, None]}},
    {"DataHoraEvento": "2025-04-01 08:00:00"},
    {"DataHoraEvento": "2025-02-30T08:00"},
    {"DataHoraEvento": "2025-04-30T23:59:59.999"},
    {"DataHoraEvento": "2018-11-04T03:30:00+00:00"},
    {"DataHoraEvento": "2025-04-01T00:10-00:30"},
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [_generate_event(rng) for _ in range(1500)]
    events += [
        make_event("TIED", "CORTE", n % 3, "08:00", operator_id="TERMINAL")
        for n in range(150)
    ]
    events += [
        make_event("OLD", "PICKING", 0, "1969-12-31 23:58:30"),
        make_event("OLD", "PICKING", 1, "1970-01-01 00:01:10"),
    ]
    event_by_stage_hour = {
        (row["stage"], row["event_date"], row["event_hour"]): row
        for row in events
        if row["stage"] in ROUTE
    }
    event_by_lot = {row["lot_id"].rstrip().upper(): row for row in events[:12]}
    return {
        "stage_events": events,
        "queue_messages": _generate_messages(rng, events),
        "outbound_events": _generate_outbound_events(rng),
        "stored_cycles": [
            row
            | {
                "cycle_start": row["event_ts"],
                "cycle_end": row["event_ts"] + timedelta(n),
                "cycle_minutes": -n,
            }
            for row in event_by_lot.values()
            for n in range(rng.choice([1, 2]))
        ],
        "stored_throughput": [
            row | {"stage": _vary_case_or_padding(rng, row["stage"]), "total_items": 10}
            for row in list(event_by_stage_hour.values())[::2]
        ],
        "stored_durations": [
            row | {"stage": _vary_case_or_padding(rng, row["stage"]), "avg_minutes": 60}
            for row in list(event_by_stage_hour.values())[::3]
        ],
        "route_steps": [
            {"stage": _vary_case_or_padding(rng, stage), "step_no": 10 * n}
            for n, stage in enumerate(ROUTE)
        ],
    }


def _vary_case_or_padding(rng: random.Random, text: str) -> str:
    return rng.choice([text, text, text.lower(), text + "  "])


def _generate_event(rng: random.Random, lot_ids: list[str] = _LOTS) -> dict:
    lot_id = "AVULSO" if rng.random() < 1 / 3 else rng.choice(lot_ids)
    day = (
        rng.choice(_DAYS)
        if lot_id == "AVULSO" or rng.random() < 0.05
        else _DAYS[lot_ids.index(lot_id) % len(_DAYS)]
    )
    event_ts = day + timedelta(
        minutes=30 * rng.randrange(9), seconds=rng.choice([0, 0, 0, 0.003, 59.997])
    )
    stage = rng.choice(_STAGES[:4] if lot_id.endswith("3") else _STAGES)
    # When a timestamp was rounded up to a full hour, its calendar columns still refer to the previous hour.
    calendar_ts = event_ts - timedelta(milliseconds=rng.choice([0] * 9 + [1]))
    return make_event(
        _vary_case_or_padding(rng, lot_id),
        _vary_case_or_padding(rng, stage),
        rng.choice([0, 0, 0, 0, 1, 1, 1, 1, 2, 7]),
        calendar_ts,
        event_ts=event_ts,
        event_id=rng.choice(["k-", "K-", "é-"]) + f"{rng.getrandbits(48):012x}",
        origin=rng.choice([0] * 9 + [3]),
        process=_vary_case_or_padding(rng, rng.choice(["SERIADO", "SOB MEDIDA"])),
        channel=_vary_case_or_padding(rng, rng.choice(["ATACADO", ""])),
        operator_id=_vary_case_or_padding(
            rng, rng.choice(["TERMINAL", "TERMINAL", "M1", "M2", "M3", ""])
        ),
        operator_name=rng.choice(["Operator 1", "Operator 2"]),
        item_count=rng.choice([10] * 6 + [0, -3, 2**31 - 1, -(2**31)]),
        stage_position=rng.choice([STAGE_POSITIONS.get(stage, 1)] * 30 + [0, 2, 9]),
        received_at=event_ts + timedelta(seconds=rng.choice(_LAGS)),
    )


def _generate_messages(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    new_events = [
        _generate_event(rng, _LOTS[::4] + [f"NEW-{n}" for n in range(12)])
        for _ in range(500)
    ]
    messages = [(row["received_at"], to_message_body(row)) for row in new_events]
    for row in rng.sample(new_events, 40) + rng.sample(stored_events, 20):
        duplicate_body = to_message_body(
            row,
            id=_vary_case_or_padding(rng, row["event_id"].upper()),
            Origem=rng.choice([0, 1]),
        )
        messages.append(
            (row["received_at"] + timedelta(rng.choice([-1, 0, 50])), duplicate_body)
        )
    for corruption in _CORRUPTIONS * 3:
        row = rng.choice([rng.choice(new_events), _generate_event(rng)])
        messages += [
            (row["received_at"], to_message_body(row, **corruption))
        ] * rng.choice([1, 2])
    valid_body = to_message_body(new_events[0])
    messages += [
        (new_events[0]["received_at"], body)
        for body in [
            None,
            "",
            " null ",
            valid_body[:-1],
            valid_body * 2,
            f"[{valid_body}]",
        ]
    ]
    rng.shuffle(messages)
    return [
        {"message_id": n, "received_at": received_at, "body": body}
        for n, (received_at, body) in enumerate(messages)
    ]


def _generate_outbound_events(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        {"stage": None},
        {"operator_info": None},
        {"operator_info": {"operator_id": "M1"}},
        {"lot_id": "x" * 101},
    ]
    rows = []
    for _ in range(300):
        row = _generate_event(rng)
        row["operator_info"] = {
            "operator_id": row["operator_id"],
            "operator_name": 'Line\nbreak "quoted" \\',
        }
        row["event_ts"] += timedelta(microseconds=rng.choice([0, 1666, 1667, 2999]))
        rows += [row | rng.choice([{}] * 30 + invalid_overrides)] * rng.choice(
            [1, 1, 1, 2]
        )
    return rows
