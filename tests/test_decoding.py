"""Tests for message decoding. All messages are synthetic, and many are deliberately corrupted."""

import json
import random

import pytest
from pyspark.sql.types import BinaryType

from lotflow.operators.decoding import (
    decode_messages,
    message_times,
    decode_valid_events,
    with_text_body,
)
from lotflow.schemas import EVENT, LONG, schema
from lotflow.sources.dataset import read_messages
from tests import by_hand
from tests.support import (
    ABSENT,
    at,
    body,
    collect_dicts,
    make_df,
    make_messages_df,
    get_physical_plan,
    collect_tuples,
)


def reasons(spark, bodies: list[str]) -> list[str | None]:
    return [
        row[1]
        for row in collect_tuples(
            decode_messages(make_messages_df(spark, bodies)),
            "message_id",
            "reject_reason",
        )
    ]


def first(raw_fields: str, **overrides) -> str:
    """Prepend raw JSON fields to an otherwise valid message body."""
    return "{" + raw_fields + "," + body(**overrides)[1:]


def last(raw_fields: str, **overrides) -> str:
    return body(**overrides)[:-1] + "," + raw_fields + "}"


ACCEPTED_CASES = [
    (body(), {"lot_id": "1000", "status": 1, "operator_name": "Operator 1"}),
    (f" \r\n{json.dumps(json.loads(body()), indent=2)}\t", {"status": 1}),
    (body(Status=ABSENT, status=1), {"status": 0}),
    (
        body(Status=7, QuantidadeItens=-(2**31), Canal=""),
        {"status": 7, "item_count": -(2**31), "channel": ""},
    ),
    (body(Etapa="\U0001f455" * 50 + "  "), {"stage": "\U0001f455" * 50 + "  "}),
    (body(Etapa='{"a":1}'), {"stage": '{"a":1}'}),
    (body(Nota='\\"' * 300_000), {"status": 1}),
    (last(r'"Etapa":"Ç👕\/\n"'), {"stage": "Ç\U0001f455/\n"}),
    (last('"Status":-0'), {"status": 0}),
    (last('"Status":2'), {"status": 2}),
    (first('"Status":"x"'), {"status": 1}),
    (first('"Operador":"x"'), {"operator_id": "op-1"}),
    (
        last('"Operador":{"Id":3,"Id":"b","Nome":"n","x":{"a":1,"a":2}}'),
        {"operator_id": "b"},
    ),
    (
        last('"x":{"Status":"ok","a":1,"a":[1e999,null]},"seal":1,"failed":"x"'),
        {"status": 1},
    ),
]

REJECTED_CASES = {
    "null_message": [None, "null", " null\n"],
    "malformed_json": [
        "",
        " ",
        "{bad",
        '""',
        "17",
        json.dumps(body()),
        f"[{body()}]",
        body() * 2,
        f"{body()},{body()}",
        body() + "]}",
        body() + " x",
        body()[:-1],
        "﻿" + body(),
        '{}],"items":[{},' + body(),
        body().replace('"', "'"),
        last(""),
        last('"x":NaN'),
        last('"Status":01'),
        last('"Etapa":"a\tb"'),
        first(r'"Etapa":"\q'),
        first(r'"Operador":"\q'),
    ],
    "bad_type": [
        *(
            body(Status=value)
            for value in ["1", "", None, 1.0, 1.5, True, [1], 2**31, 10**40]
        ),
        *(body(IdentificadorExterno=value) for value in [1000, False, ["a"], {}]),
        *(
            body(Operador=value)
            for value in [
                "x",
                "",
                '{"Id":"a","Nome":"b"}',
                [],
                0,
                {"Id": 1, "Nome": "b"},
            ]
        ),
        body(DataHoraEvento=1746400000),
        body(Status="1", Etapa=ABSENT),
        last('"Status":1e0'),
        last('"Status":null'),
        last('"Operador":3'),
        last('"Status":{"a":1,"a":2}', Status=ABSENT),
        last('"Status":{"a":1,"a":2}'),
        last('"Etapa":{"a":1,"a":2}'),
        last('"Etapa":[{"a":1,"a":2},3]'),
    ],
    "missing_field": [
        "{}",
        body(Etapa=None),
        body(id=ABSENT, Id="k-01"),
        body(Operador=None),
        body(Operador={"Id": "op-1"}),
        body(Canal=ABSENT, DataHoraEvento="soon"),
        last('"Operador":null'),
        last('"Operador":{"Id":"op-2"}'),
    ],
    "bad_timestamp": [
        body(DataHoraEvento=ABSENT),
        body(DataHoraEvento=None),
        body(DataHoraEvento="", Etapa="x" * 51),
    ],
    "too_long": [
        body(Etapa="x" * 51),
        body(id=" " + "x" * 36),
        body(Canal="\n" * 200_000),
    ],
}

TIMESTAMP_CASES = {
    "2025-04-01": ("2025-04-01 00:00", "2025-04-01 00:00"),
    "2025-04-01T08:00+00:00": ("05:00", "05:00"),
    "2025-04-01T08:00:00Z": ("08:00", "08:00"),
    "2025-04-01T08:00:00+14:00": ("2025-03-31 15:00", "2025-03-31 15:00"),
    "2025-04-01T08:00:00.1234567-03:00": ("08:00:00.123456", "08:00:00.123"),
    "2025-04-01T08:00:00.001666": ("08:00:00.001666", "08:00"),
    "2025-04-01T08:00:00.005": ("08:00:00.005", "08:00:00.007"),
    "2025-04-30T23:59:59.9999999999999999": (
        "2025-04-30 23:59:59.999999",
        "2025-05-01 00:00",
    ),
    "2025-03-09T02:30:00": ("2025-03-09 02:30", "2025-03-09 02:30"),
    "2018-01-15T01:30:00+00:00": ("2018-01-14 23:30", "2018-01-14 23:30"),
    "1753-01-01T00:00": ("1753-01-01 00:00", "1753-01-01 00:00"),
    "9999-12-31T23:59:59.998": ("9999-12-31 23:59:59.998", "9999-12-31 23:59:59.997"),
}

INVALID_TIMESTAMPS = [
    "2025",
    "2025-04-01Z",
    "2025-04-01-03:00",
    "2025-04-01T08",
    "2025-04-01 08:00:00",
    "2025-04-01T08:00:00\n",
    "2025-04-01T08:00:00z",
    "2025-04-01T08:00:00.",
    "2025-04-01T08:00:00.12345678901234567",
    "2025-04-01T08:00:00+14:01",
    "2025-04-01T08:00:00+99:99",
    "2025-04-01T24:00:00",
    "2025-04-01T08:00:60",
    "2025-02-29",
    "0000-01-01",
    "1752-12-31T23:59:59.9999",
    "1752-12-31T23:00:00-14:00",
    "1753-01-01T00:00:00+00:00",
    "9999-12-31T23:59:59.999",
    "9999-12-31T23:00:00-14:00",
]


def decoded(spark, bodies: list[str | None], **options) -> list[dict]:
    return collect_dicts(
        decode_messages(make_messages_df(spark, bodies), **options).orderBy(
            "message_id"
        )
    )


def test_accepts_valid_messages(spark):
    for row, (text, expected) in zip(
        decoded(spark, [text for text, _ in ACCEPTED_CASES]),
        ACCEPTED_CASES,
        strict=True,
    ):
        assert (row["reject_reason"], {name: row[name] for name in expected}) == (
            None,
            expected,
        ), text[:400]


@pytest.mark.parametrize("reason", REJECTED_CASES)
def test_rejects_invalid_messages(spark, reason):
    rows = decoded(spark, REJECTED_CASES[reason])
    assert [row["body"] for row in rows] == REJECTED_CASES[reason]
    assert [
        (row["reject_reason"], row["body"])
        for row in rows
        if row["reject_reason"] != reason
    ] == []


def test_parses_timestamps(spark):
    timestamps_df = message_times(
        make_messages_df(
            spark,
            [
                body(DataHoraEvento=text)
                for text in [*TIMESTAMP_CASES, *INVALID_TIMESTAMPS]
            ],
        )
    )
    actual = {
        row["time_text"]: tuple(row.values())[2:]
        for row in collect_dicts(timestamps_df)
    }
    for text, (local_time, stored_time) in TIMESTAMP_CASES.items():
        local_ts = at(local_time)
        assert actual[text] == (
            local_ts,
            at(stored_time),
            local_ts.year,
            local_ts.month,
            local_ts.date(),
            local_ts.hour,
        ), text
    assert [text for text in INVALID_TIMESTAMPS if actual[text] != (None,) * 6] == []


def test_converts_utc_offsets_to_given_time_zone(spark):
    [row] = decoded(
        spark, [body(DataHoraEvento="2025-04-01T08:00:00-03:00")], zone="Asia/Kolkata"
    )
    assert row["event_ts"] == at("16:30")


def test_repair_fixes_only_quoted_integers_and_space_separated_timestamps(spark):
    cases = [
        body(QuantidadeItens="-012", DataHoraEvento="2025-04-01 08:30"),
        *(
            body(QuantidadeItens=value)
            for value in ["1234567890", "+1", " 1", "1\n", "١", None, 1.0]
        ),
        body(DataHoraEvento="2025-04-01  08:30"),
    ]
    rows = decoded(spark, cases, repair=True)
    assert (rows[0]["item_count"], rows[0]["event_ts"]) == (-12, at("08:30"))
    assert [row["reject_reason"] for row in rows] == [
        None,
        *["bad_type"] * 7,
        "bad_timestamp",
    ]


def test_fuzzed_messages_match_reference_decoder(spark):
    rng = random.Random(1)
    noise = [
        *'{}[]",:\\ \n\x00-.0e',
        "null",
        "true",
        "é",
        r"A",
        '"Status":',
        '"Operador":',
        '"Etapa":3,',
        '"x":{},',
    ]
    bodies = []
    for _ in range(20_000):
        text = rng.choice(
            [
                body(),
                body(
                    Nota=[1, {"a": "b"}], DataHoraEvento="2025-04-01T08:00:00.5-03:00"
                ),
            ]
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *noise])
                + text[start + rng.choice([0, 0, 1, 2, 9]) :]
            )
        bodies.append(text)
    results = [
        row["reject_reason"] or {name: row[name] for name in EVENT.names}
        for row in decoded(spark, bodies)
    ]
    mismatches = [
        (text, actual)
        for text, actual in zip(bodies, results, strict=True)
        if actual != by_hand.decode(text)
    ]
    assert mismatches[:5] == []


def test_replaces_invalid_utf8_per_unicode_standard(spark):
    rng = random.Random(2)
    alphabet = (
        b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xc7\xe0\xe7\xed\xef\xf0\xf3\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5_000)
    ] + ["�".encode()]
    payload_schema = schema(id=LONG, data=BinaryType())
    payloads_df = make_df(
        spark,
        [{"id": n, "data": data} for n, data in enumerate(payloads)],
        payload_schema,
    )
    texts = [data.decode(errors="replace") for data in payloads]
    expected = [(n, text, text.encode() != payloads[n]) for n, text in enumerate(texts)]
    assert collect_tuples(with_text_body(payloads_df, "data")) == expected


def test_filtering_valid_events_does_not_reparse_json(spark, awkward_dir):
    messages_df = read_messages(spark, awkward_dir)
    parse_counts = [
        get_physical_plan(df).count("from_json")
        for df in (decode_messages(messages_df), decode_valid_events(messages_df))
    ]
    assert parse_counts[0] == parse_counts[1]


@pytest.mark.parametrize(
    "value",
    ["9" * 20_000, "[" * 10_000 + "]" * 10_000],
    ids=["long number", "deep array"],
)
def test_oversized_value_is_ignored_in_unknown_field_and_rejected_in_known_field(
    spark, value
):
    bodies = [
        first(f'"Nota":{value}'),
        last(f'"Nota":{value}'),
        last(f'"Status":{value}'),
        last(f'"Etapa":{value}'),
    ]
    assert reasons(spark, bodies) == [None, None, "bad_type", "bad_type"]


def test_duplicate_operator_key_uses_last_value_even_if_invalid(spark):
    bodies = [
        last(f'"Operador":{value}')
        for value in ('"{x"', '"{}"', '"null:"', "[]", "null")
    ]
    assert reasons(spark, bodies) == ["bad_type"] * 4 + ["missing_field"]
