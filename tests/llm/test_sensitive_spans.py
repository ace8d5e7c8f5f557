"""Tests for secret and PII detection. All credentials, addresses and numbers are synthetic."""

import random
import string
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.llm.personal_data import (
    find_personal_data,
    with_personal_data,
    redact_personal_data,
)
from lotflow.llm.secret_scan import SecretScanner, with_secrets, redact_secrets
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    corpus,
)

CARD_NUMBER = "4111111111111111"
RANDOM_KEY = "q7Zx9KfT2mWv8LbN4cRj6HsY"
SECRET_FRAGMENTS = [
    *"token API_KEY apikey Passwd ſecret AKIA ABCD1234 abcdef012345".split(),
    *"=: \"'x",
]
PII_FRAGMENTS = [
    *"b.c 25 256 007 1.2.3.4 555 4111".split(),
    CARD_NUMBER,
    *"a_@.- +1()é",
]
hypothesis_settings = settings(
    max_examples=1000, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def scanner(tokenizer_dir) -> SecretScanner:
    return SecretScanner(str(tokenizer_dir / "byte_bpe_50k.tiktoken"))


def extract_matches(spans, text: str) -> list[tuple]:
    return [(span.kind, text[span.start : span.end]) for span in spans]


@hypothesis_settings
@given(
    st.lists(st.sampled_from(SECRET_FRAGMENTS), min_size=6, max_size=30).map("".join)
)
def test_base_secret_spans_match_reference_patterns(scanner, text):
    assert [span[:3] for span in scanner.find(text) if span.is_base] == by_hand.secrets(
        text
    )


@hypothesis_settings
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_base_pii_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_personal_data(text) if span.is_base
    ] == by_hand.personal_data(text)


def test_detects_adjacent_emails():
    text = "a@b.c_d@e.f @g.h@i.j"
    assert extract_matches(find_personal_data(text), text) == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("email", "g.h@i.j"),
    ]


def test_detects_random_keys_by_low_token_efficiency(scanner):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert (
        sum(
            extract_matches(scanner.find(f"use {key}."), f"use {key}.")
            == [("random", key)]
            for key in keys
        )
        >= 297
    )


@pytest.mark.parametrize(
    "text",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "/orders/123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "D41D8CD98F00B204E9800998ECF8427E",
        f"sha384-{RANDOM_KEY}",
        f"checksum: {RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        "2025-05-06-10-48-09-598322",
        "AbstractSingletonProxyFactoryBean maximum_number_of_open_connections /usr/share/applications/editor",
    ],
)
def test_digests_and_identifiers_are_not_flagged_as_secrets(scanner, text):
    assert scanner.find(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 ASAP",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83WEST12345698765432", []),
        ("529.982.247-25 and 529.982.247-26", [("cpf", "529.982.247-25")]),
        (f"10.0.0.7 {CARD_NUMBER}", [("ip", "10.0.0.7"), ("pan", CARD_NUMBER)]),
        (
            f"+1 (202) 555-0143 {CARD_NUMBER}",
            [("tel", "+1 (202) 555-0143"), ("pan", CARD_NUMBER)],
        ),
        ("4111111111111112, 1.2.3.256", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN: 666-09-9999", []),
        ("shelf 219-09-9999", []),
        ("call (202) 555-0143", [("tel", "(202) 555-0143")]),
        ("call about invoice (202) 555-0143", []),
        (
            "from 2001:db8::8a2e:370:7334 at 2025:10:48",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
    ],
)
def test_validates_pii_with_checksums_and_context(text, expected):
    assert extract_matches(find_personal_data(text), text) == expected


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        find_personal_data(f"{word} 10.2.3.4")[0].score
        for word in ("version", "see", "client")
    ]
    assert scores == [0.3, 0.6, 0.9]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "1.", "a@", "+1(", "AB12", "token "])
def test_scans_long_repetitive_text_in_linear_time(scanner, piece):
    text = piece * 100_000 + "1"
    start_time = time.process_time()
    scanner.find(text)
    find_personal_data(text)
    assert time.process_time() - start_time < 10


def test_offsets_count_code_points(spark, scanner):
    docs_df = corpus(
        spark, [f"\U0001f642é a@example.com token='{RANDOM_KEY}'", *EDGE_CASE_TEXTS]
    )
    first_row, *edge_case_rows = collect_sorted_by_id(
        with_secrets(with_personal_data(docs_df), scanner)
    )
    spans = first_row["personal_data"] + first_row["secrets"]
    assert [(span["kind"], span["start"], span["end"]) for span in spans] == [
        ("email", 3, 16),
        ("assign", 17, 48),
    ]
    assert not any(row["personal_data"] or row["secrets"] for row in edge_case_rows)


def test_redaction_changes_only_detected_spans(spark, scanner):
    docs_df = corpus(
        spark,
        [
            f"mail a@example.com or {CARD_NUMBER}@example.com, key {RANDOM_KEY}.",
            *EDGE_CASE_TEXTS,
        ],
    )
    redacted_df = redact_secrets(redact_personal_data(docs_df), scanner)
    expected = ["mail [EMAIL] or [EMAIL], key [RANDOM].", *EDGE_CASE_TEXTS]
    assert collect_column(redacted_df, "text") == expected
    assert collect_column(redacted_df, "n_chars") == [
        None if text is None else len(text) for text in expected
    ]
