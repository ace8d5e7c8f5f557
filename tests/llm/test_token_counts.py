import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lotflow.llm.token_counts import (
    PrefixTokenCounter,
    max_prefix_length,
    with_prefix_tokens,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\xa0\x85\x1c'ra0",
    "  ",
    "'re",
    "'ll",
    "'s",
    "aa",
    "the",
    "ing",
    "00",
]
FRAGMENTS += [".", "=", "--", "é", "中", "\U0001f642", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary) -> PrefixTokenCounter:
    return PrefixTokenCounter(vocabulary)


@pytest.fixture(scope="module")
def encoded_length(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=16).map("".join)
)
def test_prefix_counts_match_tokenizer(counter, encoded_length, text):
    assert counter.counts(text).tolist() == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


def test_whitespace_handling_matches_tokenizer(counter, encoded_length):
    texts = [
        f"a {chr(code_point)}\n\n{chr(code_point)} b" for code_point in range(0x3100)
    ]
    assert [counter.counts(text)[-1] for text in texts] == list(
        map(encoded_length, texts)
    )


@pytest.mark.parametrize("piece", ["a", "=", " ", "ab", "中"])
def test_counts_prefixes_of_very_long_pretoken(counter, encoded_length, piece):
    counts = counter.counts(piece * 30_000)
    end_offsets = (777, 29_999, len(counts) - 1)
    assert [counts[end] for end in end_offsets] == [
        encoded_length((piece * 30_000)[:end]) for end in end_offsets
    ]


def test_finds_longest_prefix_within_token_budget(spark, vocabulary, encoded_length):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        "internationalization <|endoftext|> telecommunications",
    ]
    counts_df = with_prefix_tokens(
        with_token_counts(corpus(spark, texts), vocabulary, budget=5), vocabulary
    )
    rows = collect_sorted_by_id(
        counts_df.withColumn("from_table", max_prefix_length(col("prefix_tokens"), 5))
    )
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        counts = [encoded_length(text[:end]) for end in range(len(text) + 1)]
        assert (row["prefix_tokens"], row["n_tokens"]) == (counts, counts[-1])
        assert (
            row["fitting_chars"]
            == row["from_table"]
            == max(end for end, count in enumerate(counts) if count <= 5)
        )
    # The last text fits the token budget even though some of its prefixes exceed it.
    assert max(rows[-1]["prefix_tokens"]) > 5 and rows[-1]["fitting_chars"] == len(
        texts[-1]
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(str(tokenizer_dir / "word_bpe_49k.json"))
