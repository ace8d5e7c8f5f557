"""Exact token counts for every prefix of a text, by dynamic programming over a byte-level BPE vocabulary.

Truncating a text changes how its end is encoded, so a prefix's token count cannot be derived from the
token offsets of the full text. However, a token sequence is a valid BPE encoding if and only if every
adjacent pair is. Of all tokens ending at a position, exactly one therefore forms a valid pair with the
last token of the preceding prefix, and

    count[end] = count[end - length of that token] + 1.

The table is filled in one pass, after which length, budget and truncation queries are lookups. The
operators are map-only and require no shuffle.
"""

import json
import re
from array import array
from collections.abc import Callable, Hashable
from math import inf
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    nullifzero,
    reverse,
    size,
    struct,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from lotflow.llm.batches import make_row_udf
from lotflow.llm.corpus import sanitised_text, with_struct_fields

# Unicode's White_Space characters.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_LEADING_SPACE = re.compile(f"[{_SPACE}]{{2,}}")
# A word of Latin letters and its leading space form a single piece, so pre-tokenization can be skipped.
_PLAIN_WORD = re.compile(" ?+[A-Za-zÀ-ÖØ-öø-ÿ]++")
# No token spans a word and the space or ASCII symbol after it, so these units can be counted independently.
_UNIT = re.compile(
    rf"{_PLAIN_WORD.pattern}(?=[\x00-\x7F])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+"
)
# Contractions that pre-tokenize as one piece, but as two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_UNIT_LENGTH = 48


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, budget: int = 512
) -> DataFrame:
    """Add `n_tokens` and `fitting_chars`, the length of the longest prefix of at most `budget` tokens.

    Both are 0 for null and empty texts. Each special token in a text counts as one token, and no BOS or
    EOS token is added. `tokenizer_file` is a `tokenizers` JSON file that is only needed on the driver.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")
    counter = PrefixTokenCounter(tokenizer_file)

    def count_tokens(text: str) -> tuple[int, int]:
        counts = counter.counts(text)
        return counts[-1], np.flatnonzero(counts <= budget)[-1]

    return with_struct_fields(
        docs,
        make_row_udf(count_tokens, "n_tokens long, fitting_chars long")(
            sanitised_text()
        ),
    )


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the `prefix_tokens` array, where element n is the token count of the first n characters.

    Persist it to call `max_prefix_length` with any budget later, without needing the tokenizer.
    """
    prefix_counts = make_row_udf(
        PrefixTokenCounter(tokenizer_file).counts, "array<int>"
    )(sanitised_text())
    return with_struct_fields(docs, struct(prefix_counts.alias("prefix_tokens")))


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix within `budget`. Note that a longer prefix can have fewer tokens."""
    within_budget = transform(
        reverse(prefix_tokens), lambda n_tokens: n_tokens <= budget
    )
    return size(prefix_tokens) - nullifzero(array_position(within_budget, True))


class _BoundedCache(dict):
    """Memoizes a function for the keys that pass `should_cache`, evicting all entries when full."""

    def __init__(
        self, function: Callable, should_cache: Callable[[Hashable], bool] | None = None
    ):
        self.function, self.worth = function, should_cache

    def __missing__(self, key: Hashable):
        value = self.function(key)
        if self.worth is None or self.worth(key):
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PrefixTokenCounter:
    """Counts the tokens in every prefix of a text. Token ids are assigned to single bytes first, then in merge order."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text("utf-8"))
        _require_plain_byte_level(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)

        token_ids = {
            byte: token_id for token_id, byte in enumerate(sorted(ByteLevel.alphabet()))
        }
        self._parts: list[tuple[int, int] | None] = [None] * len(token_ids)
        self._merged: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = token_ids.get(left), token_ids.get(right)
            # A merge is unreachable if an earlier merge always crosses the boundary between its two parts.
            if None not in pair and self._stay_apart(*pair):
                token_ids[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)

        # The vocabulary maps printable bytes to themselves and the rest, in order, to code points from U+0100.
        placeholders = (
            symbol for symbol in sorted(ByteLevel.alphabet()) if ord(symbol) > 255
        )
        self._spelling = [
            chr(byte) if chr(byte) in token_ids else next(placeholders)
            for byte in range(256)
        ]
        # Pack each token pair into one integer cache key, which is much faster to look up than a tuple.
        vocab_size = len(self._parts)
        self._tokens = ahocorasick.Automaton()
        for token_text, token_id in token_ids.items():
            self._tokens.add_word(
                token_text, (token_id, len(token_text), token_id * vocab_size)
            )
        self._tokens.make_automaton()
        self._are_neighbours = _BoundedCache(
            lambda pair_key: self._stay_apart(
                pair_key % vocab_size, pair_key // vocab_size
            )
        )
        self._steps_of = _BoundedCache(
            self._unit_steps, lambda unit: len(unit) <= _MAX_CACHED_UNIT_LENGTH
        )

    def counts(self, text: str) -> np.ndarray:
        """Return an array where element n is the token count of `text[:n]` encoded on its own."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            # An incomplete special token is encoded as ordinary text.
            counts[start : match.end()] = counts[start] + self.counts(
                text[start : match.end() - 1]
            )
            counts[match.end()] = counts[match.start()] + 1
            start = match.end()
        deltas = b"".join(map(self._steps_of.__getitem__, _UNIT.findall(text, start)))
        counts[start + 1 :] = counts[start] + np.frombuffer(deltas, np.int32).cumsum(
            dtype=np.int32
        )
        return counts

    def _unit_steps(self, unit: str) -> bytes:
        """Return the token count delta for each character of a unit, packed as 32-bit integers."""
        if _PLAIN_WORD.fullmatch(unit):
            counts = [
                0,
                *self._piece_counts(
                    unit.encode().decode("latin-1").translate(self._spelling), 0
                ),
            ]
        else:
            counts = self._split_counts(unit)
        if not unit.isascii():
            counts = [
                count
                for count, byte in zip(counts, unit.encode() + b"\0")
                if byte & 0xC0 != 0x80
            ]
        return array("i", [*map(sub, counts[1:], counts)]).tobytes()

    def _split_counts(self, unit: str) -> list[int]:
        """Return the token count at every byte offset, including 0, of a unit that may contain several pieces."""
        counts = [0]
        for piece, _ in self._splitter.pre_tokenize_str(unit):
            counts += self._piece_counts(piece, counts[-1])
            if piece in _LONG_CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        if leading_space := _LEADING_SPACE.match(unit):
            # Trailing whitespace in a prefix is pre-tokenized as a single piece.
            [(piece, _)] = self._splitter.pre_tokenize_str(leading_space[0])
            counts[1 : len(piece) + 1] = self._piece_counts(piece, 0)
        return counts

    def _piece_counts(self, piece: str, initial_count: int) -> list[int]:
        """Compute the token count after each byte of a piece by dynamic programming."""
        last_tokens: list[int | None] = [None] * len(piece)
        counts = [initial_count + 1] * len(piece)
        is_valid_pair = self._are_neighbours
        for end, candidate in self._tokens.iter(piece):
            if last_tokens[end] is None:
                token_id, length, pair_key_offset = candidate
                if length > end:
                    last_tokens[end] = token_id
                elif is_valid_pair[last_tokens[end - length] + pair_key_offset]:
                    last_tokens[end], counts[end] = token_id, counts[end - length] + 1
        return counts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as exactly those two tokens.

        Undoes their merges in reverse order, looking for a merge across the token boundary that would
        have been applied earlier. For merges of equal rank, the leftmost is applied first.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            parts = self._parts[max(left, right)]
            if parts is None:
                return True
            if left > right:
                rank_limit, left = left, parts[1]
            else:
                rank_limit, right = right + 1, parts[0]
        return False


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
        model.get("ignore_merges"),
    ]
    unsupported_options += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if "merges" not in model or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer that leaves the text as it is"
        )
