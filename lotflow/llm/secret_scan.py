"""Secret detection: known credential formats by regex, and unknown ones by characters per token.

A BPE vocabulary compresses natural language and code to three or more characters per token. Random
strings compress poorly and stay under two, regardless of alphabet. Digests and identifiers are just
as random but grant no access, so they are excluded before this check. The scan is map-only.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from lotflow.llm.spans import Span, sort_and_prune_spans, mask_spans, with_spans

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SHORTEST_ASSIGNED_VALUE = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_HARMLESS = re.compile(
    r"""
      [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}  # MD5 and SHA
    | sha(?:1|256|384|512)-.+                                # subresource integrity
    | (?:.*[/_-])? [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} /?  # UUID, also ending a path or name
    | (?-i: [0-7][0-9A-HJKMNP-TV-Z]{25} )                    # ULID
    | (?-i: Qm[1-9A-HJ-NP-Za-km-z]{44} )                     # IPFS content id
    | [0-9+/_-]+                                             # numbers, dates and rules
    """,
    re.VERBOSE | re.IGNORECASE,
)
# Prefixes that immediately precede a digest or embedded data.
_HARMLESS_PREFIX = re.compile(
    r"""(?:\b(?:md5|sha-?\d+|h1|checksum|digest|etag|commit)["':=\x20]+|;base64,)\Z""",
    re.I,
)
_PREFIX_CHARS = 16
# Tokenize long strings in chunks, since BPE merging can take quadratic time in the length of a piece.
_PART_CHARS = 512


class SecretScanner:
    """Detects secret spans of the `BASE_KINDS` and of kind "random".

    A random span is a run of at least `min_length` base64 or base64url characters averaging fewer than
    `max_chars_per_token` under the vocabulary in `ranks_file`, a `.tiktoken` file that is only needed
    on the driver. Random spans are scored in tokens per character; base spans score 1.
    """

    def __init__(
        self, ranks_file: str, max_chars_per_token: float = 1.9, min_length: int = 20
    ):
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._candidate = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._max_chars_per_token = max_chars_per_token

    def find(self, text: str) -> list[Span]:
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _SHORTEST_ASSIGNED_VALUE
        )
        matches_by_kind = zip(
            BASE_KINDS, (assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text))
        )
        base_spans = [
            Span(kind, *match.span(), 1.0, True)
            for kind, matches in matches_by_kind
            for match in matches
        ]
        return sort_and_prune_spans([*base_spans, *self._random_strings(text)])

    def chars_per_token(self, value: str) -> float:
        chunks = (
            value[start : start + _PART_CHARS]
            for start in range(0, len(value), _PART_CHARS)
        )
        return len(value) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_strings(self, text: str) -> Iterator[Span]:
        for match in self._candidate.finditer(text):
            start, end = match.span()
            if _HARMLESS.fullmatch(match[0]) or _HARMLESS_PREFIX.search(
                text, max(start - _PREFIX_CHARS, 0), start
            ):
                continue
            if (ratio := self.chars_per_token(match[0])) < self._max_chars_per_token:
                yield Span("random", start, end, 1 / ratio, False)


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add `secrets`, the detected spans sorted by start offset; empty for null, empty and secret-free texts.

    An "assign" span runs from the keyword to the end of the value. Spans with the same start follow
    the order of `BASE_KINDS`.
    """
    return with_spans(docs, "secrets", scanner.find)


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Mask every secret in `text`. No rows are dropped, and null texts remain null."""
    return mask_spans(docs, scanner.find)
