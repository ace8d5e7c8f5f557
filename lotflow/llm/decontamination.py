"""Detect benchmark contamination in training documents using winnowing.

A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
Its fingerprint is the minimum hash of its k-grams. Documents are fingerprinted the same way, so a
document that contains a window is guaranteed to contain its fingerprint.

1. Join document fingerprints with benchmark fingerprints.
2. Expand each match to the document windows that selected that fingerprint.
3. Join those candidates with the benchmark windows on their words to rule out hash collisions.

The first join runs map-side if the benchmark's fingerprint count is within the broadcast limit, and as
a shuffle join otherwise. Shuffle joins are salted on skewed fingerprints and windows.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    sort_array,
)

from lotflow.llm.batches import make_row_udf
from lotflow.llm.corpus import (
    broadcast_if_small,
    join_on_row_key,
    row_key,
    sanitised_text,
)
from lotflow.llm.hashing import ngram_hashes, winnow, word_hashes
from lotflow.llm.salting import SkewedKeys
from lotflow.settings import Setting
from lotflow.sources.scratch import materialise

# Maximum number of benchmark fingerprints (8 bytes each) to broadcast to every task.
MAX_BROADCAST_FINGERPRINTS = Setting(
    "spark.lotflow.maxBroadcastFingerprints", 8_000_000
)

_SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATOR_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATOR_BYTES),
)
_ITEM_SCHEMA = "length int, fingerprints array<long>, windows array<binary>"
_SCAN_SCHEMA = (
    "n_words long, candidates array<struct<window: binary, positions: array<int>>>"
)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Compute the overlap of each row of `docs` with `benchmark`, which has `item_id` and `text` columns.

    Returns `doc_id`, `n_words`, `hit_words` (zero-based positions of the words in any matching window) and
    `item_ids` (sorted IDs of the matching items). Null texts and texts without words have no windows or
    matches. Duplicate `item_id`s are listed once; items with a null ID are matched but not listed.
    """
    scanned, matches = _find_window_matches(
        docs, benchmark, _Winnower(window_words, gram_words), "inner"
    )
    hits = matches.groupBy("row").agg(
        sort_array(array_distinct(flatten(collect_set("positions")))).alias(
            "hit_words"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return (
        scanned.select("row", "n_words")
        .join(hits, "row", "left")
        .select("row.doc_id", "n_words", *array_cols)
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop rows that contain any benchmark window. All other rows are kept, including duplicates."""
    _, matches = _find_window_matches(
        docs, benchmark, _Winnower(window_words, gram_words), "left_semi"
    )
    contaminated = materialise(matches.select("row").distinct(), "contaminated")
    return join_on_row_key(docs, broadcast_if_small(contaminated), "left_anti")


@dataclass(frozen=True)
class _Winnower:
    window_words: int
    gram_words: int

    def item(self, text: bytes) -> tuple[int, np.ndarray, list[bytes]]:
        """Return a benchmark item's window length, fingerprints and windows."""
        words = _normalised_words(text)
        if not words:
            return 0, np.empty(0, np.int64), []
        length = min(self.window_words, len(words))
        windows = {
            b" ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        }
        return length, self.fingerprints(text, [length]), sorted(windows)

    def fingerprints(self, text: bytes, lengths: Sequence[int]) -> np.ndarray:
        hashes = word_hashes(_normalised_words(text))
        return np.unique(
            np.concatenate([self._chosen(hashes, length)[0] for length in lengths])
        )

    def scan(
        self, text: bytes, known: Sequence[int], lengths: Sequence[int]
    ) -> tuple[int, list[tuple]]:
        """Return the word count and the windows whose fingerprint is in `known`, which must be sorted."""
        words = _normalised_words(text)
        hashes = word_hashes(words)
        known = np.asarray(known, np.int64)
        positions = defaultdict(set)
        for length in lengths if len(known) else ():
            fingerprints, window_counts = self._chosen(hashes, length)
            is_hit = (
                known.take(known.searchsorted(fingerprints), mode="clip")
                == fingerprints
            )
            for start in np.flatnonzero(is_hit.repeat(window_counts)).tolist():
                positions[b" ".join(words[start : start + length])].update(
                    range(start, start + length)
                )
        return len(words), [
            (window, sorted(word_positions))
            for window, word_positions in positions.items()
        ]

    def _chosen(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in text order and the number of consecutive windows that selected each."""
        gram_words = min(self.gram_words, length)
        ngrams = ngram_hashes(hashes, gram_words)
        positions, window_counts = np.unique(
            winnow(ngrams, length - gram_words + 1), return_counts=True
        )
        return ngrams[positions].view(np.int64), window_counts


def _normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, winnower: _Winnower, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and their matches: one row per window (and per item, for an inner join)."""
    text = sanitised_text().cast("binary")
    items = benchmark.select(
        "item_id", make_row_udf(winnower.item, _ITEM_SCHEMA)(text).alias("item")
    ).select("item_id", "item.*")
    items = materialise(items, "benchmark")
    scanned = _scan_with_fingerprint_join(
        docs.select(row_key().alias("row"), text.alias("text")), items, winnower
    )
    scanned = materialise(scanned.select("row", "scan.*"), "candidates")
    windows = items.select("item_id", explode("windows").alias("window"))
    candidates = scanned.select("row", inline("candidates"))
    return scanned, SkewedKeys.of(candidates, "window").join(
        candidates, windows, spread_by="row", how=how
    )


def _scan_with_fingerprint_join(
    texts: DataFrame, items: DataFrame, winnower: _Winnower
) -> DataFrame:
    """Join document and benchmark fingerprints, and add each text's word count and candidate windows as `scan`."""
    lengths = [
        row.length
        for row in items.filter(col("length") > 0).select("length").distinct().collect()
    ]
    item_fingerprints = items.select(
        explode("fingerprints").alias("fingerprint")
    ).distinct()
    if item_fingerprints.count() <= MAX_BROADCAST_FINGERPRINTS.value(
        items.sparkSession
    ):
        known = np.sort(item_fingerprints.toArrow()["fingerprint"].to_numpy())
        return texts.withColumn(
            "scan",
            make_row_udf(
                partial(winnower.scan, known=known, lengths=lengths), _SCAN_SCHEMA
            )("text"),
        )

    fingerprints_col = make_row_udf(
        partial(winnower.fingerprints, lengths=lengths), "array<long>"
    )("text")
    doc_fingerprints = materialise(
        texts.select("row", explode(fingerprints_col).alias("fingerprint")),
        "fingerprints",
    )
    hits = SkewedKeys.of(doc_fingerprints, "fingerprint").join(
        doc_fingerprints, materialise(item_fingerprints, "wanted"), spread_by="row"
    )
    with_hits = texts.join(
        hits.groupBy("row").agg(collect_set("fingerprint").alias("hits")), "row", "left"
    )
    scan_udf = make_row_udf(partial(winnower.scan, lengths=lengths), _SCAN_SCHEMA)
    return with_hits.withColumn(
        "scan", scan_udf("text", sort_array(coalesce("hits", array())))
    )
