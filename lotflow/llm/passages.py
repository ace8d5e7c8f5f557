"""Deduplicate passages across a corpus while preserving the rest of each document.

Paragraphs are bucketed with MinHash LSH, candidates are verified by exact Jaccard similarity, and only
the first paragraph of each connected component is kept; see `minhash`.

Paragraph matching misses passages embedded in a longer paragraph or spread over short lines. To catch
these, each sliding window of `min_words` also gets a single-row band: the minimum hash of its excerpts
(n-grams of `excerpt_words`). Identical windows select the same excerpt, which is removed from every
document except the first.

Words are compared in lower case. Identical paragraphs and excerpts are identified by 64-bit digests.
"""

import re
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    inline,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_digest

from lotflow.llm.batches import make_row_udf
from lotflow.llm.components import with_component_leader
from lotflow.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    join_on_row_key,
    row_key,
    unique_column_name,
    sanitised_text,
    replace_text,
)
from lotflow.llm.hashing import ngram_hashes, winnow, word_hashes
from lotflow.llm.minhash import LshBands, Jaccard, find_verified_edges
from lotflow.operators.frames import with_column_no_pushdown
from lotflow.operators.windows import min_agg, build_ordered_groups
from lotflow.sources.scratch import materialise

_WORD = re.compile(WORD_PATTERN)
_OUTLINE_SCHEMA = """
    paragraphs array<struct<start: int, end: int, node: long, buckets: array<long>>>,
    excerpt_starts array<int>, excerpt_lengths array<int>, excerpt_digests array<long>
"""
_REMOVAL_SCHEMA = "text string, spans array<struct<start: int, end: int>>, words long"


class PassageRules:
    """Matching rules for passage deduplication.

    Paragraphs are split on `separator`. Those shorter than `min_words`, such as headings and boilerplate,
    are skipped. The rest are near-duplicates if their Jaccard similarity is at least `threshold`. A pair
    at the threshold is detected with probability at least `recall`, rising with similarity.

    A verbatim passage of at least `min_words` is always detected; one shorter than `excerpt_words` never
    is. At most `min_words - excerpt_words` words remain at either end of a removed passage.
    """

    def __init__(
        self,
        min_words: int = 50,
        excerpt_words: int = 40,
        shingle_words: int = 5,
        threshold: float = 0.8,
        recall: float = 0.998,
        permutations: int = 80,
        separator: str = "\n",
    ):
        if not 0 < shingle_words <= excerpt_words <= min_words:
            raise ValueError("expected 0 < shingle_words <= excerpt_words <= min_words")
        if not separator.encode().isspace():
            raise ValueError("the separator must be ASCII white space")
        self.min_words = min_words
        self.excerpt_words = excerpt_words
        self.separator = separator.encode()
        self.jaccard = Jaccard(shingle_words, threshold)
        self.bands = LshBands(threshold, recall, permutations)

    def outline(
        self, text: str
    ) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's paragraphs with their LSH buckets, and its selected excerpts. Offsets are in words."""
        lines = [line.split() for line in text.lower().encode().split(self.separator)]
        hashes = word_hashes([word for line in lines for word in line])
        shingles = ngram_hashes(hashes, self.jaccard.shingle_words)
        shingle_overlap = self.jaccard.shingle_words - 1
        paragraphs = [
            (
                start,
                end,
                _digest(hashes[start:end]),
                self.bands.buckets(shingles[start : end - shingle_overlap]),
            )
            for start, end in pairwise(accumulate(map(len, lines), initial=0))
            if end - start >= self.min_words
        ]
        return paragraphs, *self._excerpts(hashes)

    def _excerpts(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return excerpt starts, lengths and digests, merging identical excerpts that overlap in repetitive text."""
        excerpts = ngram_hashes(hashes, self.excerpt_words)
        starts = np.unique(
            winnow(excerpts, self.min_words - self.excerpt_words + 1)
        ).astype(np.int32)
        digests = excerpts[starts].view(np.int64)
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (digests[1:] != digests[:-1]) | (
            np.diff(starts) > self.excerpt_words
        )
        ends = starts[np.roll(is_first, -1)] + self.excerpt_words
        return starts[is_first], ends - starts[is_first], digests[is_first]


def deduplicate_passages(
    docs: DataFrame, rules: PassageRules | None = None
) -> DataFrame:
    """Remove duplicate paragraphs and passages from `text`, keeping the first occurrence of each.

    Adds `n_removed_words` and `removed_spans` (code point offsets into the original text). All rows are kept,
    even if their text becomes empty; null text stays null. Rows with the same ID and text count as one
    document and get the same result. Within a document, duplicate paragraphs are removed but passages are not.
    """
    rules = rules or PassageRules()
    texts = docs.select(row_key().alias("row"), sanitised_text().alias("text"))
    outlines = texts.select(
        "row", make_row_udf(rules.outline, _OUTLINE_SCHEMA)("text").alias("outline")
    ).select("row", "outline.*")
    outlines = materialise(outlines, "outlines")
    duplicates = _find_duplicate_paragraphs(texts, outlines, rules).unionByName(
        _find_duplicate_excerpts(outlines)
    )
    spans = materialise(_merged(duplicates), "repeats")

    temp_name = unique_column_name(docs)
    spans_by_doc = spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias(temp_name)
    )
    df = join_on_row_key(docs, broadcast_if_small(spans_by_doc, spans.count()), "left")
    temp_col = col(temp_name)
    df = with_column_no_pushdown(
        df,
        temp_name,
        make_row_udf(_remove_spans, _REMOVAL_SCHEMA)(
            when(temp_col.isNotNull(), sanitised_text()), temp_col
        ),
    )
    df = df.withColumns(
        {"n_removed_words": temp_col["words"], "removed_spans": temp_col["spans"]}
    )
    return replace_text(df, temp_col["text"]).drop(temp_name)


def _find_duplicate_paragraphs(
    texts: DataFrame, outlines: DataFrame, rules: PassageRules
) -> DataFrame:
    paragraphs = outlines.select("row", inline("paragraphs"))
    members = paragraphs.select("node", struct("row", "start", "end").alias("member"))
    edges = find_verified_edges(
        paragraphs, partial(_fetch_paragraph_words, texts, members), rules.jaccard
    )
    return (
        with_component_leader(members, edges)
        .filter(col("member") != col("leader"))
        .select("member.*")
    )


def _fetch_paragraph_words(
    texts: DataFrame, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Re-read the words of each paragraph in `nodes` from one document that contains it."""
    locations = (
        members.groupBy("node").agg(F.min("member").alias("first")).join(nodes, "node")
    )
    locations = materialise(locations.select("node", "first.*"), "places")
    spans_by_doc = locations.groupBy("row").agg(
        collect_list(struct("node", "start", "end")).alias("places")
    )
    extracted_col = make_row_udf(
        _extract_word_spans, "array<struct<node: long, words: binary, size: int>>"
    )("text", "places")
    paragraphs = texts.join(
        broadcast_if_small(spans_by_doc, locations.count()), "row"
    ).select(inline(extracted_col))
    return paragraphs.dropDuplicates(["node"])


def _find_duplicate_excerpts(outlines: DataFrame) -> DataFrame:
    excerpt_structs = arrays_zip("excerpt_starts", "excerpt_lengths", "excerpt_digests")
    excerpts = outlines.select(
        "row", inline(excerpt_structs).alias("start", "length", "digest")
    )
    with_first_doc = (
        build_ordered_groups(excerpts, ["digest"], ["row"])
        .overall(first=min_agg(col("row")))
        .rows
    )
    end = col("start") + col("length")
    return with_first_doc.filter(col("row") != col("first")).select(
        "row", "start", end.alias("end")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(window_spec))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _digest(hashes: np.ndarray) -> int:
    return int.from_bytes(xxh3_64_digest(hashes), signed=True)


def _extract_word_spans(text: str, places: list[dict]) -> list[tuple]:
    words = text.lower().encode().split()
    return [
        (
            span["node"],
            b" ".join(words[span["start"] : span["end"]]),
            span["end"] - span["start"],
        )
        for span in places
    ]


def _remove_spans(
    text: str | None, spans: list[dict] | None
) -> tuple[str | None, list[tuple], int]:
    """Remove word spans and their trailing whitespace, keeping whitespace that ends a partially retained line."""
    if not spans:
        return None, [], 0
    word_offsets = [match.span() for match in _WORD.finditer(text)] + [
        (len(text), len(text))
    ]
    retained_parts = []
    removed_spans = []
    position = 0
    for span in spans:
        start = word_offsets[span["start"]][0]
        end = word_offsets[span["end"] - 1][1]
        next_start = word_offsets[span["end"]][0]
        keep_newline = (
            "\n" in text[end:next_start] and start > 0 and text[start - 1] != "\n"
        )
        retained_parts.append(text[position:start])
        removed_spans.append((start, end))
        position = end if keep_newline else next_start
    return (
        "".join(retained_parts) + text[position:],
        removed_spans,
        sum(span["end"] - span["start"] for span in spans),
    )
