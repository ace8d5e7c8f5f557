"""Quality filtering using only built-in Spark functions: two base rules and a likelihood ratio.

Token unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over these
buckets is fitted on trusted documents and one on the whole raw corpus (Xie et al., 2023). A document's
score is the mean log ratio of the two over its n-grams. Typical text scores near 0, and text that is
common in the corpus but rare in the trusted set scores far lower. The threshold is fixed, so the
result is deterministic and independent of other documents' scores.

Fitting shuffles at most one row per bucket per task. Scoring is map-only.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotflow.llm.corpus import (
    WORD_PATTERN,
    unique_column_name,
    sanitised_text,
    with_struct_fields,
    split_words,
)
from lotflow.operators.frames import with_column_no_pushdown

# A token is either a run of letters and digits or a run of punctuation.
_TOKEN = r"[\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}\s]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Log ratios are stored as fixed-point integers in units of 1 / _SCALE so that their sums are exact.
_SCALE = 10_000


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted to raw probability, multiplied by `_SCALE`."""

    scaled: tuple[int, ...]

    def mean_over(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        # The optimizer constant-folds this into a single array literal.
        lookup_table = split(lit(",".join(map(str, self.scaled))), ",").cast(
            "array<long>"
        )

        def compute_mean(tokens: Column) -> Column:
            def score_token(token: Column, index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    token, get(tokens, index + 1), len(self.scaled)
                )
                return lookup_table[unigram] + lookup_table[bigram]

            total = aggregate(
                transform(tokens, score_token),
                lit(0).cast("long"),
                lambda acc, ratio: acc + ratio,
            )
            return total / (greatest(size(tokens), lit(1)) * 2.0 * _SCALE)

        return _evaluate_once(_tokens(text), compute_mean)


def fit_ngram_ratios(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 16_384,
    smoothing: float = 4.0,
) -> NgramRatios:
    """Fit log ratios from the n-gram counts of both DataFrames, collecting only the per-bucket totals.

    Raw counts are scaled to the trusted total, and `smoothing` is added to both per bucket. An n-gram
    missing from a small trusted set by chance thus has little effect, and an empty set gives all zeros.
    """
    tokens = _tokens(sanitised_text()).alias("tokens")
    tokens_df = raw_df.select(tokens, lit(False).alias("trusted")).union(
        trusted_df.select(tokens, lit(True))
    )
    ngrams = array(
        *_ngram_buckets(col("token"), get("tokens", col("index") + 1), buckets)
    )
    # A non-outer explode would make Spark add a filter for empty arrays, tokenizing every text twice.
    counts = (
        tokens_df.select("*", posexplode_outer("tokens").alias("index", "token"))
        .dropna(subset="token")
        .select("trusted", explode(ngrams).alias("bucket"))
        .groupBy("bucket")
        .agg(
            count_if(~col("trusted")).alias("raw"), count_if("trusted").alias("trusted")
        )
        .collect()
    )
    raw_scale = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    ratios = {
        row.bucket: (row.trusted + smoothing) / (row.raw * raw_scale + smoothing)
        for row in counts
    }
    return NgramRatios(
        tuple(round(_SCALE * log(ratios.get(bucket, 1))) for bucket in range(buckets))
    )


def with_quality(
    docs: DataFrame, ratios: NgramRatios, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add each document's quality metrics and the `kept` flag.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (occurrences of #*$%&|<>);
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in any three-word window that occurs more than once;
    - `base_failed`: too few words, or too many repeated words;
    - `log_ratio`: the score, which must be at least `min_log_ratio` for a document to be `kept`.

    A value exactly at a threshold passes. Null texts and texts without words get 0 for every metric and fail.
    """
    return with_struct_fields(docs, _assess_quality(ratios, thresholds))


def remove_low_quality(
    docs: DataFrame, ratios: NgramRatios, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that `with_quality` marks as `kept`, preserving duplicates and the input schema."""
    kept_col = unique_column_name(docs)
    return (
        with_column_no_pushdown(
            docs, kept_col, _assess_quality(ratios, thresholds)["kept"]
        )
        .filter(col(kept_col))
        .drop(kept_col)
    )


def _assess_quality(ratios: NgramRatios, thresholds: Thresholds) -> Column:
    def compute_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _evaluate_once(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields, ratios.mean_over(text).alias("log_ratio"))

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        is_kept = ~base_failed & (metrics["log_ratio"] >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    metrics = _evaluate_once(
        sanitised_text(),
        lambda text: _evaluate_once(
            split_words(text), lambda words: compute_metrics(text, words)
        ),
    )
    return _evaluate_once(metrics, apply_thresholds)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows in O(n log n) time.

    Sorting makes duplicate windows adjacent. Primitive longs sort fastest, so candidates are first found
    by a hash with the position packed into its low 32 bits. Only those are then sorted again by their text.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def find_duplicates(
        values: Column, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        def find_adjacent_duplicates(sorted_values: Column) -> Column:
            match_indices = F.filter(
                _indices(size(sorted_values)),
                lambda i: is_equal(sorted_values[i], get(sorted_values, i - 1)),
            )
            duplicate_indices = array_distinct(
                flatten(transform(match_indices, lambda i: array(i - 1, i)))
            )
            return transform(duplicate_indices, lambda i: sorted_values[i])

        return _evaluate_once(sort_array(values), find_adjacent_duplicates)

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    starts = _indices(size(words) - _WINDOW_WORDS + 1)
    keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_window(start)), 32).bitwiseOR(start),
    )
    candidates = find_duplicates(
        keys, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
    )
    duplicates = find_duplicates(
        transform(candidates, resolve_window),
        lambda left, right: left["window"] == right["window"],
    )
    covered_indices = transform(
        duplicates,
        lambda window: sequence(window["start"], window["start"] + _WINDOW_WORDS - 1),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(covered_indices)))
    ).otherwise(0)


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _ngram_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. The last token is paired with an end-of-text marker."""
    bigram_hash = xxhash64(token, coalesce(next_token, lit("")))
    return pmod(xxhash64(token), lit(buckets)), pmod(bigram_hash, lit(buckets))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once. A plain column could be inlined and recomputed per element."""
    return transform(array(value), func)[0]
