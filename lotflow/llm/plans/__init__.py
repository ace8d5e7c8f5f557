"""Predefined pipelines that run the corpus operators on a directory of tables with production parameters.

Each plan is a function of `(spark, data_dir)` that returns one row per row of `documents`; see `tables`
for the input schemas. The `.sql` files are reference implementations used by the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from lotflow.llm import personal_data, recipe, secret_scan
from lotflow.llm.classifier import fit_classifier, with_class_score
from lotflow.llm.decontamination import benchmark_overlap
from lotflow.llm.language import fit_language_model, with_language
from lotflow.llm.passages import deduplicate_passages
from lotflow.llm.quality_rules import with_quality
from lotflow.llm.simhash import near_duplicate_groups
from lotflow.llm.tables import read_benchmark, read_documents, read_labels
from lotflow.llm.token_counts import with_token_counts


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context limit, and its truncation offset."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir),
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        limit,
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", n_bytes, "n_tokens", over_limit, "fitting_chars")


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Locate credentials and other high-entropy strings in each document."""
    scanner = secret_scan.SecretScanner(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    scanned_df = secret_scan.with_secrets(read_documents(spark, data_dir), scanner)
    return scanned_df.select(
        "doc_id", *_span_summary(col("secrets"), secret_scan.BASE_KINDS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of the item ids."""
    overlap_df = benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones from each document."""
    deduplicated_df = deduplicate_passages(read_documents(spark, data_dir))
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return deduplicated_df.select(
        "doc_id",
        (col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document: addresses and phone, card, account or identity numbers."""
    scanned_df = personal_data.with_personal_data(read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id", *_span_summary(col("personal_data"), personal_data.BASE_KINDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by first position."""
    positions_df = recipe.apply_training_mix(read_documents(spark, data_dir))
    first_position = get("positions", 0).alias("position")
    mix_df = positions_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return mix_df.orderBy(asc_nulls_last("position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split (two thirds of the documents)."""
    docs = read_documents(spark, data_dir)
    predictions_df = with_language(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    n_switches = greatest(size("lang_spans") - 1, lit(0)).alias("n_switches")
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", n_switches
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a classifier fitted on the training split."""
    docs = read_documents(spark, data_dir)
    train_labels = (
        read_labels(spark, data_dir)
        .filter(~_is_held_out())
        .withColumnRenamed("quality", "label")
    )
    scored_df = with_class_score(docs, fit_classifier(docs, train_labels), label=1)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, similarity to trusted text, and filter result."""
    docs = read_documents(spark, data_dir)
    quality_df = with_quality(
        docs, recipe.fit_trusted_ratios(docs, read_labels(spark, data_dir))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def _tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    """Flag the third of the ids that are excluded from training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _span_summary(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    """Return columns for the span count per base kind, a digest of the base spans, and all spans as a string."""

    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(serialize_spans(F.filter(spans, lambda span: span["is_base"])), 256)
    return [
        *map(count_spans, base_kinds),
        digest.alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
