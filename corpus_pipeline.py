"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and order.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and processes the
full output of the previous stage. The first four stages preserve their input columns, regardless of
name. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lotflow.llm import recipe
from lotflow.llm.curriculum import training_order
from lotflow.llm.decontamination import remove_contaminated
from lotflow.llm.personal_data import redact_personal_data
from lotflow.llm.quality_rules import remove_low_quality
from lotflow.llm.simhash import remove_near_duplicates
from lotflow.llm.tables import read_benchmark, read_documents, read_labels
from lotflow.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or dissimilar to the trusted documents."""
    return remove_low_quality(
        docs, recipe.fit_trusted_ratios(docs, read_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    return remove_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir), window_words=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and update `n_chars`. No rows are dropped."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per occurrence in the mix.

    Documents with no words are excluded, and a null source is treated as its own source.
    Adds or replaces `size`, `source_size`, `target`, `epoch` and `position`.
    """
    return training_order(recipe.apply_training_mix(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising intermediate results as Parquet in the shared scratch directory."""
    *cleaning_stages, (_, mixing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in cleaning_stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return mixing_stage(spark, docs, sf_dir)
