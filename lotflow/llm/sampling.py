"""Deterministic, size-bounded sampling of labelled rows for fitting small models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

MAX_LABELS = 500

# Minimum weight per text, which also bounds the number of rows in a sample.
_MIN_TEXT_BYTES = 64
# Oversample before enforcing the exact budget, since deduplication shrinks the sample.
_HEADROOM = 2.0


def sample_texts(labelled_df: DataFrame, max_bytes: int) -> list[tuple]:
    """Collect about `max_bytes` of distinct, labelled, non-empty (`label`, `text`) rows; see `balanced_sample`."""
    non_empty_df = labelled_df.select("label", "text").filter(col("text") != "")
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
    return sorted(
        map(tuple, balanced_sample(non_empty_df, weight, max_bytes).collect())
    )


def balanced_sample(df: DataFrame, weight: Column, budget: int) -> DataFrame:
    """Sample distinct rows by content hash, stratified so that each `label` gets an equal share of `budget`.

    Each label gets at least one row, and its total weight is less than its share plus one row. Rows with
    a null label are dropped. Raises `ValueError` if there are more than `MAX_LABELS` labels.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 11) / float(2**53)
    hashed_df = df.dropna(subset="label").withColumns(
        {"weight": weight, "draw": hash_fraction}
    )
    label_stats = (
        hashed_df.groupBy("label")
        .agg(F.sum("weight"), F.min("draw"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not label_stats:
        return df.limit(0)

    label_budget = budget / len(label_stats)
    thresholds = [
        max(_HEADROOM * label_budget / total_weight, min_draw)
        for _, total_weight, min_draw in label_stats
    ]
    threshold = map_from_arrays(
        lit([row.label for row in label_stats]), lit(thresholds)
    )[col("label")]
    preceding_window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed_df.filter(col("draw") <= threshold)
        .distinct()
        .withColumn("spent", zeroifnull(F.sum("weight").over(preceding_window)))
        .filter(col("spent") < label_budget)
        .select(*df.columns)
    )
