"""Multivariate anomaly detection on lot routing, timing, operators and item counts."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
    zeroifnull,
)

from lotflow.functions.clock import minutes_between
from lotflow.functions.events import status_sort_key, is_finish, is_restart, is_start
from lotflow.operators.frames import normalise_columns
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.operators.windows import (
    nearest_non_null_agg,
    with_row_number,
    build_ordered_groups,
    join_skewed_lookup,
)
from lotflow.sources.scratch import materialise

FEATURES = (
    "lot_size",
    "count_spread",
    "stages_finished",
    "repeated_finishes",
    "unpaired_scans",
    "restarts",
    "operators",
    "total_time",
    "longest_gap",
    "rarest_move",
    "rarest_posting",
)
# Added to the covariance diagonal so that a feature with zero variance among normal lots has a finite scale.
_VARIANCE_FLOOR = 0.01
# The baseline is refitted without the lots whose initial score is above this quantile.
_INLIER_FRACTION = 0.95


def lot_traits(events: DataFrame) -> DataFrame:
    """Return one row per lot with its event count (`events`) and its log-scaled `FEATURES`."""
    lot_groups = build_ordered_groups(
        normalise_columns(events, *LOT_STAGE_KEY, "operator_id"),
        ["lot_id"],
        ["event_ts", status_sort_key(), "event_id"],
    )
    transitions = lot_groups.before(
        previous=nearest_non_null_agg(struct("stage", "status", "event_ts"))
    ).rows.select(
        *LOT_STAGE_KEY,
        F.hash("event_id").alias("event_hash"),
        "status",
        "operator_id",
        "item_count",
        zeroifnull(minutes_between("previous.event_ts", "event_ts")).alias("gap"),
        xxhash64("previous.stage", "previous.status", "stage", "status").alias("move"),
        xxhash64("operator_id", "stage").alias("posting"),
    )
    enriched = steps = materialise(transitions, "lot-steps")
    # Transition (`move`) rarity is conditional on the target stage and status.
    # Operator-stage assignment (`posting`) rarity is conditional on the operator.
    for name, partition_cols in {
        "move": ["stage", "status"],
        "posting": ["operator_id"],
    }.items():
        enriched = join_skewed_lookup(
            enriched,
            _compute_surprisal(steps, name, partition_cols),
            name,
            spread_by="event_hash",
        )

    stage_stats = enriched.groupBy(*LOT_STAGE_KEY).agg(
        count("*").alias("events"),
        count_if(is_start()).alias("starts"),
        count_if(is_finish()).alias("finishes"),
        count_if(is_restart()).alias("restarts"),
        count_distinct("operator_id").alias("operators"),
        F.min("item_count").cast("long").alias("fewest_items"),
        F.max("item_count").cast("long").alias("most_items"),
        F.sum("gap").alias("time"),
        F.max("gap").alias("gap"),
        F.max("move_rarity").alias("move_rarity"),
        F.max("posting_rarity").alias("posting_rarity"),
    )
    feature_aggs = {
        "lot_size": greatest(F.max("most_items"), lit(0)),
        "count_spread": F.max("most_items") - F.min("fewest_items"),
        "stages_finished": count_if(col("finishes") > 0),
        "repeated_finishes": F.sum(greatest(col("finishes") - 1, lit(0))),
        "unpaired_scans": F.sum(F.abs(col("starts") - col("finishes"))),
        "restarts": F.sum("restarts"),
        "operators": F.sum(col("operators") - 1),
        "total_time": F.sum("time"),
        "longest_gap": F.max("gap"),
    }
    return stage_stats.groupBy("lot_id").agg(
        F.sum("events").alias("events"),
        *(log1p(agg_expr).alias(name) for name, agg_expr in feature_aggs.items()),
        F.max("move_rarity").alias("rarest_move"),
        F.max("posting_rarity").alias("rarest_posting"),
    )


def rank_lot_anomalies(events: DataFrame) -> DataFrame:
    """Rank all lots by their Mahalanobis distance from the inlier mean.

    The distance accounts for correlated features: a large lot may take longer, and a reworked one
    may involve more operators. `main_reason` is the feature that contributes most to the distance.
    """
    lots = materialise(lot_traits(events), "lot-traits")
    initial_scores = _with_anomaly_score(lots, normal=lots)
    threshold = initial_scores.agg(
        percentile_approx("score", _INLIER_FRACTION)
    ).first()[0]
    scored = _with_anomaly_score(
        lots, normal=initial_scores.filter(col("score") <= threshold)
    )
    ranking = scored.select(
        "lot_id", "score", "main_reason", "events", (-col("score")).alias("usualness")
    )
    return with_row_number(
        materialise(ranking, "lot-scores"), ["usualness", "lot_id"], "place"
    ).drop("usualness")


def _compute_surprisal(
    steps: DataFrame, col_name: str, partition_cols: list[str]
) -> DataFrame:
    """Return the negative log of each `col_name` value's relative frequency within its `partition_cols` group."""
    surprisal = log(
        F.sum("count").over(Window.partitionBy(*partition_cols)) / col("count")
    )
    return materialise(
        steps.groupBy(*partition_cols, col_name)
        .count()
        .select(col_name, surprisal.alias(f"{col_name}_rarity")),
        "rarities",
    )


def _with_anomaly_score(lots: DataFrame, normal: DataFrame) -> DataFrame:
    mean, covariance = _mean_and_covariance(normal)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance + _VARIANCE_FLOOR * np.identity(len(FEATURES))
    )
    # ZCA whitening decorrelates the features while keeping each as close as possible to its original.
    whitening = eigenvectors @ np.diag(eigenvalues**-0.5) @ eigenvectors.T

    def compute_contribution(weights: np.ndarray) -> Column:
        terms = " + ".join(
            f"{weight:.17e} * {name}" for weight, name in zip(weights, FEATURES)
        )
        return F.pow(expr(terms) - float(weights @ mean), 2)

    contributions = col("parts")
    return lots.withColumn(
        "parts", array(*map(compute_contribution, whitening))
    ).withColumns(
        {
            "score": sqrt(sum(contributions[index] for index in range(len(FEATURES)))),
            "main_reason": element_at(
                lit(list(FEATURES)),
                array_position(contributions, array_max(contributions)).cast("int"),
            ),
        }
    )


def _mean_and_covariance(lots: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and covariance matrix of the features."""
    lot_count, mean, stddev = lots.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if lot_count < 2:
        return np.array(mean if lot_count else [0.0] * len(FEATURES)), np.zeros(
            (len(FEATURES), len(FEATURES))
        )
    vectors = lots.select(array_to_vector(array(*FEATURES)).alias("traits"))
    correlation = np.nan_to_num(
        Correlation.corr(vectors, "traits").first()[0].toArray()
    )
    return np.array(mean), correlation * np.outer(stddev, stddev)
