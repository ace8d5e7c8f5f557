"""Duration and rework predictions from the features available when work starts.

Each function trains on work that ended before `cutoff`, scores work that starts on or after it, and
returns the actual outcome alongside the prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from lotflow.functions.events import is_cycle_start
from lotflow.functions.text import normalised
from lotflow.models.regression import OUTLIER_RESIDUAL, DurationModel, RiskModel
from lotflow.operators.cycles import cycle_spans
from lotflow.operators.visits import visits
from lotflow.operators.windows import join_skewed_lookup
from lotflow.reports.flow import compute_stage_outcomes
from lotflow.sources.scratch import materialise

# Shrinkage prior: an operator's mean residual gets a weight of 0.5 at this many visits.
_OPERATOR_PRIOR_VISITS = 10
# Keeps predictions finite for extreme item counts; e^20 minutes is about 900 years.
_MAX_LOG_MINUTES = 20.0


def predict_visit_minutes(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict visit duration from the stage, process, lot size and operator."""
    labelled_visits = visits(events).select(
        "event_id",
        "stage",
        "process",
        concat_ws("|", "stage", "process").alias("stage_process"),
        normalised("operator_id").alias("operator_id"),
        "item_count",
        "start_ts",
        "finish_ts",
        col("visit_minutes").alias("actual_minutes"),
    )
    labelled_visits = materialise(labelled_visits, "visits")
    training = labelled_visits.filter(col("finish_ts") < _midnight(cutoff))
    model = DurationModel.fit(
        training, "actual_minutes", ["stage", "process", "stage_process"]
    )

    # Operator cardinality grows with the plant, so keep operator effects in a lookup table outside the model.
    residual = _clamp(
        log1p("actual_minutes") - col("log_minutes"),
        -OUTLIER_RESIDUAL,
        OUTLIER_RESIDUAL,
    )
    effect = F.sum(residual) / (count("*") + _OPERATOR_PRIOR_VISITS)
    effects = materialise(
        model.predict(training).groupBy("operator_id").agg(effect.alias("effect")),
        "effects",
    )

    holdout = labelled_visits.filter(col("start_ts") >= _midnight(cutoff))
    scored = model.predict(
        join_skewed_lookup(holdout, effects, "operator_id", spread_by="event_id")
    )
    predicted = _minutes(col("log_minutes") + zeroifnull("effect"))
    return scored.select(
        "event_id", "stage", "actual_minutes", predicted.alias("predicted_minutes")
    )


def predict_cycle_minutes(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict each lot's cycle time from its process, channel and size. Non-positive cycles are excluded."""
    lots = materialise(
        _cycles_with_start_attributes(events).filter(col("cycle_minutes") > 0), "lots"
    )
    training = lots.filter(col("cycle_end") < _midnight(cutoff))
    model = DurationModel.fit(training, "cycle_minutes", ["process", "channel"])
    return model.predict(lots.filter(col("cycle_start") >= _midnight(cutoff))).select(
        "lot_id",
        col("cycle_minutes").alias("actual_minutes"),
        greatest(_minutes(col("log_minutes")), lit(1.0)).alias("predicted_minutes"),
    )


def predict_rework(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a lot repeats a stage from its process, channel and size."""
    outcomes = (
        compute_stage_outcomes(events)
        .filter("reworked")
        .select("lot_id", "reworked")
        .distinct()
    )
    lots = materialise(
        _cycles_with_start_attributes(events)
        .join(outcomes, "lot_id", "left")
        .fillna(False, ["reworked"]),
        "lots",
    )
    training = lots.filter(greatest("cycle_start", "cycle_end") < _midnight(cutoff))
    model = RiskModel.fit(training, "reworked", ["process", "channel"])
    scored = model.predict(lots.filter(col("cycle_start") >= _midnight(cutoff)))
    return scored.select("lot_id", "reworked", col("risk").alias("rework_risk"))


def _cycles_with_start_attributes(events: DataFrame) -> DataFrame:
    """Return cycles with the lot attributes from their earliest start event."""
    start_event = F.min(
        when(
            is_cycle_start(),
            struct("event_ts", "event_id", "process", "channel", "item_count"),
        )
    )
    return (
        cycle_spans(events, start_event.alias("opening"))
        .select("*", "opening.*")
        .drop("opening")
    )


def _midnight(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _minutes(log_minutes: Column) -> Column:
    return expm1(_clamp(log_minutes, 0.0, _MAX_LOG_MINUTES))
