"""Estimates, fitted models and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.models import predictions
from lotflow.models.anomalies import rank_lot_anomalies
from lotflow.models.families import cluster_lots
from lotflow.models.forecast import forecast_throughput
from lotflow.models.operator_pace import operator_pace
from lotflow.models.outlook import open_lot_outlook
from lotflow.models.remaining_work import remaining_work
from lotflow.reports import estimates, pace
from lotflow.sources.dataset import read_events, read_route
from lotflow.sources.scratch import materialise

# By default, models train on data before this date and predict from this date onward.
CUTOFF = date(2025, 4, 1)


def approx_active_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lots per stage by day, month and all time from materialised daily sketches."""
    sketches = materialise(
        estimates.build_daily_lot_sketches(read_events(spark, data_dir)), "lot-sketches"
    )
    return estimates.estimate_active_lots(sketches)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of visit duration per stage and month."""
    return estimates.estimate_duration_percentiles(read_events(spark, data_dir))


def approx_frequent_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all or heavily reused lot ids, which skew monthly mean durations."""
    return estimates.estimate_frequent_lots(read_events(spark, data_dir))


def stage_pace_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in each stage's typical duration."""
    return pace.detect_pace_change_points(read_events(spark, data_dir))


def stage_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a standard time and control limits for each stage, excluding outliers."""
    return pace.compute_control_limits(read_events(spark, data_dir))


def expected_remaining_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the steps and minutes remaining after each stage, including rework loops."""
    return remaining_work(read_events(spark, data_dir))


def forecast_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each open lot's production exit time and completion probability."""
    return open_lot_outlook(read_events(spark, data_dir))


def operator_pace_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's relative pace, controlling for stage."""
    return operator_pace(read_events(spark, data_dir))


def predict_visit_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each stage visit's duration as of its start."""
    return predictions.predict_visit_minutes(read_events(spark, data_dir), cutoff)


def predict_cycle_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each lot's cycle time as of its entry into production."""
    return predictions.predict_cycle_minutes(read_events(spark, data_dir), cutoff)


def predict_lot_rework(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which new lots are likely to need rework, to prioritise them for inspection."""
    return predictions.predict_rework(read_events(spark, data_dir), cutoff)


def forecast_daily_throughput(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each route stage's daily finished items for the next two weeks."""
    return forecast_throughput(
        read_events(spark, data_dir), read_route(spark, data_dir), cutoff
    )


def cluster_lot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lots by their workload per stage, for capacity planning."""
    return cluster_lots(read_events(spark, data_dir), read_route(spark, data_dir))


def detect_unusual_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lots by a combined anomaly score over route, timing, operator and count features."""
    return rank_lot_anomalies(read_events(spark, data_dir))
