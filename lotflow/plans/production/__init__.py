"""Reports on throughput, lots, flow, routes and operators."""

from pyspark.sql import DataFrame, SparkSession

from lotflow.operators.visits import visits_with_restarts
from lotflow.reports import flow, lots, output, pace, routes, workforce
from lotflow.sources.dataset import read_events, read_route


def monthly_duration_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's monthly mean duration, both unweighted and weighted by pair count."""
    return output.build_monthly_duration_grid(read_events(spark, data_dir))


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each stage's finished items and lots by day, month, year and all time."""
    return output.throughput_rollup(read_events(spark, data_dir))


def hourly_stage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard grid of item counts and mean duration for every route stage and hour."""
    return output.hourly_stage_board(
        read_events(spark, data_dir), read_route(spark, data_dir)
    )


def daily_throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily throughput with a seven-day moving average, month-to-date total and week-over-week change."""
    return output.daily_throughput_trend(read_events(spark, data_dir))


def daily_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed lot counts and cycle time statistics by completion date."""
    return lots.daily_cycle_times(read_events(spark, data_dir))


def slowest_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten slowest lots, with the stage of their longest visit."""
    return lots.slowest_lots(read_events(spark, data_dir))


def channel_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lots, items and cycle times by origin, process, channel and month."""
    return lots.channel_cycle_times(read_events(spark, data_dir))


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots without a completed cycle, with their latest stage and idle time."""
    return lots.open_lots(read_events(spark, data_dir))


def split_reused_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lot id into production runs and compute the cycle time of each run."""
    return lots.split_production_runs(read_events(spark, data_dir))


def stage_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each start to its next finish, so that rework and reused ids do not inflate durations."""
    return visits_with_restarts(read_events(spark, data_dir))


def item_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans where a lot's item count changes due to scrap or miscounts."""
    return flow.item_count_changes(read_events(spark, data_dir))


def hourly_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of work in progress for every route stage."""
    return flow.compute_work_in_progress(
        read_events(spark, data_dir), read_route(spark, data_dir)
    )


def hourly_stage_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of the lots and items queued for every route stage."""
    return flow.compute_stage_queues(
        read_events(spark, data_dir), read_route(spark, data_dir)
    )


def stage_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handoff counts and wait times for each stage-to-stage transition."""
    return flow.stage_handoffs(read_events(spark, data_dir))


def lot_flow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lot's cycle time into working and waiting time."""
    return flow.compute_flow_efficiency(read_events(spark, data_dir))


def stage_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rework, restarts and first-pass yield per stage and month."""
    return flow.stage_rework(read_events(spark, data_dir))


def route_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lot against the planned route for skipped stages, backward moves and unplanned work."""
    return routes.route_conformance(
        read_events(spark, data_dir), read_route(spark, data_dir)
    )


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed route variants with their frequency and typical duration."""
    return routes.route_variants(read_events(spark, data_dir))


def route_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route progress and drop-off for each weekly cohort of new lots."""
    return routes.route_funnel(
        read_events(spark, data_dir), read_route(spark, data_dir)
    )


def operator_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute items per hour worked for each operator, stage and month."""
    return workforce.operator_productivity(read_events(spark, data_dir))


def operator_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each operator's scans and report the output per session."""
    return workforce.sessionize_operator_scans(read_events(spark, data_dir))


def lot_labour_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate labour minutes to lots, splitting an operator's time across concurrently open lots."""
    return workforce.labour_minutes(read_events(spark, data_dir))


def operator_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each operator id, to trace name changes and shared logins."""
    return workforce.build_operator_name_history(read_events(spark, data_dir))


def daily_bottleneck_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stage with the most working time each day."""
    return pace.find_daily_bottlenecks(read_events(spark, data_dir))
