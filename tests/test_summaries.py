from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_add

from lotflow.functions.clock import calendar_columns
from lotflow.operators.cycles import lot_cycles
from lotflow.operators.hourly import (
    hourly_duration,
    hourly_throughput,
    monthly_duration,
)
from lotflow.operators.listings import timeline
from lotflow.operators.pairs import aggregate_pair_totals, to_weighted_scans
from lotflow.sources.dataset import read_events
from tests.support import (
    at,
    collect_dicts,
    make_event,
    make_df,
    normal,
    get_physical_plan,
    read_rows,
    collect_tuples,
)
from tests.worked_example import (
    EXPECTED_CYCLES,
    EXPECTED_DURATIONS,
    FIRST_BATCH,
    SECOND_BATCH,
    EXPECTED_THROUGHPUT,
)


def test_full_rebuild_matches_expected_summaries(spark):
    events_df = make_df(spark, FIRST_BATCH + SECOND_BATCH)
    assert collect_tuples(hourly_throughput(events_df)) == EXPECTED_THROUGHPUT
    assert collect_tuples(hourly_duration(events_df)) == EXPECTED_DURATIONS
    cycle_with_late_finish = (
        "A",
        at("08:00"),
        at("11:00"),
        180,
        2025,
        4,
        date(2025, 4, 1),
        11,
    )
    assert collect_tuples(lot_cycles(events_df)) == [
        cycle_with_late_finish,
        *EXPECTED_CYCLES[1:],
    ]


def test_monthly_mean_weights_hours_equally_and_is_null_for_empty_month(spark):
    durations_df = hourly_duration(make_df(spark, FIRST_BATCH + SECOND_BATCH))
    assert collect_tuples(monthly_duration(durations_df, "checkout ", 2025, 4)) == [
        ("checkout ", 21)
    ]
    assert collect_tuples(monthly_duration(durations_df, "CHECKOUT", 2025, 5)) == [
        ("CHECKOUT", None)
    ]


def test_duration_uses_wall_clock_time_across_session_timezone_dst_gap(spark):
    events_df = make_df(
        spark,
        [
            make_event("A", "CORTE", 0, "2025-03-09 02:30"),
            make_event("A", "CORTE", 1, "2025-03-09 03:10"),
        ],
    )
    assert collect_tuples(hourly_duration(events_df), "event_hour", "avg_minutes") == [
        (2, 40)
    ]


def test_pair_totals_are_exact_for_billions_of_pairs_in_one_lot(spark):
    # Generate a start event at every even minute and a finish event at every odd minute.
    num_starts = 150_000
    event_ts = timestamp_add("MINUTE", "id", expr("TIMESTAMP_NTZ '2025-01-01'"))
    events_df = spark.range(2 * num_starts).withColumns(
        {
            "event_id": col("id"),
            "lot_id": lit("AVULSO"),
            "stage": lit("CORTE"),
            "status": col("id") % 2,
        }
        | {"event_ts": event_ts, **calendar_columns(event_ts)}
    )
    total_pairs, total_minutes = (
        aggregate_pair_totals(to_weighted_scans(events_df))
        .agg(F.sum("pairs"), F.sum("pair_minutes"))
        .first()
    )
    assert total_pairs == num_starts * (num_starts + 1) // 2
    assert total_minutes == sum(
        num_later_finishes**2 for num_later_finishes in range(1, num_starts + 1)
    )


def test_timeline_rows_are_sorted_and_numbered(spark, awkward_dir):
    def get_sort_key(row: dict) -> tuple:
        return (
            normal(row["lot_id"]),
            row["event_ts"],
            normal(row["stage"]),
            row["event_id"],
        )

    expected = enumerate(
        sorted(read_rows(awkward_dir, "stage_events"), key=get_sort_key), 1
    )
    actual = collect_dicts(timeline(read_events(spark, awkward_dir)))
    assert [(row["line_no"], row["event_id"]) for row in actual] == [
        (line_no, row["event_id"]) for line_no, row in expected
    ]


def test_summaries_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    throughput_plan = get_physical_plan(hourly_throughput(events_df))
    duration_plan = get_physical_plan(hourly_duration(events_df))
    assert "EqualTo(status,1)" in throughput_plan and "lot_id" not in throughput_plan
    assert "In(status, [0,1])" in duration_plan and "event_id" not in duration_plan
    assert "Join" not in duration_plan
