"""Validate estimates and models against brute-force results or held-out data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean, median, median_low, pstdev

import numpy as np
import pytest

from lotflow.models.anomalies import rank_lot_anomalies
from lotflow.models.operator_pace import operator_pace
from lotflow.models.outlook import open_lot_outlook
from lotflow.models.remaining_work import remaining_work
from lotflow.plans import statistics as plans
from lotflow.reports.pace import compute_control_limits, detect_pace_change_points
from tests import by_hand
from tests.by_hand import group_by
from tests.support import (
    at,
    collect_dicts,
    make_event,
    make_df,
    read_rows,
    collect_tuples,
    write_dataset,
)

CUTOFF = datetime(2025, 4, 1)
PREDICTION_PLANS = [
    plans.predict_visit_minutes,
    plans.predict_cycle_minutes,
    plans.predict_lot_rework,
    plans.forecast_daily_throughput,
]


@pytest.fixture(scope="module")
def plant_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def plant(plant_dir) -> list[dict]:
    return by_hand.with_normalised_keys(read_rows(plant_dir, "stage_events"))


@pytest.fixture(scope="module")
def awkward(awkward_dir) -> list[dict]:
    return by_hand.with_normalised_keys(read_rows(awkward_dir, "stage_events"))


def make_visit(
    lot_id: str, stage: str, start: str | datetime, minutes: int, **overrides
) -> list[dict]:
    end = at(start) + timedelta(minutes=minutes)
    return [
        make_event(lot_id, stage, 0, start, **overrides),
        make_event(lot_id, stage, 1, end, **overrides),
    ]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, plant_dir, plant):
    groups = group_by(
        by_hand.visits(plant),
        lambda row: (row["stage"], row["event_year"], row["event_month"]),
    )
    result = collect_tuples(plans.approx_duration_percentiles(spark, plant_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in result:
        durations = np.array([visit["minutes"] for visit in groups[row[:3]]])
        for percentile, estimate in zip((50, 90, 99), row[4:]):
            assert estimate in durations
            assert (durations <= estimate).mean() * 100 >= percentile - 0.5
            assert (durations < estimate).mean() * 100 <= percentile + 0.5


def test_approx_distinct_lot_counts_are_within_five_percent(spark, plant_dir, plant):
    groups = {}
    for grain, period_format in {
        "day": "%Y-%m-%d",
        "month": "%Y-%m",
        "all": "all",
    }.items():
        groups |= group_by(
            plant,
            lambda row: (
                row["stage"],
                grain,
                row["event_date"].strftime(period_format),
            ),
        )
    result = collect_tuples(plans.approx_active_lots(spark, plant_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for *key, _, estimate in result:
        exact_count = len({row["lot_id"] for row in groups[tuple(key)]})
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_frequent_lots_includes_heavy_hitters_and_excludes_rare_lots(
    spark, plant_dir, plant
):
    events_per_month = Counter((row["event_year"], row["event_month"]) for row in plant)
    exact_counts = Counter(
        (row["event_year"], row["event_month"], row["lot_id"]) for row in plant
    )
    result = {
        row[:3]: row[3:]
        for row in collect_tuples(plans.approx_frequent_lots(spark, plant_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * events_per_month[key[:2]]
    } <= set(result)
    for key, (month_events, estimate) in result.items():
        assert month_events == events_per_month[key[:2]]
        assert (
            exact_counts[key]
            >= 0.005 * month_events
            >= abs(estimate - exact_counts[key])
        )


def test_control_limits_match_brute_force_sigma_clipping(spark, plant_dir, plant):
    expected = {}
    for stage, rows in group_by(
        by_hand.visits(plant), lambda row: row["stage"]
    ).items():
        sample, inliers = [], [row["minutes"] for row in rows]
        while len(inliers) != len(sample):
            sample, mean, stddev = inliers, fmean(inliers), pstdev(inliers)
            inliers = [value for value in sample if abs(value - mean) <= 3 * stddev]
        limits = max(mean - 3 * stddev, 0), mean + 3 * stddev
        expected[stage] = pytest.approx((len(rows), len(sample), mean, stddev, *limits))
    assert {
        row[0]: row[1:]
        for row in collect_tuples(plans.stage_control_limits(spark, plant_dir))
    } == expected


def test_control_limits_are_inclusive(spark):
    rows = [
        row
        for lot, minutes in enumerate([7] * 9 + [18])
        for row in make_visit(str(lot), "CORTE", "08:00", minutes)
    ]
    assert collect_tuples(
        compute_control_limits(make_df(spark, rows)), "kept_visits"
    ) == [(10,)]


def test_pace_change_point_ties_resolve_to_earliest_date(spark):
    durations = [10] * 8 + [41] * 7 + [10] * 8
    days = [at("08:00") + timedelta(day) for day in range(len(durations))]
    rows = [
        row
        for day, minutes in zip(days, durations)
        for row in make_visit(str(day), "CORTE", day, minutes)
    ]
    assert collect_tuples(
        detect_pace_change_points(make_df(spark, rows)), "shift_date", "days_before"
    ) == [(date(2025, 4, 9), 8)]


def test_remaining_work_satisfies_markov_chain_equations(
    spark, awkward_dir, awkward, tiny_slices
):
    sorted_events = sorted(awkward, key=lambda row: (row["event_ts"], row["event_id"]))
    finishes = [row for row in sorted_events if row["status"] == 1]
    transitions = [
        (row, None if row["stage_position"] == 2 else next_row)
        for rows in group_by(finishes, lambda row: row["lot_id"]).values()
        for row, next_row in zip(rows, [*rows[1:], None])
    ]
    transitions_by_edge = group_by(
        (pair for pair in transitions if pair[1]),
        lambda pair: (pair[0]["stage"], pair[1]["stage"]),
    )
    median_minutes = {
        edge: median_low(
            by_hand.count_minute_boundaries(src["event_ts"], dst["event_ts"])
            for src, dst in pairs
        )
        for edge, pairs in transitions_by_edge.items()
    }
    result = {
        row[0]: row[1:]
        for row in collect_tuples(plans.expected_remaining_work(spark, awkward_dir))
    }

    def evaluate_transition(row: dict, next_row: dict | None) -> tuple:
        if next_row is None:
            return 0, 0, row["stage_position"] == 2
        _, steps, minutes, completion_probability = result[next_row["stage"]]
        return (
            1 + steps,
            median_minutes[row["stage"], next_row["stage"]] + minutes,
            completion_probability,
        )

    transitions_by_stage = group_by(transitions, lambda pair: pair[0]["stage"])
    expected = {
        stage: (
            len(pairs),
            *np.mean([evaluate_transition(*pair) for pair in pairs], axis=0),
        )
        for stage, pairs in transitions_by_stage.items()
    }
    assert result == {
        stage: pytest.approx(metrics) for stage, metrics in expected.items()
    }


def test_remaining_work_over_many_stages_with_rework_loops(spark):
    routes = [
        ["PICKING", *[f"S{lot}"] * (1 + lot % 3), "FATURAMENTO"] for lot in range(1200)
    ]
    rows = [
        make_event(str(lot), stage, 1, f"0{hour}:00")
        for lot, route in enumerate(routes)
        for hour, stage in enumerate(route)
    ]
    # A stage finished k times in a row has exit probability 1/k, so leaving it takes k steps on average.
    expected_steps = {f"S{lot}": 1 + lot % 3 for lot in range(1200)} | {
        "PICKING": 3,
        "FATURAMENTO": 0,
    }
    result = {
        row[0]: row[2:] for row in collect_tuples(remaining_work(make_df(spark, rows)))
    }
    assert result == {
        stage: pytest.approx((steps, 60 * steps, 1), rel=1e-9)
        for stage, steps in expected_steps.items()
    }


def test_open_lot_outlook_is_estimated_from_completed_and_abandoned_lots(spark):
    def make_completed_lot(lot_id: str) -> list[dict]:
        return make_visit(lot_id, "PICKING", "01:00", 60) + make_visit(
            lot_id, "FATURAMENTO", "04:00", 30
        )

    rows = [
        *make_completed_lot("A"),
        *make_completed_lot("B"),
        *make_completed_lot("C"),
        *make_visit("LEFT", "PICKING", "2025-03-01 01:00", 60),
    ]
    rows += [
        make_event("NEW", "PICKING", 0, "12:00"),
        *make_visit("waiting ", "picking", "10:00", 60),
    ]
    rows += [
        *make_visit("SLOW", "PICKING", "08:55", 60),
        *make_visit("STUCK", "PICKING", "01:00", 60),
    ]
    outlook = collect_tuples(
        open_lot_outlook(make_df(spark, rows)),
        "lot_id",
        "abandoned",
        "expected_end",
        "completion_chance",
    )
    assert outlook[:2] == [("LEFT", True, None, 0), ("NEW", False, at("15:30"), 0.75)]
    assert outlook[2] == ("SLOW", False, at("12:30"), 0.75)
    # Only the abandoned lot has ever been idle as long as STUCK, so its completion probability is 0.
    assert (
        outlook[3][0] == "STUCK" and outlook[3][2] >= at("12:00") and outlook[3][3] == 0
    )
    assert outlook[4:] == [("WAITING", False, at("13:30"), 0.75)]


def assert_pace_matches_least_squares(spark, data_dir: str) -> None:
    visits = by_hand.visits(read_rows(data_dir, "stage_events"))
    stages, operators = (
        sorted({row[column] for row in visits}) for column in ("stage", "operator_id")
    )
    design_matrix = [
        [row["stage"] == s for s in stages]
        + [row["operator_id"] == o for o in operators]
        for row in visits
    ]
    ridge_penalty = (
        math.sqrt(10) * np.identity(len(stages) + len(operators))[len(stages) :]
    )
    targets = [math.log1p(row["minutes"]) for row in visits] + [0] * len(operators)
    effects = np.linalg.lstsq(np.vstack([design_matrix, ridge_penalty]), targets)[0][
        len(stages) :
    ]

    result = collect_tuples(plans.operator_pace_effects(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        Counter(row["operator_id"] for row in visits).items()
    )
    assert [row[2] for row in result] == pytest.approx(np.exp(effects), rel=1e-9)


def test_operator_pace(spark, awkward_dir):
    assert_pace_matches_least_squares(spark, awkward_dir)


def test_operator_pace_with_single_stage(spark, tmp_path):
    rows = make_visit("A", "CORTE", "08:00", 10, operator_id="M1") + make_visit(
        "B", "CORTE", "08:00", 90, operator_id="M2"
    )
    assert_pace_matches_least_squares(spark, write_dataset(tmp_path, stage_events=rows))


def test_operator_pace_with_many_stages_and_shared_login(spark):
    rows = []
    for stage in range(5000):
        rows += make_visit(
            "A", f"S{stage}", "08:00", 4 * (1 + stage % 9) - 1, operator_id="TERMINAL"
        )
        rows += make_visit(
            "B",
            f"S{stage}",
            "08:00",
            2 * (1 + stage % 9) - 1,
            operator_id=f"M{stage % 50}",
        )
    # The shared login takes twice as long at every stage, and the operator effects sum to 0.
    effect = -math.log(2) / (51 + 10 / 50)
    expected = [math.exp(effect)] * 50 + [math.exp(-50 * effect)]
    assert [
        row[2] for row in collect_tuples(operator_pace(make_df(spark, rows)))
    ] == pytest.approx(expected, rel=1e-9)


def test_visit_predictions_beat_stage_median_baseline(spark, plant_dir, plant):
    visits = by_hand.visits(plant)
    training_visits = [row for row in visits if row["finish_ts"] < CUTOFF]
    visits_by_stage = group_by(training_visits, lambda row: row["stage"])
    stage_medians = {
        stage: median(row["minutes"] for row in rows)
        for stage, rows in visits_by_stage.items()
    }
    global_median = median(row["minutes"] for row in training_visits)

    result = collect_tuples(plans.predict_visit_minutes(spark, plant_dir))
    holdout = [
        (row["event_id"], row["stage"], row["minutes"])
        for row in visits
        if row["event_ts"] >= CUTOFF
    ]
    assert [row[:3] for row in result] == sorted(holdout)
    median_abs_error = median(
        abs(actual - predicted) for *_, actual, predicted in result
    )
    assert median_abs_error <= 0.6 * median(
        abs(actual - stage_medians.get(stage, global_median))
        for _, stage, actual in holdout
    )


def test_cycle_predictions_beat_median_baseline(spark, plant_dir, plant):
    cycles = [row for row in by_hand.cycles(plant) if row["minutes"] > 0]
    training_median = median(row["minutes"] for row in cycles if row["end"] < CUTOFF)
    result = collect_tuples(plans.predict_cycle_minutes(spark, plant_dir))
    holdout = [
        (row["lot_id"], row["minutes"]) for row in cycles if row["start"] >= CUTOFF
    ]
    assert [row[:2] for row in result] == sorted(holdout)
    median_abs_error = median(
        abs(actual - predicted) for _, actual, predicted in result
    )
    assert median_abs_error <= 0.8 * median(
        abs(actual - training_median) for _, actual, _ in result
    )


def test_rework_predictions_meet_minimum_roc_auc(spark, plant_dir, plant):
    result = collect_tuples(plans.predict_lot_rework(spark, plant_dir))
    holdout = [
        (row["lot_id"], row["reworked"])
        for row in by_hand.cycles(plant)
        if row["start"] >= CUTOFF
    ]
    assert [row[:2] for row in result] == sorted(holdout)
    positive_scores, negative_scores = (
        np.array([risk for _, label, risk in result if label == target])
        for target in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.7


def test_throughput_forecast_beats_trailing_mean_baseline(spark, plant_dir, plant):
    daily_totals = Counter()
    for row in plant:
        daily_totals[row["stage"], row["event_date"]] += row["item_count"] * (
            row["status"] == 1
        )

    def compute_trailing_mean(stage: str) -> float:
        return fmean(
            daily_totals[stage, CUTOFF.date() - timedelta(days)]
            for days in range(1, 29)
        )

    result = collect_tuples(plans.forecast_daily_throughput(spark, plant_dir))
    assert len(result) == 14 * len(read_rows(plant_dir, "route_steps"))
    assert all(actual == daily_totals[stage, day] for stage, day, actual, _ in result)
    total_abs_error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    assert total_abs_error <= 0.8 * sum(
        abs(actual - compute_trailing_mean(stage)) for stage, _, actual, _ in result
    )


@pytest.mark.parametrize("plan", PREDICTION_PLANS)
def test_predictions_have_no_target_leakage(spark, data_root, tmp_path, plan):
    data_dir = str(data_root / "sf0.01")
    events = read_rows(data_dir, "stage_events")
    for row in events:
        if row["status"] == 1 and row["event_date"] > CUTOFF.date():
            row |= {
                "event_ts": row["event_ts"] + timedelta(hours=3),
                "item_count": 500,
                "operator_id": "other",
            }
    altered_dir = write_dataset(
        tmp_path, stage_events=events, route_steps=read_rows(data_dir, "route_steps")
    )

    original, altered = (
        {row[:-2]: row[-2:] for row in collect_tuples(plan(spark, path))}
        for path in (data_dir, altered_dir)
    )
    assert [altered[key][1] for key in original] == pytest.approx(
        [predicted for _, predicted in original.values()]
    )


@pytest.mark.parametrize("plan", PREDICTION_PLANS)
@pytest.mark.parametrize("training_lots", [0, 1])
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, tmp_path, plan, training_lots
):
    def make_lot_events(lot_id: str, day: str, **overrides) -> list[dict]:
        return make_visit(
            lot_id, "PICKING", f"{day} 08:00", 20, **overrides
        ) + make_visit(lot_id, "FATURAMENTO", f"{day} 09:00", 5)

    rows = make_lot_events("OLD", "2025-03-20") * training_lots
    rows += make_lot_events(
        "NEW", "2025-04-02", item_count=2**31 - 1, operator_id="unseen"
    )
    data_dir = write_dataset(
        tmp_path, stage_events=rows, route_steps=[{"stage": "PICKING", "step_no": 1}]
    )
    predictions = [row[-1] for row in collect_tuples(plan(spark, data_dir))]
    assert predictions and all(0 <= value < math.inf for value in predictions)


def test_lot_profile_clusters_meet_minimum_explained_variance(spark, plant_dir, plant):
    route = [row["stage"] for row in read_rows(plant_dir, "route_steps")]
    visits_by_lot = group_by(
        (row for row in by_hand.visits(plant) if row["stage"] in route),
        lambda row: row["lot_id"],
    )
    stage_minutes_by_lot = {
        lot_id: [
            sum(row["minutes"] for row in rows if row["stage"] == stage)
            for stage in route
        ]
        for lot_id, rows in visits_by_lot.items()
    }
    result = collect_tuples(plans.cluster_lot_profiles(spark, plant_dir))
    assert {lot_id: total for lot_id, total, _ in result} == {
        lot_id: sum(values) for lot_id, values in stage_minutes_by_lot.items()
    }

    def sum_squared_deviations(rows: list[tuple]) -> float:
        profiles = np.log1p([stage_minutes_by_lot[row[0]] for row in rows])
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    clusters = group_by(result, lambda row: row[2])
    assert set(clusters) <= set(range(5))
    assert sum(
        map(sum_squared_deviations, clusters.values())
    ) <= 0.65 * sum_squared_deviations(result)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    def make_lot_events(lot_id: str, lot_size: int) -> list[dict]:
        stages = enumerate(["PICKING", "CORTE", "FATURAMENTO"])
        start = at("08:00")
        interval = timedelta(minutes=lot_size + 2)
        rows = [
            row
            for i, stage in stages
            for row in make_visit(
                lot_id, stage, start + i * interval, lot_size, item_count=lot_size
            )
        ]
        return [row | {"operator_id": row["stage"]} for row in rows]

    count_drop_events = make_lot_events("SHRUNK", 40)
    stalled_events = make_lot_events("STALLED", 40)
    count_drop_events[-1]["item_count"] = 4
    stalled_events[-1]["event_ts"] += timedelta(days=9)
    rare_operator_events = make_lot_events("STAND-IN", 40)
    rare_operator_events[0]["operator_id"] = rare_operator_events[1]["operator_id"] = (
        "CORTE"
    )
    normal_events = [
        row for i in range(100) for row in make_lot_events(str(i), 20 + i % 40)
    ]
    ranked = collect_dicts(
        rank_lot_anomalies(
            make_df(
                spark,
                normal_events
                + count_drop_events
                + stalled_events
                + rare_operator_events,
            )
        )
    )

    assert [row["place"] for row in ranked] == list(range(1, 104))
    reasons = {row["lot_id"]: row["main_reason"] for row in ranked[:3]}
    assert reasons["STAND-IN"] == "rarest_posting"
    assert reasons["SHRUNK"] == "count_spread" and reasons["STALLED"] in (
        "longest_gap",
        "total_time",
    )
    assert ranked[2]["score"] > 5 * ranked[3]["score"]
