"""One small, hand-computed test case per report, covering ties, strict bounds, empty keys and null results.

All events and messages are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from lotflow.plans import get_all_plans
from tests.support import ABSENT, at, body, make_event, collect_tuples, write_dataset

FIRST = "PICKING"
CUT = "CORTE"
LAST = "FATURAMENTO"
START, FINISH, RESTART = range(3)
DAY = date(2025, 4, 1)
ROUTE = [
    {"stage": stage, "step_no": step_no}
    for step_no, stage in enumerate([FIRST, CUT, LAST], 1)
]
CASES = {}


def register_case(
    plan: str,
    events: list[dict],
    columns: str,
    expected: list[tuple],
    where: str = "true",
    **tables,
) -> None:
    CASES[plan] = (
        {"stage_events": events, "route_steps": ROUTE} | tables,
        where,
        columns.split(),
        expected,
    )


def make_visit(
    lot_id: str, stage: str, start: str, finish: str, **overrides
) -> list[dict]:
    return [
        make_event(lot_id, stage, START, start, **overrides),
        make_event(lot_id, stage, FINISH, finish, **overrides),
    ]


def make_cycle(lot_id: str, start: str, end: str, **end_overrides) -> list[dict]:
    return [
        make_event(lot_id, FIRST, START, start),
        make_event(lot_id, LAST, FINISH, end, **end_overrides),
    ]


def make_scans(
    lot_id: str, stage: str, status: int, *times: str, **overrides
) -> list[dict]:
    return [make_event(lot_id, stage, status, time, **overrides) for time in times]


def messages(*arrivals: tuple) -> list[dict]:
    return [
        {"message_id": message_id, "received_at": at(time), "body": payload}
        for message_id, (time, payload) in enumerate(arrivals)
    ]


TWO_HOUR_EVENTS = [
    *make_visit("A", CUT, "08:00", "08:30"),
    *make_visit("B", "corte ", "08:10:59", "08:11"),
    make_event("C", CUT, START, "09:00", received_at="20:00"),
    *make_scans("C", CUT, FINISH, "09:00", "09:04"),
]
register_case(
    "stream_monthly_duration",
    TWO_HOUR_EVENTS,
    "stage active_hours avg_minutes",
    [(CUT, 2, 9)],
)
register_case(
    "monthly_duration_by_stage",
    [*TWO_HOUR_EVENTS, make_event("A", "", RESTART, "08:00")],
    "stage active_hours pairs avg_minutes weighted_minutes",
    [("", 0, 0, None, None), (CUT, 2, 3, 9, 35 / 3)],
)
register_case(
    "hourly_stage_board",
    TWO_HOUR_EVENTS,
    "event_hour total_items avg_minutes items_today",
    [(7, 0, None, 0), (8, 20, 15, 20), (9, 20, 4, 40), (10, 0, None, 40)],
    where="step_no = 2 AND event_hour BETWEEN 7 AND 10",
)
register_case(
    "stream_message_health",
    [],
    "received_hour outcome messages hour_share",
    [
        (at("08:00"), "accepted", 1, 0.5),
        (at("08:00"), "null_message", 1, 0.5),
        (at("09:00"), "duplicate_id", 1, 1.0),
    ],
    queue_messages=messages(
        ("09:00", body(id="K-01 ")), ("08:00", body()), ("08:59:59.999", None)
    ),
)
register_case(
    "start_finish_pairs",
    [
        *make_scans("A", CUT, START, "08:00:59", "09:00"),
        *make_scans("a ", CUT, FINISH, "08:00:59", "08:01", "09:00", "09:00"),
    ],
    "start_ts pairs total_minutes min_minutes max_minutes",
    [(at("08:00:59"), 3, 121, 1, 60)],
)
register_case(
    "list_summary_tables",
    [],
    "summary subject cycle_end amount",
    [("cycles", "a ", at("09:00"), -5), ("durations", "", None, 7)],
    stored_cycles=[
        make_event(
            "a ",
            CUT,
            0,
            "08:00",
            cycle_start=at("09:05"),
            cycle_end=at("09:00"),
            cycle_minutes=-5,
        )
    ],
    stored_durations=[make_event("", "", 0, "08:00", avg_minutes=7)],
)
register_case(
    "relabel_stage_positions",
    [
        *make_visit("A", "picking ", "08:00", "09:00"),
        *make_visit("B", f" {LAST}", "08:00", "09:00", stage_position=2),
    ],
    "lot_id status expected_position affects_cycle",
    [
        ("A", START, 0, True),
        ("A", FINISH, 0, False),
        ("B", START, 1, False),
        ("B", FINISH, 1, True),
    ],
)
register_case(
    "repeated_event_ids",
    [make_event("1000", FIRST, FINISH, "08:00", event_id="old")],
    "event_id already_stored repeats conflicting_repeats first_received_at last_received_at",
    [
        ("K-01", False, 2, 2, at("09:00"), at("10:00")),
        ("OLD", True, 1, 0, at("08:00"), at("07:00")),
    ],
    queue_messages=messages(
        ("10:00", body()),
        ("09:00", body(Canal="")),
        ("09:00", body()),
        ("07:00", body(id="OLD")),
    ),
)
register_case(
    "message_key_drift",
    [],
    "message_key finding accepted_messages rejected_messages resembles",
    [
        ("Operador.nome", "ignored", 1, 0, "Operador.Nome"),
        ("Status", "defaulted", 1, 0, None),
        ("status", "ignored", 1, 1, "Status"),
    ],
    queue_messages=messages(
        (
            "08:00",
            body(
                Status=ABSENT, status=1, Operador={"Id": "a", "Nome": "b", "nome": "c"}
            ),
        ),
        ("08:00", "{}"),
        ("08:00", '{"status":1}'),
    ),
)
register_case(
    "key_spellings",
    [
        make_event(lot_id, CUT, START, "08:00")
        for lot_id in ("a", "A ", " a", "á", "", " ", " ")
    ],
    "key_name key_value spellings events usual_spelling",
    [("lot_id", "", 2, 3, " "), ("lot_id", "A", 2, 2, "A ")],
)
register_case(
    "audit_event_table",
    [
        *(
            make_event(
                "A",
                CUT,
                START,
                "08:00:01",
                received_at="08:00",
                event_id=event_id,
                item_count=1,
            )
            for event_id in "ba"
        ),
        make_event(" ", CUT, 3, "08:00:01.003", received_at="08:00", event_id="c"),
        make_event(
            "B",
            CUT,
            START,
            "08:00",
            event_id="d",
            item_count=0,
            event_hour=7,
            origin=1,
            stage_position=3,
        ),
    ],
    "event_id issue",
    [
        ("b", "double_scan"),
        *(("c", issue) for issue in ("blank_key", "future_time", "unknown_status")),
        *(
            ("d", issue)
            for issue in (
                "bad_item_count",
                "calendar_mismatch",
                "unknown_origin",
                "unknown_position",
            )
        ),
    ],
)
register_case(
    "unmatched_events",
    [
        *make_visit("A", CUT, "08:00", "08:00"),
        *make_visit("", "", "08:00", "08:00:00.003"),
        make_event("B", CUT, RESTART, "08:00"),
    ],
    "lot_id problem",
    [("A", "no_finish"), ("A", "no_start")],
)
register_case(
    "arrival_lag_profile",
    [
        *make_scans("A", CUT, START, "08:00", "09:00:01", received_at="09:00"),
        *make_scans("a", CUT, START, "09:00", "09:00:01", received_at="10:00:01"),
    ],
    "events p50_seconds p99_seconds over_hour out_of_order",
    [(4, 3600, 3601, 1, 1)],
)
register_case(
    "late_event_revisions",
    [
        *make_visit("A", CUT, "08:00", "08:10", received_at="09:00"),
        make_event("A", CUT, FINISH, "09:00", received_at="10:00:01"),
    ],
    "summary event_hour punctual_value final_value",
    [("durations", 8, 10, 35), ("throughput", 9, None, 10)],
)
register_case(
    "reconcile_hourly_summaries",
    [*TWO_HOUR_EVENTS, *make_visit("D", CUT, "10:00", "9025-04-01 10:00")],
    "summary event_hour stored_value verdict",
    [
        ("durations", 8, 16, "differs"),
        ("durations", 9, None, "missing"),
        ("durations", 10, None, "differs"),
    ]
    + [("throughput", 7, 20, "unsupported"), ("throughput", 10, None, "missing")],
    stored_throughput=make_scans(
        "", "corte", 0, "07:00", "08:00", "09:00", total_items=20
    ),
    stored_durations=[
        make_event("", CUT, 0, "08:00", avg_minutes=16),
        make_event("", CUT, 0, "10:00"),
    ],
)
register_case(
    "frozen_cycle_drift",
    [
        *make_cycle("A", "08:00", "09:00"),
        make_event("A", FIRST, START, "07:00", received_at="09:00:00.999"),
    ]
    + [
        *make_cycle("B", "08:00", "09:00"),
        make_event("B", FIRST, START, "07:30", received_at="09:00:01"),
    ],
    "lot_id frozen_minutes current_minutes drift_minutes",
    [("B", 60, 90, 30)],
)
register_case(
    "throughput_rollup",
    [
        *make_scans("A", CUT, FINISH, "2025-03-31 08:00", "08:00"),
        make_event("", CUT, FINISH, "08:00", item_count=-3),
    ],
    "period_label finishes total_items lots",
    [
        ("2025", 3, 17, 2),
        ("2025-03", 1, 10, 1),
        ("2025-04", 2, 7, 2),
        ("all", 3, 17, 2),
    ],
    where="grain != 'day'",
)
register_case(
    "daily_throughput_trend",
    [
        make_event("A", CUT, FINISH, f"2025-{day}", item_count=n)
        for day, n in [("03-31", 7), ("04-06", 14), ("04-07", 28)]
    ],
    "total_items mean_7_days month_to_date week_change",
    [(7, 1.0, 7, 7), (14, 3.0, 14, 14), (28, 6.0, 42, 21)],
)
register_case(
    "daily_cycle_times",
    [
        *make_cycle("A", "08:00", "08:00"),
        *make_cycle("B", "08:00", "08:05"),
        *make_cycle("C", "2025-04-03", "2025-04-02"),
    ],
    "end_date lots negative_lots mean_minutes p50_minutes p90_minutes",
    [(DAY, 2, 0, 2.5, 0, 5), (date(2025, 4, 2), 1, 1, None, None, None)],
)
register_case(
    "slowest_lots",
    [
        event
        for lot_id in "KJIHGFEDCBA"
        for event in make_cycle(lot_id, "08:00", "09:00")
    ]
    + [
        *make_visit("A", "Z", "08:00", "08:20"),
        *make_visit("A", CUT, "08:30", "08:50"),
    ],
    "place lot_id longest_stage longest_minutes",
    [(1, "A", CUT, 20), (10, "J", None, None)],
    where="place NOT BETWEEN 2 AND 9",
)
register_case(
    "channel_cycle_times",
    [
        *make_cycle("A", "08:00", "07:00", event_id="b"),
        make_event("A", LAST, FINISH, "07:00", event_id="a", channel=" "),
    ],
    "channel lots p50_minutes",
    [("", 1, -60)],
)
register_case(
    "open_lots",
    [
        *make_cycle("A", "08:00", "09:00"),
        make_event("B", LAST, FINISH, "10:00", event_id="a", received_at="08:00"),
    ]
    + [make_event("B", CUT, RESTART, "10:00", event_id="b", received_at="08:00")],
    "lot_id has_start has_end last_status idle_minutes",
    [("B", False, True, RESTART, -60)],
)
register_case(
    "split_reused_lots",
    [
        make_event("A", LAST, FINISH, "07:00"),
        *make_cycle("A", "08:00", "09:00"),
        *make_scans("A", FIRST, START, "08:30", "09:00"),
    ],
    "run_no events run_minutes",
    [(1, 1, None), (2, 3, 60), (3, 1, None)],
)
register_case(
    "stage_visits",
    [
        *make_scans("A", CUT, START, "08:00", "08:30", "09:00"),
        *make_scans("A", CUT, FINISH, "08:00", "09:00"),
    ]
    + make_scans("A", CUT, RESTART, "08:00", "08:30", "09:00"),
    "visit_minutes restarts",
    [(30, 0), (60, 1)],
)
register_case(
    "item_count_changes",
    [
        make_event("A", CUT, START, "09:00", item_count=-1),
        *make_visit("A", FIRST, "08:00", "09:00"),
    ]
    + [make_event("A", FIRST, RESTART, "08:30", item_count=0)],
    "stage previous_stage item_change",
    [(CUT, FIRST, -11)],
)
register_case(
    "hourly_work_in_progress",
    [
        *make_visit("A", CUT, "08:00", "10:00"),
        make_event("A", CUT, START, "08:00:00.003"),
        make_event("B", CUT, START, "07:00"),
    ],
    "hour_ts open_visits open_lots open_items",
    [(at("08:00"), 1, 1, 10), (at("09:00"), 2, 1, 20)],
    where="open_visits > 0",
)
register_case(
    "hourly_stage_queues",
    [
        *make_visit("WAITING", FIRST, "08:00", "08:30"),
        make_event("ABANDONED", FIRST, FINISH, "2025-03-24 23:30"),
    ]
    + [
        make_event("SKIPPING", FIRST, FINISH, "09:00", item_count=3),
        *make_visit("SKIPPING", LAST, "10:00", "11:00"),
    ],
    "stage hour_ts waiting_lots waiting_items",
    [
        *((CUT, at(time), 1, 10) for time in ("09:00", "10:00", "11:00")),
        (LAST, at("09:00"), 1, 3),
    ],
    where="waiting_lots > 0",
)
register_case(
    "stage_handoffs",
    [
        *make_visit("A", CUT, "09:00", "10:00"),
        make_event("A", CUT, FINISH, "09:00"),
        *make_scans("A", CUT, START, "10:07", "10:30"),
    ],
    "from_stage to_stage handoffs handoff_share p50_wait p90_wait",
    [(CUT, CUT, 2, 1.0, 0, 7)],
)
register_case(
    "lot_flow_efficiency",
    [
        *make_cycle("A", "08:00", "10:00"),
        *make_visit("A", CUT, "07:00", "08:20"),
        *make_visit("A", "Z", "08:10", "08:30:59"),
    ]
    + [*make_cycle("B", "08:00", "08:00:59"), *make_cycle("C", "08:00", "08:01")],
    "lot_id worked_minutes waiting_minutes efficiency",
    [("A", 30, 90, 0.25), ("C", 0, 1, 0.0)],
)
register_case(
    "stage_rework",
    [
        *make_scans("A", CUT, FINISH, "08:00", "08:00"),
        *make_scans("B", CUT, FINISH, "08:00", "2025-05-01"),
    ]
    + [
        *make_scans("B", CUT, RESTART, "07:00", "07:10"),
        make_event("C", CUT, RESTART, "07:00"),
    ],
    "finish_month lots reworked_lots restarted_lots restarts first_pass_yield",
    [(DAY, 2, 1, 1, 2, 0.5)],
)
ROUTE_VARIANT_EVENTS = [
    *(make_event("A", stage, FINISH, "08:00") for stage in (CUT, FIRST)),
    make_event("B", LAST, FINISH, "08:00"),
    make_event("B", FIRST, FINISH, "09:00"),
    *make_visit("C", "", "08:00", "08:10"),
    *make_visit("D", "", "08:00", "08:30"),
]
register_case(
    "route_conformance",
    ROUTE_VARIANT_EVENTS,
    "lot_id furthest_step skipped_stages off_route backward_moves conforms",
    [
        ("A", 2, [], 0, 0, True),
        ("B", 3, [CUT], 0, 1, False),
        *((lot_id, None, [], 1, 0, False) for lot_id in "CD"),
    ],
)
register_case(
    "route_variants",
    ROUTE_VARIANT_EVENTS,
    "route lots lot_share median_span",
    [
        ("", 2, 0.5, 10),
        (f"{CUT} > {FIRST}", 1, 0.25, 0),
        (f"{LAST} > {FIRST}", 1, 0.25, 60),
    ],
)
register_case(
    "route_funnel",
    [
        *ROUTE_VARIANT_EVENTS,
        make_event("C", CUT, START, "2025-03-31 00:00"),
        make_event("D", LAST, RESTART, "2025-03-30 23:59"),
    ],
    "step_no cohort_lots started_lots finished_lots furthest_lots",
    [(1, 3, 0, 2, 0), (2, 3, 1, 1, 2), (3, 3, 0, 1, 1)],
    where="cohort_week = DATE '2025-03-31'",
)
RENAMED_OPERATOR_EVENTS = [
    *make_visit("A", CUT, "08:00", "08:00:59"),
    *make_visit("A", LAST, "08:00", "08:30"),
    make_event(
        "A", LAST, RESTART, "08:30", operator_id="OP-1 ", operator_name="New name"
    ),
]
register_case(
    "operator_productivity",
    RENAMED_OPERATOR_EVENTS,
    "stage operator_name items_per_hour",
    [(CUT, "New name", None), (LAST, "New name", 20.0)],
)
register_case(
    "operator_name_history",
    RENAMED_OPERATOR_EVENTS,
    "operator_name events is_current",
    [("New name", 1, True), ("Operator 1", 4, False)],
)
register_case(
    "operator_work_sessions",
    [
        *make_visit("A", CUT, "08:00", "10:00"),
        *(make_event(lot_id, CUT, START, "12:00:00.003") for lot_id in "AB"),
    ],
    "session_start events lots finished_items",
    [(at("08:00"), 2, 1, 10), (at("12:00:00.003"), 2, 2, 0)],
)
register_case(
    "lot_labour_minutes",
    [
        *make_visit("A", CUT, "08:00", "08:30"),
        *make_visit("A", LAST, "08:10", "08:40"),
        *make_visit("B", CUT, "08:30:59", "09:00"),
    ]
    + [
        *make_visit("B", LAST, "08:30", "08:35", operator_id="op-2"),
        *make_visit("C", CUT, "08:00", "08:00:59"),
    ],
    "lot_id operators attended_minutes labour_minutes",
    [("A", 1, 40, 35.0), ("B", 2, 35, 30.0), ("C", 1, 0, 0.0)],
)
register_case(
    "daily_bottleneck_stage",
    [
        *make_visit("A", LAST, "08:00", "09:00"),
        *make_visit("A", CUT, "23:30", "2025-04-02 00:30"),
    ]
    + make_visit("B", LAST, "2025-04-02 08:00", "2025-04-02 08:00:30"),
    "event_date stage total_minutes time_share",
    [(DAY, CUT, 60, 0.5), (date(2025, 4, 2), LAST, 0, None)],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases in a thread pool, since a single case leaves most cores idle."""

    def run_case(plan: str, dataset_dir) -> list[tuple]:
        tables, where, columns, _ = CASES[plan]
        return collect_tuples(
            get_all_plans()[plan](
                spark.newSession(), write_dataset(dataset_dir, **tables)
            ).filter(where),
            *columns,
        )

    pool = ThreadPoolExecutor(5)
    yield {
        plan: pool.submit(run_case, plan, tmp_path_factory.mktemp(plan))
        for plan in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", CASES)
def test_report_returns_expected_rows(results, plan):
    assert results[plan].result() == CASES[plan][-1]
