"""Synthetic events for five lots, with hand-computed expected summaries."""

from datetime import date

from lotflow.sources.warehouse import Warehouse
from tests.support import at, make_event, collect_tuples


def _lot(
    lot_id: str, item_count: int, received_at: str, *scans: tuple[str, int, str]
) -> list[dict]:
    return [
        make_event(lot_id, *scan, item_count=item_count, received_at=received_at)
        for scan in scans
    ]


_EARLY = "2025-04-04 00:00"
_LATE = "2025-05-04 00:00"

FIRST_BATCH = [
    *_lot(
        "A",
        10,
        _EARLY,
        ("PICKING", 0, "08:00"),
        ("PICKING", 1, "08:30"),
        ("CHECKOUT", 0, "08:35"),
    ),
    *_lot(
        "A",
        10,
        _EARLY,
        ("CHECKOUT", 1, "09:15"),
        ("FATURAMENTO", 0, "09:20"),
        ("FATURAMENTO", 1, "10:00"),
    ),
    # A one-second visit that crosses a minute boundary counts as one minute. The lot never completes its cycle.
    *_lot(
        "B",
        5,
        _EARLY,
        ("PICKING", 0, "08:10:59"),
        ("PICKING", 1, "08:11"),
        ("CHECKOUT", 0, "08:40"),
    ),
    # The cycle crosses a year boundary.
    *_lot(
        "C",
        7,
        _EARLY,
        ("PICKING", 0, "2024-12-31 23:30"),
        ("FATURAMENTO", 1, "2025-01-01 01:15"),
    ),
    # Rework produces start/finish pairs of 10, 25 and 5 minutes; the restart event is not paired.
    *_lot(
        "D",
        3,
        _EARLY,
        ("CHECKOUT", 0, "2025-04-02 10:00"),
        ("CHECKOUT", 1, "2025-04-02 10:10"),
    ),
    *_lot(
        "D",
        3,
        _EARLY,
        ("CHECKOUT", 2, "2025-04-02 10:15"),
        ("CHECKOUT", 0, "2025-04-02 10:20"),
    ),
    *_lot("d ", 3, _EARLY, ("checkout", 1, "2025-04-02 10:25")),
    # Negative cycle time. Events with equal timestamps are not paired, and the restart changes the cycle's hour.
    *_lot(
        "E",
        4,
        _EARLY,
        ("FATURAMENTO", 0, "2025-04-03 09:00"),
        ("FATURAMENTO", 1, "2025-04-03 09:00"),
    ),
    *_lot(
        "E",
        4,
        _EARLY,
        ("PICKING", 0, "2025-04-03 09:45"),
        ("PICKING", 2, "2025-04-03 14:00"),
    ),
]

# Late-arriving finish events update the durations for their start hours, but not lot A's stored cycle.
SECOND_BATCH = [
    *_lot("B", 5, _LATE, ("CHECKOUT", 1, "09:01")),
    *_lot("A", 10, _LATE, ("FATURAMENTO", 1, "11:00")),
    *_lot("C", 7, _LATE, ("PICKING", 1, "2025-01-01 00:20")),
]

EXPECTED_CYCLES = [
    ("A", at("08:00"), at("10:00"), 120, 2025, 4, date(2025, 4, 1), 10),
    (
        "C",
        at("2024-12-31 23:30"),
        at("2025-01-01 01:15"),
        105,
        2025,
        12,
        date(2025, 1, 1),
        23,
    ),
    (
        "E",
        at("2025-04-03 09:45"),
        at("2025-04-03 09:00"),
        -45,
        2025,
        4,
        date(2025, 4, 3),
        14,
    ),
]

EXPECTED_THROUGHPUT = [
    ("CHECKOUT", 2025, 4, date(2025, 4, 1), 9, 15),
    ("CHECKOUT", 2025, 4, date(2025, 4, 2), 10, 6),
    ("FATURAMENTO", 2025, 1, date(2025, 1, 1), 1, 7),
    ("FATURAMENTO", 2025, 4, date(2025, 4, 1), 10, 10),
    ("FATURAMENTO", 2025, 4, date(2025, 4, 1), 11, 10),
    ("FATURAMENTO", 2025, 4, date(2025, 4, 3), 9, 4),
    ("PICKING", 2025, 1, date(2025, 1, 1), 0, 7),
    ("PICKING", 2025, 4, date(2025, 4, 1), 8, 15),
]

EXPECTED_DURATIONS = [
    ("CHECKOUT", 2025, 4, date(2025, 4, 1), 8, 30),
    ("CHECKOUT", 2025, 4, date(2025, 4, 2), 10, 13),
    ("FATURAMENTO", 2025, 4, date(2025, 4, 1), 9, 70),
    ("PICKING", 2024, 12, date(2024, 12, 31), 23, 50),
    ("PICKING", 2025, 4, date(2025, 4, 1), 8, 15),
]


def assert_final_summaries(warehouse: Warehouse) -> None:
    assert collect_tuples(warehouse.cycles.read()) == EXPECTED_CYCLES
    assert collect_tuples(warehouse.throughput.read()) == EXPECTED_THROUGHPUT
    assert collect_tuples(warehouse.durations.read()) == EXPECTED_DURATIONS
