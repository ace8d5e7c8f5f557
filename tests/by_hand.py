"""Row-by-row Python reference implementations of the rules, used to compute expected test results."""

import json
import re
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from math import floor
from zoneinfo import ZoneInfo

from lotflow.schemas import PLANT_ZONE, TEXT_LIMITS
from lotflow.wire import INTEGER_COLUMNS, OPERATOR_KEY, OPERATOR_KEYS, TOP_LEVEL_KEYS
from tests.support import normal

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,16}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?",
    re.ASCII,
)


def count_minute_boundaries(start: datetime, end: datetime) -> int:
    zero_seconds = {"second": 0, "microsecond": 0}
    return (end.replace(**zero_seconds) - start.replace(**zero_seconds)) // timedelta(
        minutes=1
    )


def round_to_stored_precision(timestamp: datetime) -> datetime:
    ticks = floor(Fraction(timestamp.microsecond * 300, 10**6) + Fraction(1, 2))
    return timestamp.replace(microsecond=0) + timedelta(
        milliseconds=round(Fraction(ticks * 1000, 300))
    )


def parse_wall_time(text: str | None) -> datetime | None:
    match = _TIMESTAMP_PATTERN.fullmatch(text or "")
    if not match:
        return None
    *parts, fraction, sign, hours, minutes = match.groups()
    try:
        parsed_ts = local_ts = datetime(
            *(int(part or 0) for part in parts), int((fraction or "").ljust(6, "0")[:6])
        )
        if sign:
            offset = timedelta(hours=int(hours), minutes=int(minutes))
            if offset > timedelta(hours=14):
                return None
            sender_tz = timezone(offset if sign == "+" else -offset)
            local_ts = (
                parsed_ts.replace(tzinfo=sender_tz)
                .astimezone(ZoneInfo(PLANT_ZONE))
                .replace(tzinfo=None)
            )
        return (
            local_ts
            if min(parsed_ts, local_ts, round_to_stored_precision(local_ts)).year
            >= 1753
            else None
        )
    except (ValueError, OverflowError):
        return None


def decode(body: str | None) -> dict | str:
    """Parse a message body and return its event, or the rejection reason if it is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        message = (
            None if body is None else json.loads(body, parse_constant=reject_constant)
        )
    except ValueError:
        return "malformed_json"
    if not isinstance(message, dict):
        return "null_message" if message is None else "malformed_json"

    operator = message.get(OPERATOR_KEY)
    if not isinstance(operator, dict | None):
        return "bad_type"
    row = {
        column: message.get(key, 0 if column in INTEGER_COLUMNS else None)
        for column, key in TOP_LEVEL_KEYS.items()
    }
    row |= {column: (operator or {}).get(key) for column, key in OPERATOR_KEYS.items()}
    for column, value in row.items():
        is_int32 = type(value) is int and -(2**31) <= value < 2**31
        if not (
            is_int32 if column in INTEGER_COLUMNS else isinstance(value, str | None)
        ):
            return "bad_type"
    if any(row[column] is None for column in TEXT_LIMITS):
        return "missing_field"
    event_ts = parse_wall_time(row["event_ts"])
    if event_ts is None:
        return "bad_timestamp"
    if any(
        len(row[column].rstrip(" ")) > limit for column, limit in TEXT_LIMITS.items()
    ):
        return "too_long"
    calendar_fields = {
        "event_date": event_ts.date(),
        "event_hour": event_ts.hour,
        "event_month": event_ts.month,
        "event_year": event_ts.year,
    }
    return row | {"event_ts": round_to_stored_precision(event_ts)} | calendar_fields


def group_by(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def with_normalised_keys(events: list[dict]) -> list[dict]:
    return [
        row | {key: normal(row[key]) for key in ("lot_id", "stage", "operator_id")}
        for row in events
    ]


def visits(events: list[dict]) -> list[dict]:
    """Return each start event that has a later finish, with `finish_ts` and `minutes` added."""
    results = []
    for rows in group_by(
        with_normalised_keys(events), lambda row: (row["lot_id"], row["stage"])
    ).values():
        finish_times = sorted(row["event_ts"] for row in rows if row["status"] == 1)
        for event in rows:
            index = bisect_right(finish_times, event["event_ts"])
            if event["status"] == 0 and index < len(finish_times):
                finish_ts = finish_times[index]
                results.append(
                    event
                    | {
                        "finish_ts": finish_ts,
                        "minutes": count_minute_boundaries(
                            event["event_ts"], finish_ts
                        ),
                    }
                )
    return results


def cycles(events: list[dict]) -> list[dict]:
    """Return `start`, `end`, `minutes` and the `reworked` flag for each completed lot."""
    results = []
    for lot_id, rows in group_by(
        with_normalised_keys(events), lambda row: row["lot_id"]
    ).items():
        starts = [
            row["event_ts"]
            for row in rows
            if (row["stage_position"], row["status"]) == (0, 0)
        ]
        ends = [
            row["event_ts"]
            for row in rows
            if (row["stage_position"], row["status"]) == (2, 1)
        ]
        finishes = {
            (row["stage"], row["event_ts"]) for row in rows if row["status"] == 1
        }
        if starts and ends:
            span = {
                "start": min(starts),
                "end": max(ends),
                "minutes": count_minute_boundaries(min(starts), max(ends)),
            }
            results.append(
                {
                    "lot_id": lot_id,
                    "reworked": len(finishes) > len({stage for stage, _ in finishes}),
                }
                | span
            )
    return results
