"""Decoding of raw message bodies into typed events.

Decoding is strict about types but lenient about missing fields: a missing integer defaults to 0, so a
message without a status is a start, but a null, a fraction or quoted digits cause a rejection. Unknown
keys are ignored, and duplicate keys use the last value. Message content never raises an exception.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from lotflow.functions import wire_json
from lotflow.functions.arithmetic import any_of
from lotflow.functions.wire_time import to_plant_time, parse_wire_time
from lotflow.operators.frames import with_column_no_pushdown
from lotflow.operators.validation import content_fault, is_valid, with_stored_time
from lotflow.schemas import CALENDAR_COLUMNS, EVENT, PLANT_ZONE, TEXT_LIMITS
from lotflow.wire import INTEGER_COLUMNS


def decode_messages(
    messages: DataFrame, zone: str = PLANT_ZONE, repair: bool = False
) -> DataFrame:
    """Decode each message's `body`, adding the event columns and `reject_reason`.

    The reason is null for a valid message. Otherwise it is the first match among `null_message`,
    `malformed_json`, `bad_type`, `missing_field`, `bad_timestamp` and `too_long`.

    `repair` tolerates two common sender errors: an integer of up to nine digits sent as a string,
    and a space in place of the timestamp's `T` separator.
    """
    flattened = messages.withColumns(_parsed_columns(repair)).withColumns(
        _flat_columns(repair)
    )
    reason = coalesce("_json_fault", content_fault())
    decoded = with_column_no_pushdown(
        _with_times(flattened, zone), "reject_reason", reason
    )
    return decoded.select(*messages.columns, *EVENT.names, "reject_reason")


def decode_valid_events(
    messages: DataFrame, zone: str = PLANT_ZONE, repair: bool = False
) -> DataFrame:
    """Return the valid messages with `body` replaced by the event columns. Event IDs are not deduplicated."""
    return (
        decode_messages(messages, zone, repair)
        .filter(is_valid())
        .drop("body", "reject_reason")
    )


def message_times(messages: DataFrame, zone: str = PLANT_ZONE) -> DataFrame:
    """Return each message's raw timestamp string, plant-local time and stored timestamp."""
    time_text = wire_json.extract_string(col("body"), "event_ts")
    timestamped = with_column_no_pushdown(messages, "time_text", time_text).filter(
        col("time_text").isNotNull()
    )
    return _with_times(timestamped, zone).select(
        "message_id", "time_text", "wall_ts", "event_ts", *CALENDAR_COLUMNS
    )


def with_text_body(messages: DataFrame, payload_col: str) -> DataFrame:
    """Replace a binary column with its UTF-8 decoded `body` and a `damaged` flag.

    Invalid byte sequences become U+FFFD and set `damaged`; this alone does not reject the message.
    """
    text = col(payload_col).cast("string")
    return messages.withColumns(
        {"body": make_valid_utf8(text), "damaged": ~is_valid_utf8(text)}
    ).drop(payload_col)


def _with_times(df: DataFrame, zone: str) -> DataFrame:
    parsed = df.withColumn("_written", parse_wire_time(col("time_text")))
    return with_stored_time(parsed.withColumn("wall_ts", _local_time(zone)))


# The expressions below are large and used by every micro-batch, so cache them to avoid rebuilding.


@cache
def _parsed_columns(repair: bool) -> dict[str, Column]:
    body = col("body")
    return {
        "_values": wire_json.parse_values(body),
        "_json_fault": wire_json.json_reject_reason(body, repair),
    }


@cache
def _flat_columns(repair: bool) -> dict[str, Column]:
    values = col("_values")
    string_cols = {name: wire_json.get_field(values, name) for name in TEXT_LIMITS}
    int_cols = {
        name: coalesce(wire_json.get_field(values, name), lit("0")).try_cast("int")
        for name in INTEGER_COLUMNS
    }
    time_text = wire_json.get_field(values, "event_ts")
    if repair:
        time_text = regexp_replace(time_text, r"\A(.{10}) ", "$1T")

    out_of_range = when(
        any_of(column.isNull() for column in int_cols.values()), "bad_type"
    )
    return {
        **string_cols,
        **int_cols,
        "time_text": time_text,
        "_json_fault": coalesce("_json_fault", out_of_range),
    }


@cache
def _local_time(zone: str) -> Column:
    return to_plant_time(col("time_text"), col("_written"), zone)
