"""Encoding of a sender's typed events as wire messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from lotflow.functions.wire_time import format_wire_time
from lotflow.schemas import PLANT_ZONE
from lotflow.wire import KEYS, OPERATOR_KEY, OPERATOR_KEYS


def encode_messages(events: DataFrame, zone: str = PLANT_ZONE) -> DataFrame:
    """Add `wire_time` and a single-line JSON `body` to outbound events that have a `stage_position`.

    Validation is left to the receiver. Null fields are serialised rather than omitted.
    """
    info = col("operator_info")
    operator = when(
        info.isNotNull(),
        struct(*(info[column].alias(key) for column, key in OPERATOR_KEYS.items())),
    )
    fields = {}
    for column, key in KEYS.items():
        if column in OPERATOR_KEYS:
            fields[OPERATOR_KEY] = operator
        else:
            fields[key] = col("wire_time" if column == "event_ts" else column)
    message = struct(*(value.alias(key) for key, value in fields.items()))
    timestamped = events.withColumn(
        "wire_time", format_wire_time(col("event_ts"), zone)
    )
    return timestamped.withColumn(
        "body", to_json(message, {"ignoreNullFields": "false"})
    )
