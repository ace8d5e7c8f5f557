"""Codes, text limits and table schemas shared by every job.

All timestamps are TIMESTAMP_NTZ in the plant's local time, regardless of the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of `status`.
START, FINISH, RESTART = 0, 1, 2
# Values of `stage_position`.
FIRST, MIDDLE, LAST = 0, 1, 2
# The value of `origin` for events from the factory floor.
FACTORY_ORIGIN = 0

# Plant defaults, which can be overridden through job arguments.
PLANT_ZONE = "America/Sao_Paulo"
FIRST_STAGE = "PICKING"
LAST_STAGE = "FATURAMENTO"
# An unfinished lot with no events for this long is considered abandoned.
ABANDONED_AFTER_MINUTES = 7 * 24 * 60

# Maximum length of each event string column, in code points and excluding trailing spaces.
TEXT_LIMITS = {
    "event_id": 36,
    "process": 100,
    "channel": 50,
    "stage": 50,
    "lot_id": 100,
    "operator_id": 100,
    "operator_name": 150,
}

# The column that records each row's change type in a write to a keyed table, and its values.
CHANGE_COLUMN = "change"
INSERTED = "inserted"
CHANGED = "changed"
CONFIRMED = "confirmed"
REMOVED = "removed"

MONTH_COLUMNS = ("event_year", "event_month")
CALENDAR_COLUMNS = (*MONTH_COLUMNS, "event_date", "event_hour")
HOUR_KEY = ("stage", *CALENDAR_COLUMNS)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
# Sums over start-finish pairs grow quadratically with lot size and can overflow 64 bits.
WIDE_DECIMAL = DecimalType(38, 0)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT = schema(
    event_id=TEXT,
    origin=INT,
    process=TEXT,
    channel=TEXT,
    stage=TEXT,
    lot_id=TEXT,
    status=INT,
    operator_id=TEXT,
    operator_name=TEXT,
    item_count=INT,
    stage_position=INT,
    event_ts=TIME,
    event_date=DATE,
    event_hour=INT,
    event_month=INT,
    event_year=INT,
)
RECEIVED_EVENT = schema(EVENT, received_at=TIME)
# `message_id` identifies the event's source message; it is null for imported and typed events.
STORED_EVENT = schema(RECEIVED_EVENT, message_id=LONG)
CORRECTED_EVENT = schema(STORED_EVENT, reasons=ArrayType(TEXT))

OUTBOUND_EVENT = schema(
    event_id=TEXT,
    origin=INT,
    process=TEXT,
    channel=TEXT,
    stage=TEXT,
    lot_id=TEXT,
    status=INT,
    operator_info=schema(operator_id=TEXT, operator_name=TEXT),
    item_count=INT,
    event_ts=TIME,
)
REJECTED_EVENT = schema(OUTBOUND_EVENT, reject_reason=TEXT)

MESSAGE = schema(message_id=LONG, received_at=TIME, body=TEXT)
REJECTED_MESSAGE = schema(MESSAGE, reject_reason=TEXT)
MESSAGE_HEALTH = schema(
    received_hour=TIME, outcome=TEXT, messages=LONG, hour_share=DoubleType()
)
HEALTH_KEY = ("received_hour", "outcome")

_CALENDAR = schema(event_year=INT, event_month=INT, event_date=DATE, event_hour=INT)
_CYCLE_ENDS = schema(lot_id=TEXT, cycle_start=TIME, cycle_end=TIME)
_STAGE_HOUR = schema(schema(stage=TEXT), _CALENDAR)

CYCLE = schema(_CYCLE_ENDS, schema(cycle_minutes=INT), _CALENDAR)
LOT_PROGRESS = schema(_CYCLE_ENDS, _CALENDAR)
THROUGHPUT = schema(_STAGE_HOUR, total_items=LONG)
DURATION = schema(_STAGE_HOUR, avg_minutes=INT)
HOUR_TOTALS = schema(
    _STAGE_HOUR, total_items=LONG, pairs=WIDE_DECIMAL, pair_minutes=WIDE_DECIMAL
)

# A cycle or hourly mean that overflows its table's 32-bit minutes column; `subject` is the lot or stage.
OVERFLOW = schema(
    schema(summary=TEXT, subject=TEXT), _CALENDAR, minutes=LONG, event_version=LONG
)
RESTATEMENT = schema(
    schema(summary=TEXT, subject=TEXT), _CALENDAR, old_amount=LONG, new_amount=LONG
)

REFRESH_ENTRY = schema(
    event_version=LONG,
    summary=TEXT,
    new_events=LONG,
    first_received_at=TIME,
    last_received_at=TIME,
    inserted_rows=LONG,
    changed_rows=LONG,
    confirmed_rows=LONG,
    total_rows=LONG,
)

ROUTE_STEP = schema(stage=TEXT, step_no=LONG)
