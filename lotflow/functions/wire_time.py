"""Parse and format the ISO 8601 timestamps used in messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    right,
    when,
)

from lotflow.functions.arithmetic import integer_divide
from lotflow.functions.clock import is_storable

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,16})?)?"
_OFFSET = r"[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)"
# Group 1 captures the timestamp without its zone suffix. Date-only values cannot have a suffix.
_WIRE_TIME = rf"\A({_DATE}(?:\z|{_TIME_OF_DAY}))(?:Z|{_OFFSET})?\z"


def parse_wire_time(text: Column) -> Column:
    """Parse a string as TIMESTAMP_NTZ, ignoring its offset and truncating to microseconds. Return null if invalid."""
    return regexp_extract(text, _WIRE_TIME, 1).try_cast("timestamp_ntz")


def to_plant_time(text: Column, parsed_time: Column, zone: str) -> Column:
    """Convert `parsed_time`, the timestamp parsed from `text`, to the plant's wall-clock time.

    Timestamps with a numeric offset are converted to `zone`. Those with `Z` or no suffix are left unchanged.
    """
    offset = right(text, lit(6))
    has_offset = (length(text) > len("yyyy-MM-ddTHH:mm")) & left(offset, lit(1)).isin(
        "+", "-"
    )
    local_time = when(
        has_offset, convert_timezone(offset, lit(zone), parsed_time)
    ).otherwise(parsed_time)
    return when(is_storable(parsed_time), local_time)


def format_wire_time(timestamp: Column, zone: str) -> Column:
    """Format a wall-clock timestamp with the zone's UTC offset at that time and no trailing fractional zeros.

    Timestamps in a DST gap or overlap use the offset from before the transition.
    """
    utc = convert_timezone(lit(zone), lit("UTC"), timestamp)
    offset_minutes = (timestamp - utc).cast("interval minute").cast("int")
    abs_offset_minutes = F.abs(offset_minutes)
    return concat(
        replace(timestamp.cast("string"), lit(" "), lit("T")),
        when(offset_minutes < 0, "-").otherwise("+"),
        lpad(integer_divide(abs_offset_minutes, 60).cast("string"), 2, "0"),
        lit(":"),
        lpad((abs_offset_minutes % 60).cast("string"), 2, "0"),
    )
