"""Parse and validate the JSON in a message's `body`.

`from_json` is lenient: it coerces numbers to strings, treats null and missing fields alike, and ignores
trailing content. A regex fast path rules these cases out for nearly every body. The remaining bodies
go through full syntax and type validation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from lotflow.functions.arithmetic import any_of
from lotflow.schemas import TEXT, schema
from lotflow.wire import (
    INTEGER_COLUMNS,
    KEYS,
    OPERATOR_KEY,
    OPERATOR_KEYS,
    TOP_LEVEL_KEYS,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed",
}
# Unknown keys are ignored regardless of their values, so parser limits must not cause a body to be rejected.
_STRICT_JSON_OPTIONS |= dict.fromkeys(
    ("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)

# JSON token patterns. All repetitions are possessive, so matching runs in linear time without growing the stack.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_INTEGER = r"-?(?:0|[1-9]\d{0,9}+)"

# Type markers: in a marked body, every string and key is prefixed with _MARK and every null becomes _MARKED_NULL.
_MARK, _MARKED_NULL = ":", "null:"


def _object_pattern(field_patterns: dict[str, str]) -> str:
    """Build a regex for a JSON object containing only members that match `field_patterns`, in any order."""
    member_pattern = "|".join(
        f'"{key}"{_SPACE}:{_SPACE}{value}' for key, value in field_patterns.items()
    )
    return rf'\{{{_SPACE}(?:(?:{member_pattern}){_SPACE}(?:,{_SPACE}(?=")|(?!")))*+\}}'


_SCHEMA_PATTERN = _object_pattern(
    {
        "(?:{})".format(
            "|".join(
                key
                for name, key in TOP_LEVEL_KEYS.items()
                if name not in INTEGER_COLUMNS
            )
        ): _STRING,
        "(?:{})".format(
            "|".join(TOP_LEVEL_KEYS[name] for name in INTEGER_COLUMNS)
        ): _INTEGER,
        OPERATOR_KEY: _object_pattern(dict.fromkeys(OPERATOR_KEYS.values(), _STRING)),
    }
)


def parse_values(body: Column) -> Column:
    """Parse known keys into a struct of strings, regardless of JSON type. Duplicate keys keep their last value."""
    return from_json(body, _build_schema(), _STRICT_JSON_OPTIONS)


def get_field(parsed: Column, column: str, prefix: str = "") -> Column:
    """Return the field of a `parse_values` struct that maps to an event column."""
    for key in KEYS[column].split("."):
        parsed = parsed[prefix + key]
    return parsed


def json_reject_reason(body: Column, allow_quoted_integers: bool = False) -> Column:
    """Return the first of `null_message`, `malformed_json` and `bad_type` that applies, or null if none does.

    A JSON null is a type error only for integer fields. Integer ranges are not checked.
    """

    def has_invalid_type(parsed: Column, column: str) -> Column:
        if column not in INTEGER_COLUMNS:
            return get_field(parsed["values"], column).isNotNull() & ~_is_string(
                parsed, column
            )
        quoted_pattern = rf"|{_MARK}-?[0-9]{{1,9}}" if allow_quoted_integers else ""
        return (
            get_field(parsed["marked"], column, _MARK)
            .rlike(rf"\A(?:-?[0-9]+{quoted_pattern})\z")
            .eqNullSafe(False)
        )

    def classify_error(parsed: Column) -> Column:
        operator = parsed["flat"][_MARK + OPERATOR_KEY]
        invalid_operator = (operator != _MARKED_NULL) & ~operator.startswith("{")
        # Parsing known keys as strings fails only when a value is too deeply nested to copy.
        parse_failed = parsed["flat"]["failed"].isNotNull()
        has_type_error = (
            invalid_operator
            | parse_failed
            | any_of(has_invalid_type(parsed, column) for column in KEYS)
        )
        return when(~_parsed_as_single_object(parsed), "malformed_json").when(
            has_type_error, "bad_type"
        )

    is_null = body.isNull() | body.rlike(rf"\A{_SPACE}null{_SPACE}\z")
    return (
        when(_matches_schema(body), None)
        .when(is_null, "null_message")
        .otherwise(_inspect_body(body, classify_error))
    )


def is_single_object(body: Column) -> Column:
    """Check whether a body is exactly one JSON object, ignoring whitespace."""
    return when(_matches_schema(body), True).otherwise(
        _inspect_body(body, _parsed_as_single_object)
    )


def extract_keys(body: Column) -> Column:
    """Return a body's keys if it is exactly one JSON object. Nested operator keys appear as `Operador.key`."""
    operator = from_json(body, schema(**{OPERATOR_KEY: TEXT}), _STRICT_JSON_OPTIONS)[
        OPERATOR_KEY
    ]
    nested_keys = transform(
        json_object_keys(operator), lambda key: concat(lit(f"{OPERATOR_KEY}."), key)
    )
    return when(
        is_single_object(body),
        concat(json_object_keys(body), coalesce(nested_keys, array())),
    )


def extract_string(body: Column, column: str) -> Column:
    """Return an event column's value if it is a string and the body is exactly one JSON object, otherwise null."""
    is_string = _inspect_body(
        body,
        lambda parsed: _parsed_as_single_object(parsed) & _is_string(parsed, column),
    )
    return when(
        _matches_schema(body) | is_string, get_field(parse_values(body), column)
    )


def _matches_schema(body: Column) -> Column:
    """Check whether a body is a single object with only known keys, each with a value of the expected type."""
    return body.rlike(rf"\A{_SPACE}{_SCHEMA_PATTERN}{_SPACE}\z")


def _inspect_body(body: Column, evaluate: Callable[[Column], Column]) -> Column:
    """Apply `evaluate` to a struct of four parse results for the body, each computed once.

    `marked` has the same fields as `values` but is parsed from the marked body, where each value's text
    identifies its JSON type. `flat` is like `marked`, with the operator also parsed as a string. `outline`
    is the array `[sentinel, body, sentinel]`, in which both sentinels keep their positions only if the body
    is a single, complete JSON value. The sentinel (`seal`) is a hash of the body, so the body cannot spoof it.
    """
    sentinel = when(body.rlike(rf"\A{_SPACE}\{{"), xxhash64(body).cast("string"))
    sentinel_json = concat(lit('{"seal":"'), sentinel, lit('"}'))
    document = concat(
        lit('{"items":['),
        sentinel_json,
        lit(","),
        body,
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    items_type = ArrayType(schema(seal=TEXT))
    marked_body = regexp_replace(
        body, r'"((?:[^"\\]++|\\.)*+)"?|(null)', f'"$2{_MARK}$1"'
    )
    flat_schema = schema(
        **{_MARK + key: TEXT for key in (*TOP_LEVEL_KEYS.values(), OPERATOR_KEY)},
        failed=TEXT,
    )
    parse_results = struct(
        parse_values(body).alias("values"),
        from_json(marked_body, _build_schema(_MARK), _STRICT_JSON_OPTIONS).alias(
            "marked"
        ),
        from_json(marked_body, flat_schema, _STRICT_JSON_OPTIONS).alias("flat"),
        from_json(
            document, schema(items=items_type, failed=TEXT), _STRICT_JSON_OPTIONS
        ).alias("outline"),
        sentinel.alias("seal"),
    )
    return transform(array(parse_results), evaluate)[0]


def _parsed_as_single_object(parsed: Column) -> Column:
    outline = parsed["outline"]
    sentinel = parsed["seal"]
    sentinels = outline["items"]["seal"]
    sentinels_match = (
        (size(sentinels) == 3)
        & (get(sentinels, 0) == sentinel)
        & (get(sentinels, 2) == sentinel)
    )
    return (sentinels_match & outline["failed"].isNull()).eqNullSafe(True)


def _is_string(parsed: Column, column: str) -> Column:
    return get_field(parsed["marked"], column, _MARK).startswith(_MARK).eqNullSafe(True)


def _build_schema(prefix: str = "") -> StructType:
    operator_schema = schema(**{prefix + key: TEXT for key in OPERATOR_KEYS.values()})
    return schema(
        **{prefix + key: TEXT for key in TOP_LEVEL_KEYS.values()},
        **{prefix + OPERATOR_KEY: operator_schema},
    )
