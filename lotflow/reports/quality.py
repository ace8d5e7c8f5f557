"""Data quality reports on terminal messages and their effect on the metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    map_from_arrays,
    rtrim,
    struct,
    upper,
    when,
)

from lotflow.functions.arithmetic import any_of
from lotflow.functions.clock import calendar_columns, to_epoch_seconds
from lotflow.functions.events import (
    is_finish,
    is_start,
    is_start_or_finish,
    get_stage_position,
)
from lotflow.functions.text import normalised
from lotflow.functions.wire_json import extract_keys
from lotflow.operators.decoding import decode_messages
from lotflow.operators.deduplication import ARRIVAL_ORDER
from lotflow.operators.frames import (
    union_by_name,
    with_column_no_pushdown,
    normalise_columns,
)
from lotflow.operators.increments import Increment
from lotflow.operators.pairs import LOT_STAGE_KEY, group_by_lot_stage
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.validation import is_valid
from lotflow.operators.windows import (
    max_agg,
    min_agg,
    build_ordered_groups,
    count_if_agg,
)
from lotflow.schemas import (
    EVENT,
    FACTORY_ORIGIN,
    FINISH,
    FIRST,
    FIRST_STAGE,
    LAST,
    LAST_STAGE,
    MIDDLE,
    RESTART,
    START,
)
from lotflow.wire import INTEGER_COLUMNS, KEYS, OPERATOR_KEY

_KEYS = ("lot_id", "stage", "operator_id")


def find_mislabelled_positions(
    events: DataFrame, first_stage: str = FIRST_STAGE, last_stage: str = LAST_STAGE
) -> DataFrame:
    """Return events whose `stage_position` does not match their stage, flagging those that can affect a cycle."""
    actual = col("stage_position")
    expected = col("expected_position")
    affects_cycle_start = is_start() & ((actual == FIRST) | (expected == FIRST))
    affects_cycle_end = is_finish() & ((actual == LAST) | (expected == LAST))
    return (
        normalise_columns(events, *LOT_STAGE_KEY)
        .withColumn(
            "expected_position",
            get_stage_position(
                col("stage"), normalised(lit(first_stage)), normalised(lit(last_stage))
            ),
        )
        .filter(actual != expected)
        .select(
            "event_id",
            *LOT_STAGE_KEY,
            "status",
            actual.alias("sent_position"),
            expected,
            (affects_cycle_start | affects_cycle_end).alias("affects_cycle"),
        )
    )


def find_duplicate_ids(
    incoming_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Count the duplicates of each repeated event ID, and how many conflict with the retained event.

    `incoming_events` holds valid decoded messages and is read several times. Identical copies are
    aggregated before the comparison, so a message takes one row however often it is redelivered.
    """
    payload_columns = [name for name in EVENT.names if name != "event_id"]
    messages = normalise_columns(incoming_events, "event_id").withColumn(
        "is_message", lit(True)
    )
    stored_candidates = normalise_columns(
        Increment.of(incoming_events).narrow(stored_events, "event_id"), "event_id"
    )
    stored_matches = stored_candidates.join(
        messages.select("event_id").distinct(), "event_id", "left_semi"
    )
    versions = (
        union_by_name([messages, stored_matches.withColumn("is_message", lit(False))])
        .groupBy("event_id", *payload_columns)
        .agg(
            count("*").alias("copies"),
            F.min(struct("is_message", *ARRIVAL_ORDER)).alias("first"),
            F.max(when(col("is_message"), col("received_at"))).alias(
                "last_received_at"
            ),
        )
    )
    id_stats = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("first", "copies")).alias("winner"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return id_stats.filter(col("copies") > 1).select(
        "event_id",
        (~col("winner.first.is_message")).alias("already_stored"),
        (col("copies") - 1).alias("repeats"),
        (col("copies") - col("winner.copies")).alias("conflicting_repeats"),
        col("winner.first.received_at").alias("first_received_at"),
        "last_received_at",
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count valid messages per JSON key that is unknown (`ignored`) or missing (`defaulted` to 0).

    Nested operator keys are included. Neither finding rejects a message, so sending "status" instead of
    "Status" silently turns finishes into starts. Invalid messages are counted separately, for unknown
    keys only. `resembles` is the known key that differs only in case.
    """
    known_keys = [*KEYS.values(), OPERATOR_KEY]
    sent_keys = col("sent_keys")
    is_accepted = col("accepted")
    findings = create_map(
        lit("ignored"),
        array_except(sent_keys, lit(known_keys)),
        lit("defaulted"),
        when(
            is_accepted,
            array_except(lit([KEYS[name] for name in INTEGER_COLUMNS]), sent_keys),
        ),
    )
    keys_by_uppercase = map_from_arrays(
        lit([key.upper() for key in known_keys]), lit(known_keys)
    )
    validated_messages = decode_messages(messages).select(
        "received_at", "body", is_valid().alias("accepted")
    )
    return (
        with_column_no_pushdown(
            validated_messages, "sent_keys", extract_keys(col("body"))
        )
        .select("received_at", is_accepted, explode(findings).alias("finding", "keys"))
        .select(
            "received_at", is_accepted, "finding", explode("keys").alias("message_key")
        )
        .groupBy("message_key", "finding")
        .agg(
            count_if(is_accepted).alias("accepted_messages"),
            count_if(~is_accepted).alias("rejected_messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn(
            "resembles",
            when(col("finding") == "ignored", keys_by_uppercase[upper("message_key")]),
        )
    )


def key_spellings(events: DataFrame) -> DataFrame:
    """Return lot, stage and operator keys stored with multiple spellings, and the most frequent spelling of each."""
    spelling_counts = (
        events.unpivot([], list(_KEYS), "key_name", "spelling")
        .groupBy("key_name", "spelling")
        .count()
    )
    return (
        spelling_counts.groupBy("key_name", normalised("spelling").alias("key_value"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("events"),
            F.min(struct(-col("count"), "spelling"))["spelling"].alias(
                "usual_spelling"
            ),
        )
        .filter(col("spellings") > 1)
    )


def audit_events(events: DataFrame) -> DataFrame:
    """Run data quality checks on stored events and return one row per event and issue found."""
    expected_calendar = calendar_columns(col("event_ts"))
    issue_conditions = {
        "unknown_status": ~col("status").isin(START, FINISH, RESTART),
        "unknown_position": ~col("stage_position").isin(FIRST, MIDDLE, LAST),
        "unknown_origin": col("origin") != FACTORY_ORIGIN,
        "bad_item_count": col("item_count") <= 0,
        "blank_key": any_of(rtrim(key) == "" for key in _KEYS),
        "calendar_mismatch": any_of(
            col(name) != expected for name, expected in expected_calendar.items()
        ),
        "future_time": col("event_ts") > col("received_at") + expr("INTERVAL 1 SECOND"),
    }
    issue_array = array(
        *(when(condition, issue) for issue, condition in issue_conditions.items())
    )
    row_issues = (
        events.filter(any_of(issue_conditions.values()))
        .select("event_id", explode(issue_array).alias("issue"))
        .dropna()
    )

    scan_groups = build_ordered_groups(
        normalise_columns(events, *LOT_STAGE_KEY),
        [*LOT_STAGE_KEY, "status", "event_ts"],
        ["received_at", "event_id"],
    )
    duplicate_scans = scan_groups.before(earlier=count_if_agg(lit(True))).rows.filter(
        col("earlier") > 0
    )
    return row_issues.unionByName(
        duplicate_scans.select("event_id", lit("double_scan").alias("issue"))
    )


def unmatched_events(events: DataFrame) -> DataFrame:
    """Return starts with no later finish and finishes with no earlier start, which duration metrics exclude."""
    event_ts = col("event_ts")
    groups_with_bounds = group_by_lot_stage(
        normalise_columns(events.filter(is_start_or_finish()), *LOT_STAGE_KEY)
    ).overall(
        first_start=min_agg(when(is_start(), event_ts)),
        last_finish=max_agg(when(is_finish(), event_ts)),
    )
    is_matched = when(is_start(), col("last_finish") > event_ts).otherwise(
        col("first_start") < event_ts
    )
    problem = when(is_start(), "no_finish").otherwise("no_start")
    unmatched = groups_with_bounds.rows.filter(~is_matched.eqNullSafe(True))
    return unmatched.select(
        "event_id", *LOT_STAGE_KEY, "event_ts", "item_count", problem.alias("problem")
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Compute lag statistics per arrival date, and count events that arrived out of order within their lot."""
    # Break ties on event time so that events received together do not flag each other as out of order.
    lot_groups = build_ordered_groups(
        normalise_columns(events, "lot_id"),
        ["lot_id"],
        ["received_at", "event_ts"],
        spread_ties_by="event_id",
    )
    arrivals = lot_groups.before(newest_seen=max_agg(col("event_ts"))).rows
    lag_seconds = to_epoch_seconds("received_at") - to_epoch_seconds("event_ts")
    lag_histogram = build_histogram(
        arrivals.withColumn("received_date", col("received_at").cast("date")),
        ["received_date"],
        lag_seconds,
        over_hour=lag_seconds > 3600,
        out_of_order=col("newest_seen") > col("event_ts"),
    )
    return lag_histogram.agg(
        row_count().alias("events"),
        percentile(50).alias("p50_seconds"),
        percentile(99).alias("p99_seconds"),
        F.max("value").alias("max_seconds"),
        F.sum("over_hour").alias("over_hour"),
        F.sum("out_of_order").alias("out_of_order"),
    )
