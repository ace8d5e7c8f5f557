"""Producer job: serialise typed events and publish them as wire-format messages."""

from pyspark.sql import DataFrame

from lotflow.operators.encoding import encode_messages
from lotflow.operators.validation import with_stage_position
from lotflow.schemas import FIRST_STAGE, LAST_STAGE, PLANT_ZONE
from lotflow.sources.messages import write_message_lines


def publish_events(
    events: DataFrame,
    path: str,
    first_stage: str = FIRST_STAGE,
    last_stage: str = LAST_STAGE,
    zone: str = PLANT_ZONE,
) -> DataFrame:
    """Label each event with its stage position and append it to the message files under `path`.

    Returns the events with their published `stage_position`, `wire_time` and `body` columns.
    """
    messages = encode_messages(
        with_stage_position(events, first_stage, last_stage), zone
    )
    write_message_lines(messages, path)
    return messages
