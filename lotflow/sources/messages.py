"""Sources and sinks for raw messages.

A message DataFrame has `received_at` and `body` columns, plus `message_id` if the source provides
one. IDs must be unique within a load. Ingest generates them when the source does not.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotflow.functions.clock import to_local_time
from lotflow.operators.decoding import with_text_body
from lotflow.schemas import MESSAGE, PLANT_ZONE
from lotflow.sources.files import names_in

FORMATS = ("parquet", "lines")


def open_messages(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    time_zone: str = PLANT_ZONE,
    stream: bool = False,
) -> DataFrame:
    """Read a folder of message files as a batch or streaming DataFrame.

    `parquet` files contain the three message columns. `lines` files contain one UTF-8 body per line and
    use the file modification time as `received_at`. By default, the format is inferred from a
    `.parquet` suffix on the path or on any file in it.
    """
    if file_format is None:
        names = [path.rstrip("/"), *names_in(spark, path)]
        file_format = (
            "parquet" if any(name.endswith(".parquet") for name in names) else "lines"
        )
    reader = spark.readStream if stream else spark.read
    if file_format == "parquet":
        return reader.schema(MESSAGE).parquet(path)
    if file_format == "lines":
        lines = reader.text(path).select(
            "value", col("_metadata.file_modification_time").alias("timestamp")
        )
        return from_records(lines, time_zone)
    raise ValueError(
        f"unknown message format {file_format!r}; expected one of {FORMATS}"
    )


def from_records(records: DataFrame, time_zone: str = PLANT_ZONE) -> DataFrame:
    """Convert records with a binary `value` and a `timestamp`, such as those from Spark's Kafka source, to messages."""
    return with_text_body(records, "value").select(
        to_local_time(col("timestamp"), time_zone).alias("received_at"), "body"
    )


def write_message_lines(messages: DataFrame, path: str) -> None:
    """Append message bodies to a folder of UTF-8 text files, one message per line."""
    messages.select("body").write.mode("append").text(path)
