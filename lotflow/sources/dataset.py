"""Readers for input tables stored at `<data_dir>/<name>.parquet`, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from lotflow import schemas
from lotflow.operators.frames import repartition_small_input

SCHEMAS = {
    "stage_events": schemas.RECEIVED_EVENT,
    "queue_messages": schemas.MESSAGE,
    "outbound_events": schemas.OUTBOUND_EVENT,
    "stored_cycles": schemas.CYCLE,
    "stored_throughput": schemas.THROUGHPUT,
    "stored_durations": schemas.DURATION,
    "route_steps": schemas.ROUTE_STEP,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_events")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def read_messages_to_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir)
    return repartition_small_input(messages, "message_id", messages.count())


def read_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_steps")
