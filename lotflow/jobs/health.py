"""Health metrics for incoming messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from lotflow.functions.clock import hour_start
from lotflow.schemas import HEALTH_KEY
from lotflow.sources.tables import Step
from lotflow.sources.warehouse import Warehouse


def record_health(warehouse: Warehouse, step: Step) -> None:
    """Add a load's message counts to `message_health` by arrival hour and outcome ("accepted" or the reject reason)."""
    accepted = warehouse.events.written_by(step).select(
        "received_at", lit("accepted").alias("outcome")
    )
    rejected = warehouse.rejects.written_by(step).select(
        "received_at", col("reject_reason").alias("outcome")
    )
    health_table = warehouse.message_health
    health_table.upsert(
        _recompute_affected_hours(health_table.read(), accepted.unionByName(rejected)),
        step,
    )


def _recompute_affected_hours(
    existing_counts: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Recompute all rows for hours with new messages, since a new message affects every `hour_share` in its hour."""
    new_counts = outcomes.select(
        hour_start(col("received_at")), "outcome", lit(1)
    ).toDF(*HEALTH_KEY, "messages")
    hour_window = Window.partitionBy("received_hour")
    return (
        new_counts.withColumn("is_new", lit(True))
        .unionByName(
            existing_counts.select(*HEALTH_KEY, "messages", lit(False).alias("is_new"))
        )
        .groupBy(*HEALTH_KEY)
        .agg(F.sum("messages").alias("messages"), bool_or("is_new").alias("is_new"))
        .withColumn("hour_share", col("messages") / F.sum("messages").over(hour_window))
        .withColumn("is_new", F.max("is_new").over(hour_window))
        .filter("is_new")
    )
