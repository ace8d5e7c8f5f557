"""Daily statistics on the stored tables, for verifying a load or a recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from lotflow.functions.text import normalised
from lotflow.operators.frames import union_by_name
from lotflow.operators.listings import AMOUNT_COLUMNS
from lotflow.sources.warehouse import Warehouse


def summarize_events_per_date(events: DataFrame) -> DataFrame:
    """Return event, lot and item counts, the time range and the number of arrival dates per `event_date`."""
    # Run the distinct counts separately; in a single aggregation Spark would expand every row into three.
    lot_counts = events.groupBy("event_date").agg(
        count_distinct(normalised("lot_id")).alias("lots")
    )
    daily_stats = events.groupBy("event_date").agg(
        count("*").alias("events"),
        F.sum("item_count").alias("item_sum"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        count_distinct(col("received_at").cast("date")).alias("arrival_days"),
    )
    return daily_stats.join(lot_counts, "event_date").select(
        "event_date",
        "events",
        "lots",
        "item_sum",
        "first_ts",
        "last_ts",
        "arrival_days",
    )


def count_rows_per_day(warehouse: Warehouse) -> DataFrame:
    """Count rows and sum amounts per table and day. Rejects have no amount and use their arrival date."""
    dfs_by_table = {
        name: warehouse.tables()[name]
        .read()
        .select("event_date", amount_column)
        .toDF("row_date", "amount")
        for name, amount_column in {"events": "item_count", **AMOUNT_COLUMNS}.items()
    }
    dfs_by_table["rejects"] = warehouse.rejects.read().select(
        col("received_at").cast("date").alias("row_date")
    )
    all_rows = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in dfs_by_table.items()
    )
    return all_rows.groupBy("table_name", "row_date").agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount")
    )


def get_lot_locations(
    live: DataFrame, archived: DataFrame, restored: DataFrame
) -> DataFrame:
    """Return each lot's event totals and storage state. Live lots in `restored` are marked as restored from the archive."""

    def aggregate_by_lot(events: DataFrame, state: str) -> DataFrame:
        return events.groupBy(
            normalised("lot_id").alias("lot_id"), lit(state).alias("lot_state")
        ).agg(
            count("*").alias("events"),
            F.sum("item_count").alias("item_sum"),
            F.max("received_at").alias("last_received_at"),
        )

    restored_lots = aggregate_by_lot(restored, "restored").select(
        "lot_id", col("lot_state").alias("moved")
    )
    live_lots = aggregate_by_lot(live, "live").join(restored_lots, "lot_id", "left")
    live_lots = live_lots.withColumn("lot_state", coalesce("moved", "lot_state")).drop(
        "moved"
    )
    return live_lots.unionByName(aggregate_by_lot(archived, "archived"))
