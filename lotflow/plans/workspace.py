"""Scratch warehouses for plans that write tables."""

from pyspark.sql import SparkSession

from lotflow.jobs.migrate import migrate
from lotflow.sources.scratch import create_scratch_folder
from lotflow.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse seeded with writable copies of the named tables."""
    warehouse = create_empty_warehouse(spark)
    migrate(warehouse, data_dir, table_names)
    return warehouse
