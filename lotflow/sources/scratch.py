"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from lotflow.sources.files import TemporaryFolder


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir`."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"lotflow-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that lasts until the application exits, and return its path."""
    return create_temporary_folder(spark, label).path


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so several query plans can reuse an expensive result."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
