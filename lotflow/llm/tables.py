"""Readers for the corpus tables, each stored at `<name>.parquet` in the data directory.

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
- `benchmark`: item_id, text
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from lotflow.sources.dataset import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning only if it has so few Parquet row groups that most cores would be idle."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism / 2
        and docs.select(spark_partition_id()).distinct().count() < parallelism / 2
    ):
        return docs.repartition(parallelism, "doc_id", "text")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))
