"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

from lotflow.functions.text import normalised

_REPARTITION_ROWS_PER_CORE = range(1_000, 500_000)


def normalise_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Normalise the given string columns for comparison."""
    return rows.withColumns({name: normalised(name) for name in columns})


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`."""
    if missing := set(schema.names) - set(rows.columns):
        raise ValueError(f"missing columns: {', '.join(sorted(missing))}")
    return rows.to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(1).select().to(schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column for use in filters or joins, blocking predicate pushdown on it.

    Spark inlines every referenced expression when it pushes a filter down, so a predicate on twelve
    parsed fields would parse each message twelve more times. A generator acts as a pushdown barrier.
    """
    return rows.withColumn(name, explode(array(expr)))


def repartition_small_input(
    rows: DataFrame, unique_key: str, row_count: int
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Spark splits files by their compressed size, so a few megabytes that hold half a million messages
    go to one task. A large input already has enough partitions and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, unique_key)
        if row_count // cores in _REPARTITION_ROWS_PER_CORE
        else rows
    )


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance partitions before writing. A cached DataFrame keeps all its shuffle partitions, even empty ones."""
    return rows.hint("rebalance")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
