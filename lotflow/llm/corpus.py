"""Column expressions and DataFrame helpers shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from lotflow.operators.frames import with_column_no_pushdown
from lotflow.settings import MAX_BROADCAST_ROWS

# A word is a run of characters other than ASCII whitespace. The pattern behaves the same in Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitised_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a key that identifies a document even if its ID is null or duplicated. Sorts by `doc_id`, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def unique_column_name(df: DataFrame, prefix: str = "work") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of an expensive struct as a column. The struct is evaluated once, regardless of downstream filters."""
    temp_col = unique_column_name(docs)
    df = with_column_no_pushdown(docs, temp_col, struct_expr)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def broadcast_if_small(
    lookup: DataFrame, element_count: int | None = None
) -> DataFrame:
    """Add a broadcast hint only if `lookup` is within the broadcast row limit; otherwise its join shuffles.

    Its rows must be narrow. If they contain arrays, pass the total number of elements as `element_count`.
    """
    size = lookup.count() if element_count is None else element_count
    return (
        broadcast(lookup)
        if size <= MAX_BROADCAST_ROWS.value(lookup.sparkSession)
        else lookup
    )


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to `lookup` by matching their `row_key` to its `row` column."""
    join_key = unique_column_name(docs, "row")
    return (
        docs.withColumn(join_key, row_key())
        .join(lookup.withColumnRenamed("row", join_key), join_key, how)
        .drop(join_key)
    )


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` where `new_text` is not null, and update `n_chars` if that column exists."""
    fields = [coalesce(new_text, "text").alias("text")]
    if "n_chars" in docs.columns:
        fields.append(coalesce(length(new_text), "n_chars").alias("n_chars"))
    return with_struct_fields(docs, struct(*fields))
