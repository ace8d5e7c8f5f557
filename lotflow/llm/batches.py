"""Arrow UDF wrappers that apply Python functions to texts in bounded slices of each batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 4_000_000


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with each row's values. `return_type` is a DDL string.

    Rows are converted to Python objects one at a time. Return a tuple for a struct result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (func(*(value.as_py() for value in row)) for row in zip(*columns)),
            arrow_type,
        )

    return arrow_udf(apply, spark_type)


def make_batch_udf(
    func: Callable[[pa.Array], list], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Like `make_row_udf`, but for a vectorised `func` that takes an array of texts and returns a value for each."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                value
                for text_slice in _iter_slices(texts, slice_bytes)
                for value in func(text_slice)
            ),
            arrow_type,
        )

    return arrow_udf(apply, spark_type)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding `slice_bytes` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy()
    _, starts, counts = np.unique(
        (lengths.cumsum() - lengths) // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return (texts.slice(start, count) for start, count in zip(starts, counts))
