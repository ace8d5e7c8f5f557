"""Window aggregates that stay parallel under data skew.

`Window.partitionBy("lot_id")` sends a whole lot to one task, and a catch-all lot or a shared login
can account for a third of the table. `OrderedGroups` gives the same results without that straggler:

1. A small sample provides range boundaries, in sort order, that split the few skewed groups into slices.
2. The window runs per group and slice. Other groups have a single slice, so rows are shuffled once.
3. Each slice of a skewed group is reduced to one row of partial aggregates, which are merged into
   the results of the group's other slices.

There are at most `MAX_SLICES` boundaries, which limits the size of both broadcasts. Sampling affects
only the partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lotflow.operators.frames import union_by_name, with_column_no_pushdown
from lotflow.settings import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from lotflow.sources.scratch import materialise

MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 32
_SAMPLES_PER_TASK = 131_072

# `_group` is null for groups that are not split. `_slice` is unique across split groups.
_GROUP = "_group"
_SLICE = "_slice"
_CUTS = "_cuts"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results from adjacent slices can be merged. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 when there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def count_if_agg(condition: Column) -> MergeableAggregate:
    """Build an aggregate that counts the rows matching `condition`."""
    return total(when(condition, 1))


def min_agg(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_agg(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def nearest_non_null_agg(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the nearest non-null value, like `lag` or `lead` ignoring nulls."""
    return MergeableAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered within each group. Create with `build_ordered_groups`.

    Each method adds one column per named aggregate. Calls can be chained and share one shuffle.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_split: bool
    chained: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_GROUP, _SLICE)

    def before(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Aggregate over the preceding rows in each row's group."""
        return self._fold(aggs, frame_end=-1)

    def through(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Aggregate over the group up to and including the current row. Some tied rows may be included."""
        return self._fold(aggs, frame_end=Window.currentRow)

    def after(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Aggregate over the following rows in each row's group."""
        # Sort descending to get an expanding window frame; a shrinking frame takes quadratic time.
        return self._fold(aggs, frame_end=-1, backwards=True)

    def overall(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Aggregate over the whole group."""
        return self._fold(aggs, frame_end=Window.unboundedFollowing)

    def _fold(
        self,
        aggs: dict[str, MergeableAggregate],
        frame_end: int,
        backwards: bool = False,
    ) -> OrderedGroups:
        whole_group = frame_end == Window.unboundedFollowing
        window = Window.partitionBy(*self.keys, _GROUP, _SLICE)
        if not whole_group:
            order_by = [column.desc() if backwards else column for column in self.order]
            window = window.orderBy(*order_by)
            frame_between = (
                window.rangeBetween
                if frame_end == Window.currentRow
                else window.rowsBetween
            )
            window = frame_between(Window.unboundedPreceding, frame_end)
        df = self.sliced.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

        carry_cols = {name: f"_inherited_{name}" for name in aggs}
        if self.is_split:
            carry_df = self._across_slices(
                aggs, whole_group, backwards
            ).withColumnsRenamed(carry_cols)
            df = df.join(
                broadcast(
                    materialise(carry_df, "carries") if self.chained else carry_df
                ),
                _SLICE,
                "left",
            )
        else:
            df = df.withColumns({name: lit(None) for name in carry_cols.values()})

        def merge_partials(name: str, agg: MergeableAggregate) -> Column:
            slice_result = (
                when(col(_GROUP).isNull(), col(name)) if whole_group else col(name)
            )
            return agg.combine(slice_result, col(carry_cols[name]))

        df = df.withColumns(
            {name: merge_partials(name, agg) for name, agg in aggs.items()}
        )
        return replace(self, sliced=df.drop(*carry_cols.values()))

    def _across_slices(
        self, aggs: dict[str, MergeableAggregate], whole_group: bool, backwards: bool
    ) -> DataFrame:
        """For each slice of a split group, merge the partial aggregates of the slices its window frames extend into."""

        def aggregate_slice(agg: MergeableAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.aggregate(agg.value)
            last_by = min_by if backwards else max_by
            return last_by(
                agg.value, when(agg.value.isNotNull(), _position(self.order))
            )

        window = Window.partitionBy(_GROUP)
        if not whole_group:
            order_by = desc(_SLICE) if backwards else asc(_SLICE)
            window = window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
        return (
            self.sliced.filter(col(_GROUP).isNotNull())
            .groupBy(_GROUP, _SLICE)
            .agg(*(aggregate_slice(agg).alias(name) for name, agg in aggs.items()))
            .select(
                _SLICE,
                *(
                    agg.aggregate(col(name)).over(window).alias(name)
                    for name, agg in aggs.items()
                ),
            )
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spread_ties_by: str | None = None,
    chained: bool = False,
) -> OrderedGroups:
    """Prepare `df` for window aggregates partitioned by `keys` and sorted ascending by `order_by`.

    Key and sort columns must not be null. If `order_by` can tie, `spread_ties_by` names a tiebreaker
    column, which is read only when a set of tied rows is too large for one slice.

    This eagerly counts and samples `df`, and split groups are read once more, so cache an input that
    is expensive to compute. Set `chained` if several calls will follow: the cross-slice aggregates
    are then materialised, so each call adds one pass instead of doubling the number of passes.
    """
    sort_cols = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    row_count = df.count()
    slice_count = min(
        _get_max_slices(df), row_count // MIN_SLICE_ROWS.value(df.sparkSession)
    )
    if slice_count > 1:
        full_sort_key = _position(
            [*sort_cols, col(spread_ties_by)] if spread_ties_by else sort_cols
        )
        # The first sort column is cheap to read and compare, and suffices unless it yields duplicate boundaries.
        for sort_key in (sort_cols[0], full_sort_key):
            bounds = _compute_slice_boundaries(
                df, keys, sort_key, row_count, slice_count
            ).toArrow()
            if not any(bounds["repeats"].to_pylist()):
                break
        if bounds.num_rows:
            return OrderedGroups(
                _slice_skewed_groups(df, keys, sort_key, bounds),
                keys,
                sort_cols,
                is_split=True,
                chained=chained,
            )
    unsplit = df.withColumns({_GROUP: lit(None).cast("long"), _SLICE: lit(0)})
    return OrderedGroups(unsplit, keys, sort_cols, is_split=False)


def with_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Sort by the `order_by` columns and number the rows from 1, without a single-partition window."""
    sort_key = _position([col(column) for column in order_by])
    bounds_df = _compute_slice_boundaries(
        df, [], sort_key, max(df.count(), 1), _get_max_slices(df)
    ).select(_CUTS)
    bounds = bounds_df.toArrow()
    num_bounds = len(bounds[_CUTS][0])
    bounds_col = df.sparkSession.createDataFrame(bounds, bounds_df.schema).scalar()
    sliced = _with_slice_id(df.withColumn(_CUTS, bounds_col), sort_key, num_bounds)

    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = lit(
        np.cumsum([0] + [slice_sizes.get(index, 0) for index in range(num_bounds)])
    )
    row_number = offsets[col(_SLICE)] + F.row_number().over(
        Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)
    )
    # Adjacent slices go to the same partition, in order, so numbering and sorting share one shuffle.
    num_partitions = _get_shuffle_partitions(df)
    return (
        sliced.withColumn(
            _GROUP, floor(col(_SLICE) / (num_bounds + 1) * num_partitions).cast("int")
        )
        .repartitionById(num_partitions, _GROUP)
        .withColumn(name, row_number)
        .sortWithinPartitions(_GROUP, _SLICE, *order_by)
        .select(name, *df.columns)
    )


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `df`, which may be skewed on `join_key`, to a narrow `lookup` with one row per key.

    The lookup is counted and broadcast if small enough. Otherwise it is unioned with `df` and a window
    propagates its values, splitting skewed groups by `spread_by`, a column that distinguishes their rows.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS.value(df.sparkSession):
        return df.join(broadcast(lookup), join_key, "left")
    combined = union_by_name([df.withColumn("_is_row", lit(True)), lookup])
    aggs = {name: max_agg(col(name)) for name in lookup.columns if name != join_key}
    return (
        build_ordered_groups(combined, [join_key], [xxhash64(spread_by)])
        .overall(**aggs)
        .rows.filter("_is_row")
        .drop("_is_row")
    )


def _position(columns: Sequence[Column]) -> Column:
    return struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(columns))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _get_max_slices(df: DataFrame) -> int:
    return min(MAX_SLICES, _SLICES_PER_PARTITION * _get_shuffle_partitions(df))


def _compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    row_count: int,
    slice_count: int,
) -> DataFrame:
    """Compute sorted slice boundaries for each group that would fill more than half a shuffle partition."""
    candidates = df.select(*keys, sort_key.alias("point"))
    min_slices = max(1, slice_count // (2 * _get_shuffle_partitions(df))) if keys else 0
    bounds = F.filter(
        sort_array("points"), lambda point, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    return (
        _sample_with_range_ids(candidates, row_count, slice_count * _SAMPLES_PER_SLICE)
        .groupBy("_range", *keys)
        .agg(collect_list("point").alias("points"))
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list(bounds))).alias(_CUTS))
        .filter(size(_CUTS) >= min_slices)
        .withColumn("repeats", size(array_distinct(_CUTS)) < size(_CUTS))
    )


def _sample_with_range_ids(
    df: DataFrame, row_count: int, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` rows and add their range partition id as `_range`. Each range fits in one task."""
    sample = df.sample(min(1.0, sample_size / row_count), seed=0)
    num_ranges = ceil(min(sample_size, row_count) / _SAMPLES_PER_TASK)
    if num_ranges > 1:
        # Materialise because Spark rereads its input to choose the ranges. `_number` lets it split duplicate rows.
        sample = materialise(
            sample.withColumn("_number", monotonically_increasing_id()), "sample"
        )
    return sample.repartitionByRange(num_ranges, *sample.columns).withColumn(
        "_range", spark_partition_id()
    )


def _slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], sort_key: Column, bounds: pa.Table
) -> DataFrame:
    """Assign group and slice ids to the rows of the groups listed in `bounds`."""
    bounds_with_ids = bounds.select([*keys, _CUTS]).append_column(
        _GROUP, [np.arange(1, bounds.num_rows + 1)]
    )
    schema = df.select(
        *keys, array(sort_key).alias(_CUTS), lit(0).cast("long").alias(_GROUP)
    ).schema
    lookup = df.sparkSession.createDataFrame(bounds_with_ids, schema)
    max_bounds = max(len(group_bounds) for group_bounds in bounds[_CUTS])
    sliced = _with_slice_id(
        df.join(broadcast(lookup), list(keys), "left"), sort_key, max_bounds
    )
    # The optimizer inlines a join key's source expressions, which would triple in size with each binary search step.
    return with_column_no_pushdown(
        sliced, _SLICE, zeroifnull(_GROUP) * (max_bounds + 1) + col(_SLICE)
    )


def _with_slice_id(df: DataFrame, sort_key: Column, max_bounds: int) -> DataFrame:
    """Count the boundaries at or below each row's `sort_key`, by binary search over at most `max_bounds` entries.

    The search is unrolled into plain projections, which support code generation and only reference
    the array; a lambda function would make Spark copy the array into every row.
    """
    df = df.withColumns({_SLICE: lit(0), "_position": sort_key})
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = f"{_SLICE} + {2**bit}"
        df = df.withColumn(
            _SLICE,
            expr(
                f"if(get({_CUTS}, {candidate} - 1) <= _position, {candidate}, {_SLICE})"
            ),
        )
    return df.drop(_CUTS, "_position")
