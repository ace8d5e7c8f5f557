import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from lotflow.functions.arithmetic import exact_weighted_sum
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.windows import (
    max_agg,
    min_agg,
    nearest_non_null_agg,
    with_row_number,
    build_ordered_groups,
    count_if_agg,
    total,
    join_skewed_lookup,
)
from lotflow.schemas import LONG, TEXT, schema
from lotflow.settings import MAX_BROADCAST_ROWS
from tests.by_hand import group_by
from tests.support import (
    collect_dicts,
    make_df,
    get_physical_plan,
    setting,
    collect_tuples,
)

SCHEMA = schema(key=TEXT, time=LONG, id=LONG, value=LONG)


def generate_skewed_rows(distinct_times: int, num_rows: int = 900) -> list[dict]:
    rng = random.Random(distinct_times)
    keys = ["hot"] * 6 + ["warm"] * 3 + [""]
    return [
        {
            "key": rng.choice([*keys, f"cold-{rng.randrange(40)}"]),
            "time": rng.randrange(distinct_times),
            "id": row_id,
            "value": rng.randrange(-50, 50) if rng.random() < 0.03 else None,
        }
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("times", [3, 100_000], ids=["tied", "distinct"])
@pytest.mark.parametrize("extent", ["before", "through", "after", "overall"])
def test_split_group_aggregates_match_unsplit_results(
    spark, tiny_slices, extent, times
):
    rows = generate_skewed_rows(times)
    value_col = col("value")
    groups = build_ordered_groups(make_df(spark, rows, SCHEMA), ["key"], ["time", "id"])
    aggs = {
        "sum": total(value_col),
        "positive": count_if_agg(value_col > 0),
        "low": min_agg(value_col),
        "high": max_agg(value_col),
    }
    if extent != "overall":
        aggs["closest"] = nearest_non_null_agg(value_col)
    actual_by_id = {
        row["id"]: row for row in collect_dicts(getattr(groups, extent)(**aggs).rows)
    }

    assert groups.is_split
    assert len(actual_by_id) == len(rows)
    for group in group_by(
        sorted(rows, key=lambda row: (row["time"], row["id"])), lambda row: row["key"]
    ).values():
        for index, row in enumerate(group):
            preceding = group[:index]
            following = group[:index:-1]
            frames = {
                "before": preceding,
                "through": [*preceding, row],
                "after": following,
                "overall": group,
            }
            values = [
                frame_row["value"]
                for frame_row in frames[extent]
                if frame_row["value"] is not None
            ]
            expected = {
                "sum": sum(values),
                "positive": sum(value > 0 for value in values),
                "low": min(values, default=None),
                "high": max(values, default=None),
                "closest": values[-1] if values else None,
            }
            assert actual_by_id[row["id"]] == row | {
                name: expected[name] for name in aggs
            }


@pytest.mark.parametrize("distinct_times", [1, 1_000_000])
def test_skewed_key_is_split_into_small_window_partitions(spark, distinct_times):
    df = spark.range(1_500_000).select(
        "id",
        when(col("id") < 500_000, -1).otherwise(floor(col("id") / 20)).alias("key"),
        pmod(xxhash64("id"), lit(distinct_times)).alias("time"),
    )
    sliced_df = build_ordered_groups(df, ["key"], ["time"], spread_ties_by="id").sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 50_000
    )


@pytest.mark.parametrize("distinct_times", [1, 1_000_000])
def test_slices_stay_balanced_when_sample_exceeds_task_limit(
    spark, tiny_slices, monkeypatch, distinct_times
):
    monkeypatch.setattr("lotflow.operators.windows._SAMPLES_PER_TASK", 500)
    df = spark.range(50_000).withColumns(
        {"key": lit(0), "time": pmod(xxhash64("id"), lit(distinct_times))}
    )
    sliced_df = build_ordered_groups(df, ["key"], ["time"], spread_ties_by="id").sliced
    total_rows, max_slice_rows = (
        sliced_df.groupBy("_slice").count().agg(F.sum("count"), F.max("count")).first()
    )
    assert total_rows == 50_000 and max_slice_rows < 1_500


def test_query_planning_stays_fast_with_many_slices(spark, tiny_slices):
    df = spark.range(700_000).withColumn("key", floor(col("id") / 690_000))
    with setting(spark, "spark.sql.shuffle.partitions", 4096):
        counted_groups = build_ordered_groups(df, ["key"], ["id"]).before(
            earlier=count_if_agg(lit(True))
        )
        chained_groups = counted_groups.through(running=total(col("earlier")))
        start_time = time.monotonic()
        assert get_physical_plan(chained_groups.rows).count("_cuts") > 16
    assert time.monotonic() - start_time < 30


def test_small_groups_are_not_split_and_shuffle_once(spark):
    df = spark.range(200_000).withColumn("key", floor(col("id") / 20))
    groups = build_ordered_groups(df, ["key"], ["id"])
    chained_groups = groups.before(earlier=count_if_agg(lit(True))).after(
        later=total(col("earlier"))
    )
    assert not groups.is_split
    assert get_physical_plan(chained_groups.rows).count("Exchange") == 1


@pytest.mark.parametrize("size", [0, 1, 900])
def test_with_row_number_sorts_and_numbers_rows(spark, size):
    rows = generate_skewed_rows(50, size)
    result_df = with_row_number(
        make_df(spark, rows, SCHEMA), ["key", "time", "id"], "line"
    )
    sorted_rows = sorted(rows, key=lambda row: (row["key"], row["time"], row["id"]))
    assert collect_dicts(result_df) == [
        {"line": row_number} | row for row_number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [100, 0], ids=["small", "too large to broadcast"]
)
def test_join_skewed_lookup_matches_left_join(spark, tiny_slices, broadcast_limit):
    rows = generate_skewed_rows(50)
    labels = {"hot": "many", "cold-1": "few", "unused": "none"}
    lookup_df = make_df(
        spark,
        [{"key": key, "label": label} for key, label in labels.items()],
        schema(key=TEXT, label=TEXT),
    )
    with setting(spark, MAX_BROADCAST_ROWS.key, broadcast_limit):
        joined_df = join_skewed_lookup(
            make_df(spark, rows, SCHEMA), lookup_df, "key", spread_by="id"
        )
    assert collect_tuples(joined_df, "id", "label") == [
        (row["id"], labels.get(row["key"])) for row in rows
    ]


def test_percentiles_are_discrete_and_ignore_nulls(spark):
    rows = [{"key": "a", "value": value} for value in [None, None, *range(1, 11)]] + [
        {"key": "b", "value": None}
    ]
    histogram = build_histogram(make_df(spark, rows, SCHEMA), ["key"], "value")
    result_df = histogram.agg(
        row_count().alias("rows"), *(percentile(p).alias(f"p{p}") for p in (50, 90, 91))
    )
    assert collect_tuples(result_df) == [
        ("a", 12, 5, 9, 10),
        ("b", 1, None, None, None),
    ]


def test_weighted_sum_is_exact_beyond_64_bits(spark):
    rows = [{"value": 2**62 + 12_345, "time": 1_000}] * 50 + [{"value": -7, "time": 3}]
    result = (
        make_df(spark, rows, SCHEMA)
        .agg(exact_weighted_sum(col("value"), col("time")))
        .first()[0]
    )
    assert int(result) == sum(row["value"] * row["time"] for row in rows)
