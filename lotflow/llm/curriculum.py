"""Mix sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced training positions from 0 to 1, with linear
interpolation in between. Its integral determines the source's share of the budget, and its cumulative
integral gives the number of words required from the source by any position. Each source's documents
are shuffled in a seeded order that repeats every epoch, and each is assigned the position at which
the required word count reaches its midpoint.

Each source is split into slices by hash, and a slice needs only the total word count of the preceding
slices. No task therefore holds a whole source, and neither documents nor sources are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lotflow.llm.corpus import unique_column_name, sanitised_text, split_words
from lotflow.operators.frames import with_column_no_pushdown
from lotflow.operators.windows import with_row_number
from lotflow.sources.scratch import materialise

_SLICES_PER_PARTITION = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, ordered by code point with the null source last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    ranked = with_row_number(
        materialise(sources, "sources"), ["unnamed", "source"], "rank"
    )
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return ranked.select(
        "source", schedule_array[(col("rank") - 1) % len(schedules)].alias("schedule")
    )


def with_training_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add `positions`, the training positions at which each document is sampled in full.

    `schedules` has one `schedule` of two or more weights per `source`. Null is treated as a regular source,
    and sources without a schedule are not sampled. The sources share `budget` times the total word count.
    Each is capped at `max_epochs` times its own word count, and the excess is redistributed by weight.

    Also adds `size` in words, `source_size`, the source's `target`, and `taken` (size times number of positions).
    Each source's sampled word count is within half a document of its target. Documents without words are
    never sampled. Duplicate rows are ordered consecutively. The result is deterministic for a given input and seed.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    # Slice IDs are the leading bits of the sort key, so the number of slices does not affect the result.
    slice_id = shiftright(
        sort_key, 64 - (num_partitions * _SLICES_PER_PARTITION).bit_length()
    )
    slice_key = struct(struct("source").alias("queue"), slice_id.alias("part"))
    size = F.size(split_words(sanitised_text())).cast("long")

    slices = materialise(
        docs.groupBy(slice_key.alias("place")).agg(F.sum(size).alias("words")), "slices"
    )
    slices = slices.select("place", "place.*", "words")
    offset_window = (
        Window.partitionBy("queue")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slices.withColumn(
        "offset", zeroifnull(F.sum("words").over(offset_window))
    )
    slice_plans = offsets.join(
        _compute_source_targets(slices, schedules, budget, max_epochs), "queue"
    )

    key_col, doc_col, plan_col, midpoint_col = (
        unique_column_name(docs, prefix)
        for prefix in ("place", "own", "plan", "middle")
    )
    slice_plans = slice_plans.select(
        "place", struct("offset", "source_size", "target", "schedule", "due")
    ).toDF(key_col, plan_col)
    df = with_column_no_pushdown(
        docs, doc_col, struct(size.alias("size"), sort_key.alias("ticket"))
    ).withColumn(key_col, slice_key)
    size, target = col(doc_col)["size"], col(plan_col)["target"]
    slice_window = (
        Window.partitionBy(key_col)
        .orderBy(col(doc_col)["ticket"], "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.join(slice_plans, key_col).withColumn(
        midpoint_col,
        col(plan_col)["offset"] + F.sum(size).over(slice_window) - size / 2,
    )

    midpoints = array(
        *(
            col(midpoint_col) + epoch * col(plan_col)["source_size"]
            for epoch in range(max_epochs)
        )
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < target)
    )
    schedule = col(plan_col)["schedule"]
    integrals = col(plan_col)["due"]
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _position(midpoint / target, schedule, integrals),
    )
    new_columns = {
        "size": size,
        "source_size": col(plan_col)["source_size"],
        "target": target,
        "positions": positions,
    }
    return (
        df.withColumns(new_columns)
        .withColumn("taken", size * F.size("positions"))
        .drop(key_col, doc_col, plan_col, midpoint_col)
    )


def training_order(positioned_docs: DataFrame) -> DataFrame:
    """Explode the output of `with_training_positions` to one row per document and `epoch`, range-sorted by `position`."""
    df = positioned_docs.drop("epoch", "position")
    exploded = df.select("*", posexplode("positions").alias("epoch", "position")).drop(
        "positions", "taken"
    )
    return exploded.orderBy("position", "source", "doc_id")


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, target and `due` (the schedule's cumulative integral at each point)."""
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    schedule = col("schedule")

    def integrate_to(point: Column) -> Column:
        weight_sum = aggregate(
            F.slice(schedule, 1, point + 1), lit(0.0), lambda acc, weight: acc + weight
        )
        return weight_sum - (schedule[0] + schedule[point]) / 2

    source_schedules = schedules.select(
        struct("source").alias("queue"), schedule.cast("array<double>")
    )
    sources = (
        slices.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(source_schedules, "queue", "left")
        .withColumn("schedule", coalesce(schedule, lit([0.0, 0.0])))
        .withColumn("due", transform(schedule, lambda _, point: integrate_to(point)))
    )
    sources = materialise(sources, "sources")
    is_valid = (F.size(schedule) > 1) & forall(
        schedule, lambda weight: coalesce(weight >= 0, lit(False))
    )
    violations = count_if(~is_valid) + count("*") - count_distinct("queue")
    violation_count, total_words = sources.agg(
        violations, zeroifnull(F.sum("source_size"))
    ).first()
    if violation_count:
        raise ValueError(
            "a source takes one schedule, of two or more weights that are not negative"
        )

    weight = element_at("due", -1) / (F.size("due") - 1)
    max_words = col("source_size") * float(max_epochs)
    scale = _words_per_weight(
        sources.select(weight.alias("weight"), max_words.alias("most")),
        budget * total_words,
    )
    return sources.withColumn("target", least(weight * scale, max_words))


def _words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Return the words allocated per unit of `weight`, iteratively redistributing any excess over a source's cap (`most`)."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= col("most")
        agg_exprs = F.sum(when(is_capped, col("most"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (next_scale := (word_budget - (capped_words or 0.0)) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def _position(fraction: Column, schedule: Column, integrals: Column) -> Column:
    """Return the position where a source reaches `fraction` of its target, by solving a quadratic in the matching segment."""
    num_segments = F.size(schedule) - 1
    area = fraction * element_at(integrals, -1)
    segment = F.size(
        F.filter(
            F.slice(integrals, 2, num_segments - 1), lambda integral: integral < area
        )
    )
    remaining_area = area - integrals[segment]
    start_weight = schedule[segment]
    end_weight = schedule[segment + 1]
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment + 2 * remaining_area / (start_weight + weight_at_position)
    ) / num_segments
