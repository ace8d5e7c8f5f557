"""Expected remaining work after each stage, from a Markov chain of historical stage transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when, zeroifnull

from lotflow.functions.clock import minutes_between
from lotflow.functions.events import is_cycle_end, is_finish
from lotflow.models.equations import solve
from lotflow.operators.frames import normalise_columns
from lotflow.operators.pairs import LOT_STAGE_KEY
from lotflow.operators.percentiles import build_histogram, percentile, row_count
from lotflow.operators.windows import nearest_non_null_agg, build_ordered_groups
from lotflow.sources.scratch import materialise

_METRICS = ("expected_steps", "expected_minutes", "completion_chance")


def remaining_work(events: DataFrame) -> DataFrame:
    """Return each stage's expected remaining steps and minutes, and the probability of reaching the last stage.

    Each metric is the next transition's contribution plus the same metric at the target stage. Rework creates
    cycles, so the equations are solved as a linear system, using one row per observed source-target pair.
    """
    transitions = materialise(_count_transitions(events), "stage-moves")
    probability = col("chance")
    one_step_metrics = transitions.groupBy("stage").agg(
        F.sum(when(col("target").isNotNull(), probability).otherwise(0.0)).alias(
            "expected_steps"
        ),
        F.sum(probability * zeroifnull("cost")).alias("expected_minutes"),
        (F.sum("closings") / F.sum("finishes")).alias("completion_chance"),
    )

    def apply_transition_matrix(metrics: DataFrame) -> DataFrame:
        target_metrics = transitions.join(
            metrics.withColumnRenamed("stage", "target"), "target"
        )
        return target_metrics.groupBy("stage", "figure").agg(
            F.sum(probability * col("value")).alias("value")
        )

    solution = solve(
        one_step_metrics.unpivot("stage", list(_METRICS), "figure", "value"),
        apply_transition_matrix,
    )
    metrics = solution.groupBy("stage").pivot("figure", list(_METRICS)).sum("value")
    stages = (
        transitions.groupBy("stage")
        .agg(F.sum("finishes").alias("finishes"))
        .join(metrics, "stage")
    )
    # Floating-point error can push the probability slightly above 1.
    return stages.withColumn("completion_chance", least("completion_chance", lit(1.0)))


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count finishes by stage and `target`: the stage of the lot's next finish, or null if the lot stops there."""
    finishes = normalise_columns(events.filter(is_finish()), *LOT_STAGE_KEY)
    lot_groups = build_ordered_groups(finishes, ["lot_id"], ["event_ts", "event_id"])
    transitions = (
        lot_groups.after(next=nearest_non_null_agg(struct("stage", "event_ts")))
        .rows.withColumn("next", when(~is_cycle_end(), col("next")))
        .withColumn("target", col("next.stage"))
    )
    return (
        build_histogram(
            transitions,
            ["stage", "target"],
            minutes_between("event_ts", "next.event_ts"),
            closings=is_cycle_end(),
        )
        .agg(
            row_count().alias("finishes"),
            percentile(50).alias("cost"),
            F.sum("closings").alias("closings"),
        )
        .withColumn(
            "chance",
            col("finishes") / F.sum("finishes").over(Window.partitionBy("stage")),
        )
    )
