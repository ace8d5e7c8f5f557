"""Operator pace estimates, controlling for stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log1p

from lotflow.models.equations import solve
from lotflow.operators.frames import normalise_columns
from lotflow.operators.visits import visits
from lotflow.sources.scratch import materialise


def operator_pace(events: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Estimate each operator's `pace_factor`; above 1 means slower than other operators in the same stages.

    Fits log(1 + visit minutes) = stage effect + operator effect by least squares, with an L2 penalty
    on the operator effects that shrinks the factor toward 1 for operators with few visits.

    The optimal operator effects depend on the stage effects and vice versa, so the stage effects are solved
    as the fixed point of these alternating updates, using one row per observed operator-stage pair.
    """
    grouped_visits = normalise_columns(visits(events), "operator_id").groupBy(
        "operator_id", "stage"
    )
    means = grouped_visits.agg(
        count("*").alias("visits"), avg(log1p("visit_minutes")).alias("observed")
    )
    pair_stats = materialise(means, "operator-stages")
    observed = col("observed")
    value = col("value")

    def compute_weighted_mean(
        key: str, df: DataFrame, metric: Column, prior_visits: float = 0.0
    ) -> DataFrame:
        mean = F.sum(col("visits") * metric) / (F.sum("visits") + prior_visits)
        return df.groupBy(key).agg(mean.alias("value"))

    def fit_operator_effects(df: DataFrame, target: Column) -> DataFrame:
        return pair_stats.join(
            compute_weighted_mean("operator_id", df, target, l2_penalty), "operator_id"
        )

    stage_effects = solve(
        materialise(
            compute_weighted_mean(
                "stage", fit_operator_effects(pair_stats, observed), observed - value
            ),
            "stage-levels",
        ),
        lambda effects: compute_weighted_mean(
            "stage",
            fit_operator_effects(pair_stats.join(effects, "stage"), value),
            value,
        ),
    )
    by_operator = fit_operator_effects(
        pair_stats.join(stage_effects, "stage"), observed - value
    ).groupBy("operator_id")
    return by_operator.agg(
        F.sum("visits").alias("visits"), exp(F.max(value)).alias("pace_factor")
    )
