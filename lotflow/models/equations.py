"""Restarted GMRES solver for sparse linear systems with one unknown per DataFrame row.

Each iteration runs one join and one aggregation on the cluster. Only dot products are collected to the driver,
so the number of unknowns is not limited by a single machine.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    posexplode,
    sqrt,
    zeroifnull,
)

from lotflow.sources.scratch import materialise

LinearMap = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-12
_STEPS_PER_RESTART = 60
_MAX_RESTARTS = 50


def solve(constants: DataFrame, linear_map: LinearMap) -> DataFrame:
    """Solve x = constants + linear_map(x). Vectors are DataFrames with key columns and a `value` column.

    `constants` must have a row for every unknown; rows missing from the output of `linear_map` count as 0.
    The solution is returned only after its residual has been recomputed and is within tolerance.
    """
    keys = constants.drop("value").columns

    def with_matvec(df: DataFrame, vector: Column) -> DataFrame:
        """Add x as `vector` and the matrix-vector product x - linear_map(x) as `image`."""
        df = df.withColumn("vector", vector)
        mapped = linear_map(
            df.select(*keys, col("vector").alias("value"))
        ).withColumnRenamed("value", "fed")
        joined = df.join(mapped, keys, "left").withColumn(
            "image", col("vector") - zeroifnull("fed")
        )
        return materialise(joined.drop("fed"), "equations")

    df, estimate = constants.withColumnRenamed("value", "constant"), col("constant")
    for _ in range(_MAX_RESTARTS):
        df = with_matvec(df, estimate).withColumn("estimate", col("vector"))
        residual = col("constant") - col("image")
        residual_norm, estimate_norm = _l2_norms(df, residual, col("estimate"))
        if residual_norm <= _TOLERANCE * estimate_norm:
            return df.select(*keys, col("estimate").alias("value"))
        df, correction = _run_gmres_cycle(
            df,
            with_matvec,
            residual / residual_norm,
            _TOLERANCE * estimate_norm / residual_norm / 10,
        )
        estimate = col("estimate") + residual_norm * correction
    raise ArithmeticError(
        f"the equations did not converge; the relative residual is {residual_norm / estimate_norm:.1e}"
    )


def _run_gmres_cycle(
    df: DataFrame,
    with_matvec: Callable[[DataFrame, Column], DataFrame],
    direction: Column,
    target_residual: float,
) -> tuple[DataFrame, Column]:
    """Build an orthonormal Krylov `basis` from a unit residual (Saad and Schultz, 1986).

    Return the DataFrame with that basis and the linear combination of it that minimises the residual.
    """
    max_steps = _STEPS_PER_RESTART
    gram = np.zeros((max_steps, max_steps))
    hessenberg = np.zeros((max_steps + 1, max_steps))
    rhs = np.eye(max_steps + 1)[0]
    df = df.withColumn("basis", array().cast("array<double>"))
    for step in range(max_steps):
        dim = step + 1
        df = with_matvec(df, direction).withColumn(
            "basis", array_append("basis", col("vector"))
        )
        exploded = df.select(
            "vector", "image", posexplode("basis").alias("index", "base")
        )
        dot_products = (F.sum(col("base") * col(name)) for name in ("vector", "image"))
        _, vector_dots, image_dots = np.array(
            sorted(exploded.groupBy("index").agg(*dot_products).collect())
        ).T
        # Use the Gram matrix to compensate for the loss of orthogonality caused by rounding errors.
        gram[step, :dim] = gram[:dim, step] = vector_dots
        hessenberg[:dim, step] = np.linalg.lstsq(gram[:dim, :dim], image_dots)[0]
        orthogonal_component = col("image") - _linear_combination(
            hessenberg[:dim, step]
        )
        [hessenberg[dim, step]] = _l2_norms(df, orthogonal_component)
        weights = np.linalg.lstsq(hessenberg[:, :dim], rhs)[0]
        if (
            np.linalg.norm(hessenberg[:, :dim] @ weights - rhs) <= target_residual
            or hessenberg[dim, step] <= _TOLERANCE
        ):
            break
        direction = orthogonal_component / float(hessenberg[dim, step])
    return df, _linear_combination(weights)


def _linear_combination(weights: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"basis[{index}] * {weight:.17e}D" for index, weight in enumerate(weights)
        )
    )


def _l2_norms(df: DataFrame, *vectors: Column) -> tuple[float, ...]:
    return tuple(
        df.agg(
            *(sqrt(zeroifnull(F.sum(vector * vector))) for vector in vectors)
        ).first()
    )
