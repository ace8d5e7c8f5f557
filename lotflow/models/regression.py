"""Linear models on the features available when work starts: categorical columns and lot size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log, log1p

from lotflow.operators.frames import normalise_columns

# Feature hashing keeps the model size fixed regardless of input cardinality, and handles unseen values.
_HASH_BUCKETS = 512
# Log-scale residuals beyond this threshold mostly come from missed scans and clock errors.
OUTLIER_RESIDUAL = 0.4


def _with_features(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    log_size = log(greatest("item_count", lit(1)))
    prepared = normalise_columns(df, *categories).withColumns(
        {"_size": log_size, "_size_squared": log_size * log_size}
    )
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(categories), outputCol="_hashed"
    )
    hashed = hasher.transform(prepared)
    return VectorAssembler(
        inputCols=["_size", "_size_squared", "_hashed"], outputCol="features"
    ).transform(hashed)


@dataclass(frozen=True)
class DurationModel:
    """Predicts log(1 + minutes), or 0 if the training set was empty."""

    categories: Sequence[str]
    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls, training: DataFrame, minutes_col: str, categories: Sequence[str]
    ) -> DurationModel:
        """Fit by least squares, then refit with outliers downweighted to estimate the typical duration."""
        if training.isEmpty():
            return cls(categories, None)
        labelled = _with_features(training, categories).withColumn(
            "label", log1p(minutes_col)
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        residual = (col("label") - col("prediction")) / OUTLIER_RESIDUAL
        weighted = (
            estimator.fit(labelled)
            .transform(labelled)
            .withColumn("weight", 1 / (1 + residual * residual))
        )
        return cls(
            categories,
            estimator.setWeightCol("weight").fit(weighted.drop("prediction")),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction as `log_minutes`."""
        if self.regression is None:
            return df.withColumn("log_minutes", lit(0.0))
        scored = self.regression.transform(_with_features(df, self.categories))
        return scored.select(*df.columns, col("prediction").alias("log_minutes"))


@dataclass(frozen=True)
class RiskModel:
    """Predicts the probability of a binary outcome, or 0.5 if the training set was empty."""

    categories: Sequence[str]
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, training: DataFrame, label_col: str, categories: Sequence[str]
    ) -> RiskModel:
        if training.isEmpty():
            return cls(categories, None)
        labelled = _with_features(training, categories).withColumn(
            "label", col(label_col).cast("double")
        )
        return cls(
            categories,
            LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                labelled
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability as `risk`."""
        if self.regression is None:
            return df.withColumn("risk", lit(0.5))
        scored = self.regression.transform(_with_features(df, self.categories))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("risk")
        )
