"""Linear models over named column expressions.

Models are fitted with Spark ML. A fitted model is just a few weights, so it is stored as a regular,
queryable table, and scoring is a column expression that needs no feature vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Maps feature names to numeric or boolean expressions. Nulls are treated as 0.
Features = Mapping[str, Column]

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and intercept of a linear model. ``weights`` is empty if there was no training data."""

    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        features: Features,
        label: Column,
    ) -> LinearModel:
        """Fit a linear Spark ML estimator. ``train_df`` is read more than once.

        The ``weight`` column holds the number of equivalent rows each example represents. Pre-aggregating
        them makes the optimizer's many passes scale with the number of groups rather than the row count.
        """
        if train_df.isEmpty():
            return cls()
        feature_vector = array_to_vector(
            F.array(*map(_to_double_or_zero, features.values()))
        ).alias("features")
        labeled_df = train_df.select(
            feature_vector, label.cast("double").alias("label"), "weight"
        )
        model = estimator.fit(labeled_df, {estimator.weightCol: "weight"})
        if model.summary.totalIterations >= estimator.getMaxIter():
            log.warning(
                "%s had not converged after %d steps",
                type(estimator).__name__,
                estimator.getMaxIter(),
            )
        return cls(
            {
                INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        return cls(dict(table.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = pa.schema({"feature": pa.string(), "weight": pa.float64()})
        return spark.createDataFrame(
            pa.table([list(self.weights), list(self.weights.values())], schema=schema)
        )

    def score(self, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept, or null if the model has no weights."""
        if not self.weights:
            return F.lit(None).cast("double")
        terms = (
            _to_double_or_zero(value) * self.weights[name]
            for name, value in features.items()
        )
        return sum(terms, F.lit(self.weights[INTERCEPT]))

    def probability(self, features: Features) -> Column:
        """Convert the score from log-odds to a probability, or return 0.5 if the model has no weights."""
        return F.coalesce(1 / (1 + F.exp(-self.score(features))), F.lit(0.5))


def piecewise_linear_features(
    name: str, value: Column, knots: tuple[float, ...]
) -> dict[str, Column]:
    """Build hinge features for a response that is flat up to the first of the ``knots`` and can change slope at each."""
    return {
        f"{name}_above_{knot:g}": F.greatest(value - knot, F.lit(0.0)) for knot in knots
    }


def bin_midpoint(value: Column, bin_width: float) -> Column:
    """Return the midpoint of the fixed-width bin containing ``value``, to limit feature cardinality."""
    return (F.floor(value / bin_width) + 0.5) * bin_width


def _to_double_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast("double"), F.lit(0.0))
