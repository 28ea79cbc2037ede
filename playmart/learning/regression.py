"""Generalised linear models, fitted with MLlib in a few passes over the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playmart.operators.rows import create_literal_df
from playmart.storage.scratch import materialize

_RIDGE = 1e-4
_PRIOR_WEIGHT = 0.05


@dataclass(frozen=True)
class Regression:
    """A GLM with a ``family`` (binomial or gaussian) and SQL feature, label and weight expressions.

    Null features are imputed as 0.
    """

    family: str
    features: Sequence[str]
    label: str
    weight: str = "1"

    def fit(self, train_df: DataFrame) -> GeneralizedLinearRegressionModel:
        """Fit the model to the training data.

        A weak prior of four balanced pseudo-observations keeps the coefficients finite when the
        input is empty, all labels are identical, or a feature is constant.
        """
        num_features = len(self.features)
        binary_values = (0.0, 1.0)
        prior = create_literal_df(
            train_df.sparkSession,
            [
                ([value] * num_features, label, _PRIOR_WEIGHT)
                for value in binary_values
                for label in binary_values
            ],
            "features array<double>, label double, weight double",
        )
        examples = train_df.select(
            self._feature_array.alias("features"),
            expr(self.label).cast("double").alias("label"),
            expr(self.weight).cast("double").alias("weight"),
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=_RIDGE, tol=1e-4
        )
        materialized = materialize(examples.unionByName(prior))
        return estimator.fit(
            materialized.withColumn("features", array_to_vector("features"))
        )

    def predict(
        self, model: GeneralizedLinearRegressionModel, df: DataFrame
    ) -> DataFrame:
        """Add a ``prediction`` column with the expected value of the label."""
        features_df = df.withColumn("features", array_to_vector(self._feature_array))
        return model.transform(features_df).drop("features")

    def train(self, train_df: DataFrame, model_path: str) -> None:
        """Fit the model and save it to a new directory."""
        self.fit(train_df).save(model_path)

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Load the saved model and add its ``prediction`` column."""
        return self.predict(GeneralizedLinearRegressionModel.load(model_path), df)

    @property
    def _feature_array(self) -> Column:
        feature_exprs = (
            f"coalesce(double({feature}), 0d)" for feature in self.features
        )
        return expr(f"array({', '.join(feature_exprs)})")
