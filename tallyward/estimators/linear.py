"""Ridge regressions on sparse hashed features, fitted and applied with MLlib.

Each categorical value gets a coefficient, and L2 regularisation shrinks estimates for rare values towards the mean.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.sources.workspace import cached

# Number of hash buckets. Each categorical value is hashed twice, so it stays distinguishable after one collision.
NUM_HASH_FEATURES = 1 << 16

# A function that adds a `prediction` column to a DataFrame containing the model's input columns.
Model = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Features:
    """Model features. A null categorical value is its own category, and a null numeric value is filled with 0.

    All coefficients share one penalty, so numeric features should be centred and roughly unit scale.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def added_to(self, df: DataFrame) -> DataFrame:
        """Return `df` with the hashed features added as a sparse vector column, `features`."""
        input_cols = {
            f"_{name}": F.coalesce(value, F.lit(0.0))
            for name, value in self.numbers.items()
        }
        for name, value in self.categories.items():
            input_cols[f"_{name}_1"] = input_cols[f"_{name}_2"] = F.coalesce(
                F.trim(value.cast("string")), F.lit("")
            )
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=list(input_cols),
            outputCol="features",
        )
        return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Features, prior_rows: float = 20
) -> Model:
    """Fit a logistic regression for the probability of a boolean label. Predicts null without training data.

    `prior_rows` sets the ridge penalty, which is divided by the row count so its strength does not grow with the data.
    """

    def train(examples: DataFrame, num_rows: int) -> Model:
        estimator = LogisticRegression(
            regParam=prior_rows / num_rows,
            standardization=False,
            predictionCol="_class",
        )
        model = estimator.fit(examples)
        return lambda df: model.transform(df).withColumn(
            "prediction", vector_to_array(F.col("probability"))[1]
        )

    return _fit(train_df, label.cast("double"), features, train)


def fit_robust_regression(
    train_df: DataFrame,
    label: Column,
    features: Features,
    spread: float,
    prior_rows: float = 2,
) -> Model:
    """Fit a least-squares regression, then refit with Cauchy weights. Predicts null without training data.

    Rows whose initial residual is several times `spread` get negligible weight in the second fit.
    """

    def train(examples: DataFrame, num_rows: int) -> Model:
        estimator = LinearRegression(
            regParam=prior_rows / num_rows, standardization=False, tol=1e-4
        )
        weight = 1 / (1 + ((F.col("label") - F.col("prediction")) / spread) ** 2)
        weighted = (
            estimator.fit(examples)
            .transform(examples)
            .select("label", "features", weight.alias("weight"))
        )
        return estimator.setWeightCol("weight").fit(weighted).transform

    return _fit(train_df, label, features, train)


def _fit(
    train_df: DataFrame,
    label: Column,
    features: Features,
    train: Callable[[DataFrame, int], Model],
) -> Model:
    with cached(
        features.added_to(train_df).select(label.alias("label"), "features")
    ) as examples:
        num_rows, min_label, max_label = examples.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return lambda df: df.withColumn(
                "prediction", F.lit(min_label).cast("double")
            )
        model = train(examples, num_rows)
    return lambda df: model(features.added_to(df)).select(*df.columns, "prediction")
