"""Generalized linear models, fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from reelyard.operators.lineage import materialize_with_metrics

# Just enough regularization to keep the fit solvable when features are collinear.
L2_PENALTY = 1e-4


def fit_linear_regression(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a least-squares regression and return its prediction expression, or a null column if `training` is empty."""
    return _fit_glm(
        training, features, label, lit(1.0) if weight is None else weight, "gaussian"
    )


def fit_logistic_regression(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return an expression for P(label is true), which is null if `training` is empty."""
    return _fit_glm(
        training, features, label, lit(1.0) if weight is None else weight, "binomial"
    )


def _fit_glm(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
) -> Column:
    features = [feature.cast("double") for feature in features]
    feature_names = [f"x{index}" for index in range(len(features))]
    examples, label_range = materialize_with_metrics(
        training.select(*features, label.cast("double"), weight).toDF(
            *feature_names, "label", "weight"
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_range["least"] == label_range["greatest"]:
        return lit(label_range["least"]).cast("double")
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=L2_PENALTY, tol=1e-3
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        )
    )
    score = model.intercept + sum(
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    # The low-order digits of a fit depend on task completion order; round to make results reproducible.
    return F.round(1 / (1 + exp(-score)) if family == "binomial" else score, 6)
