"""Logistic regression training and scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, exp, lit, zip_with

from tillstream.scratch import materialize_with_metrics

_L2_PENALTY = 0.003
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-5


def fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a model of the boolean `label` on the `features` array, with `weight` samples per row.

    Returns a column expression that scores any DataFrame with matching `features`. If either
    class is missing, no model is fitted and every row gets the smoothed base rate.
    """
    weight, label = col("weight"), col("label")
    train_df, total_weight, positive_weight = materialize_with_metrics(
        train_df.select("features", weight, label.cast("int").alias("label")),
        coalesce(F.sum(weight), lit(0)),
        coalesce(F.sum(weight * label), lit(0)),
    )
    if not 0 < positive_weight < total_weight:
        return lit((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(train_df.withColumn("features", array_to_vector("features")))
    terms = zip_with("features", lit(model.coefficients.toArray()), lambda x, w: x * w)
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))
