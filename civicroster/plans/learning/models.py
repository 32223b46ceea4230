"""Shared training and scoring utilities for the machine learning jobs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.sources.scratch import materialize, scratch_path

MAX_ITERATIONS = 40
TOLERANCE = 1e-4


def with_probability(
    df: DataFrame, examples: DataFrame, output_col: str, l2_penalty: float
) -> DataFrame:
    """Fit a logistic regression and add its predicted probability to ``df`` as ``output_col``.

    ``examples`` has ``features``, a boolean ``label`` and a ``weight``; ``df`` has ``features``.
    ``l2_penalty`` is relative to the loss summed over all examples, so it shrinks rare features and
    has less effect as the data grows. If either class has no examples, no model is fitted and every
    row gets the smoothed positive rate.
    """
    label = F.col("label").cast("double").alias("label")
    train_df = materialize(examples.select("features", "weight", label), "examples")
    weight_by_label = dict(train_df.groupBy("label").sum("weight").collect())
    total_weight = sum(weight_by_label.values())
    if len(weight_by_label) < 2:
        return df.withColumn(
            output_col, F.lit((weight_by_label.get(1.0, 0) + 1) / (total_weight + 2))
        )

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model_path = scratch_path(df.sparkSession, "model")
    estimator.fit(train_df).save(model_path)
    # Reload the model to drop its training summary. The summary references the session, and
    # Spark 4.1 cannot serialize a session with observed metrics for the executors.
    scored = LogisticRegressionModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
