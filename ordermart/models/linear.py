"""Linear models over hashed, low-cardinality features.

Features take few distinct values, so one aggregation reduces the training data to a weighted row
per feature combination. The optimizer iterates over these, whose number doesn't grow with the data.
Feature hashing needs no vocabulary: a missing or unseen value adds nothing to the prediction.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.union import union_by_name
from ordermart.plans.currency import FOREIGN_CURRENCY, HOME_CURRENCY
from ordermart.sources.scratch import checkpointed

_HASH_BUCKETS = 2**14
_TOLERANCE = 1e-5


def relative_amount_bucket(train_df: DataFrame, amount: str) -> str:
    """Return SQL for the log of ``amount``, centered per currency and rounded to the nearest 0.5."""
    log_amount = (
        f"CASE WHEN {amount} > 0 AND {amount} < double('inf') THEN ln({amount}) END"
    )
    currencies = (HOME_CURRENCY, FOREIGN_CURRENCY)
    means = train_df.selectExpr(
        *(
            f"avg({log_amount}) FILTER (WHERE upper(currency) = '{code}')"
            for code in currencies
        )
    ).first()
    mean_cases = " ".join(
        f"WHEN '{code}' THEN {'NULL' if mean is None else round(mean, 3)}"
        for code, mean in zip(currencies, means)
    )
    return f"round(2 * ({log_amount} - CASE upper(currency) {mean_cases} END)) / 2"


def fit_classifier(
    train_df: DataFrame, features: Mapping[str, str], label: Column, shrinkage: float
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label`` on the SQL expressions in ``features``.

    ``shrinkage`` is the L2 penalty relative to the summed loss, so it matters less with more data.
    """
    transformer = _build_feature_transformer(features)
    aggregated = (
        transformer.transform(train_df)
        .groupBy(*features, label.cast("double").alias("label"))
        .count()
    )
    # One featureless row per class keeps the fit finite when the training data lacks a class.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1 AS count"
    )
    return _fit_pipeline(
        transformer, union_by_name(aggregated, prior), LogisticRegression(), shrinkage
    )


def fit_regressor(
    train_df: DataFrame, features: Mapping[str, str], label: Column, shrinkage: float
) -> PipelineModel:
    """Fit a ridge regression of ``label``. A category with ``shrinkage`` rows has its effect halved."""
    transformer = _build_feature_transformer(features)
    aggregated = (
        transformer.transform(train_df)
        .groupBy(*features)
        .agg(F.avg(label).alias("label"), F.count("*").alias("count"))
    )
    # A row with negligible weight makes the model predict zero when the training data is empty.
    prior = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0D AS label", "1e-6 AS count"
    )
    return _fit_pipeline(
        transformer,
        union_by_name(aggregated, prior),
        LinearRegression(solver="l-bfgs"),
        shrinkage,
    )


def positive_probability() -> Column:
    """Return the positive-class probability from the output of a classifier's ``transform``."""
    return vector_to_array(F.col("probability"))[1]


def _build_feature_transformer(features: Mapping[str, str]) -> SQLTransformer:
    feature_sql = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    return SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")


def _fit_pipeline(
    transformer: SQLTransformer,
    aggregated: DataFrame,
    estimator: Estimator,
    shrinkage: float,
) -> PipelineModel:
    aggregated = checkpointed(aggregated)
    (total_weight,) = aggregated.agg(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=aggregated.drop("label", "count").columns,
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    estimator.setParams(
        weightCol="count",
        regParam=shrinkage / total_weight,
        standardization=False,
        tol=_TOLERANCE,
    )
    return PipelineModel(
        [transformer, hasher, estimator.fit(hasher.transform(aggregated))]
    )
