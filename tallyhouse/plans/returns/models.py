"""Training and scoring for return models. Each model includes its own encoding and scaling."""

import logging
from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.returns.encoding import (
    STANDARDISED,
    EncodingConfig,
    fit_encoder,
    iter_indicator_slots,
)
from tallyhouse.plans.returns.indexing import TableIndexer
from tallyhouse.plans.returns.orders import (
    LABEL,
    NUMERICS,
    SEED,
    WEIGHT,
    build_weighted_examples,
    is_scorable,
)
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage.warehouse import materialize

log = logging.getLogger(__name__)

PENALTY = 0.1
MAX_ITERATIONS = 10

COEFFICIENT_SCHEMA = "feature string, coefficient double"


def build_logistic_regression(
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 1e-6,
) -> LogisticRegression:
    """Build an L2-regularised logistic regression. Feature scaling is left to the encoder."""
    return LogisticRegression(
        labelCol=LABEL,
        regParam=penalty,
        maxIter=max_iterations,
        tol=tolerance,
        standardization=False,
    )


def build_gbt_classifier(num_trees: int = 20, max_depth: int = 3) -> GBTClassifier:
    """Build a GBT classifier. Trees are few and shallow because each level costs one data pass."""
    return GBTClassifier(
        labelCol=LABEL, maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=SEED
    )


def fit_model(
    train_df: DataFrame, classifier: Estimator, encoding: EncodingConfig = STANDARDISED
) -> PipelineModel:
    """Fit the encoding, scaling and classifier on ``train_df`` only, to prevent data leakage.

    The classifier trains on one row per group of identical examples, weighted by their count.
    """
    weighted_classifier = classifier.copy({classifier.weightCol: WEIGHT})
    encoder, weighted_df = run_concurrently(
        train_df.sparkSession,
        lambda: fit_encoder(train_df, encoding),
        lambda: materialize(build_weighted_examples(train_df, encoding.categoricals)),
    )
    return PipelineModel(
        [*encoder.stages, weighted_classifier.fit(encoder.transform(weighted_df))]
    )


def score(model: PipelineModel, orders_df: DataFrame) -> DataFrame:
    """Add the ``scored`` flag, the ``probability`` of a return and the ``prediction``.

    Orders with a null or non-finite numeric feature are kept, unscored and with null outputs.
    The label is not used.
    """
    probability = F.when(is_scorable(), vector_to_array(F.col("probability"))[1])
    scores_df = model.transform(orders_df).select(
        *orders_df.columns,
        is_scorable().alias("scored"),
        probability.alias("probability")
    )
    return scores_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's ``intercept`` and coefficients by feature, on the encoded scale."""
    lr_model = model.stages[-1]
    weights = lr_model.coefficients.toArray().tolist()
    local_rows = []
    joined_dfs = []
    for indexer, slots in iter_indicator_slots(model):
        feature_weights = weights[slots.start : slots.stop]
        if isinstance(indexer, TableIndexer):
            weights_df = create_small_df(
                spark, enumerate(feature_weights), "index int, coefficient double"
            )
            joined_dfs.append(indexer.names.join(weights_df, "index").drop("index"))
        else:
            local_rows += zip(indexer.labels, feature_weights, strict=True)
    local_rows += zip(NUMERICS, weights[-len(NUMERICS) :], strict=True)
    local_rows.append(("intercept", lr_model.intercept))
    return reduce(
        DataFrame.union,
        joined_dfs,
        create_small_df(spark, local_rows, COEFFICIENT_SCHEMA),
    )


def log_fit(model: PipelineModel) -> None:
    """Log whether a logistic model converged or reached the iteration limit."""
    lr_model = model.stages[-1]
    iterations = lr_model.summary.totalIterations
    status = (
        "converged" if iterations < lr_model.getMaxIter() else "stopped at the limit"
    )
    log.info("the fit %s after %d iterations", status, iterations)
