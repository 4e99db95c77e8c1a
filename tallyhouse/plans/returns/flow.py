"""Model training, publishing and scoring workflows and their output tables.

A model is published only after its saved copy is verified to reproduce the original scores.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.returns import models, orders
from tallyhouse.plans.returns.encoding import STANDARDISED, EncodingConfig
from tallyhouse.plans.returns.evaluation import (
    EvaluationMetrics,
    evaluate,
    compute_exact_feature_auc,
)
from tallyhouse.plans.returns.registry import Candidate, ModelRegistry, load_model
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Logistic regression hyperparameters and train/test split settings."""

    penalty: float = models.PENALTY
    max_iterations: int = models.MAX_ITERATIONS
    seed: int = orders.SEED
    test_share: float = orders.TEST_SHARE

    def classifier(self) -> Estimator:
        return models.build_logistic_regression(self.penalty, self.max_iterations)

    def split(self, past_orders: DataFrame) -> DataFrame:
        return orders.with_split(
            orders.filter_usable(past_orders), self.seed, self.test_share
        )


def train_and_publish(
    warehouse: Warehouse,
    split_df: DataFrame,
    classifier: Estimator,
    encoding: EncodingConfig = STANDARDISED,
) -> tuple[Candidate, DataFrame]:
    """Fit a model on the training split and publish it; return it and the stored scores."""
    registry = ModelRegistry(warehouse.root)
    candidate = registry.stage(
        models.fit_model(orders.side(split_df, "train"), classifier, encoding)
    )
    scores = _write_verified_scores(warehouse, candidate, split_df)
    registry.decide(candidate)
    return candidate, scores


def evaluate_test_scores(scores: DataFrame) -> tuple[DataFrame, EvaluationMetrics]:
    """Evaluate stored scores on the test split and add the test ROC AUC to every row."""
    metrics = evaluate(orders.side(scores, "test"))
    log.info("on the test orders: %s", metrics)
    return scores.withColumn("test_auc", F.lit(metrics.auc).cast("double")), metrics


def attempt_promotion(
    spark: SparkSession, data_dir: str, model_dir: str, config: Settings = Settings()
) -> DataFrame:
    """Train a candidate and promote it if it beats the published model, or if none is published.

    Models are compared by ROC AUC on the same test split. The config, AUCs and decision are logged
    in the model registry. Returns each usable order with its scores from the candidate and from
    whichever model is published after the decision.
    """
    registry = ModelRegistry(model_dir)
    split_df = config.split(read_table(spark, data_dir, "return_orders"))
    candidate = registry.stage(
        models.fit_model(orders.side(split_df, "train"), config.classifier())
    )
    _write_verified_scores(Warehouse(spark), candidate, orders.side(split_df, "test"))
    scored = _with_probability(split_df, candidate.reloaded, "candidate_probability")
    champion = registry.published()
    test_scores = _with_probability(
        orders.side(scored, "test"), champion or candidate.reloaded, "holder"
    )
    aucs = compute_exact_feature_auc(
        test_scores, ["candidate_probability", "holder"]
    ).orderBy("feature")
    auc, champion_auc = (row.auc for row in aucs.collect())
    promoted = champion is None or (auc is not None and auc > champion_auc)
    metadata = {
        "candidate_auc": auc,
        "published_auc": champion and champion_auc,
        **asdict(config),
    }
    registry.decide(candidate, promoted, **metadata)
    log.info("the candidate is %s: %s", "promoted" if promoted else "refused", metadata)
    comparison = _with_probability(
        scored, registry.published(), "published_probability"
    ).select(
        "order_id",
        "data_split",
        orders.LABEL,
        "candidate_probability",
        F.lit(auc).cast("double").alias("candidate_auc"),
        F.lit(promoted).alias("promoted"),
        "published_probability",
    )
    return materialize(comparison)


def write_new_scores(
    warehouse: Warehouse, model: PipelineModel, new_orders: DataFrame
) -> DataFrame:
    """Score every new order and write the results to ``new_order_scores``."""
    columns = ["order_id", "category", "scored", "probability", "prediction"]
    return warehouse.replace(
        "new_order_scores", models.score(model, new_orders).select(*columns)
    )


def score_with_saved_model(
    spark: SparkSession, model_dir: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and store ``new_orders`` with the published model. No training data is needed."""
    new_orders = read_table(spark, data_dir, "new_orders")
    return write_new_scores(
        Warehouse(spark, output_dir), load_model(model_dir), new_orders
    )


def _write_verified_scores(
    warehouse: Warehouse, candidate: Candidate, split_df: DataFrame
) -> DataFrame:
    """Write the reloaded model's scores, comparing them to the fitted model's in the same pass."""
    comparison = models.score(
        candidate.reloaded, _with_probability(split_df, candidate.fitted, "before")
    )
    scores_match = (
        F.col("probability").eqNullSafe(F.col("before")).alias("reload_agrees")
    )
    columns = [
        "order_id",
        "data_split",
        orders.LABEL,
        "probability",
        "prediction",
        scores_match,
    ]
    scores = warehouse.replace("past_order_scores", comparison.select(*columns))
    if mismatch_count := scores.filter("NOT reload_agrees").count():
        raise QualityGateFailed(
            f"the saved model scores {mismatch_count} orders differently"
        )
    return scores.drop("reload_agrees")


def _with_probability(
    df: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    return models.score(model, df).select(
        *df.columns, F.col("probability").alias(output_col)
    )
