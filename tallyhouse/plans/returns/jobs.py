"""Entry points for return model feature preparation, training, evaluation and scoring.

Jobs that save a model write it to ``output_dir``, alongside their output tables.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.medallion.layers import clean_events
from tallyhouse.plans.returns import (
    encoding,
    evaluation,
    flow,
    history,
    models,
    orders,
    selection,
)
from tallyhouse.sources.literals import create_empty_df, create_small_df
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def return_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = models.PENALTY,
    max_iterations: int = models.MAX_ITERATIONS,
    seed: int = orders.SEED,
    test_share: float = orders.TEST_SHARE,
) -> DataFrame:
    """Train, save and reload the return model, evaluate it on the test set and score new orders."""
    warehouse = Warehouse(spark, output_dir)
    config = flow.Settings(penalty, max_iterations, seed, test_share)
    historical_df = read_table(spark, data_dir, "return_orders")
    new_df = read_table(spark, data_dir, "new_orders")
    (model, stored_scores_df), unusable_count = run_concurrently(
        spark,
        lambda: flow.train_and_publish(
            warehouse, config.split(historical_df), config.classifier()
        ),
        lambda: historical_df.agg(
            F.count("*") - F.count_if(orders.is_usable())
        ).first()[0],
    )
    log.info("%d past orders are unusable", unusable_count)
    models.log_fit(model.fitted)
    (scores_df, metrics), *_ = run_concurrently(
        spark,
        lambda: flow.evaluate_test_scores(stored_scores_df),
        lambda: flow.write_new_scores(warehouse, model.reloaded, new_df),
        lambda: warehouse.replace(
            "coefficients", models.coefficients(spark, model.reloaded)
        ),
    )
    return scores_df.withColumn("test_accuracy", F.lit(metrics.accuracy).cast("double"))


def score_new_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = models.PENALTY,
    max_iterations: int = models.MAX_ITERATIONS,
) -> DataFrame:
    """Train on all usable orders, save the model and score every new order with the saved copy."""
    warehouse = Warehouse(spark, output_dir)
    config = flow.Settings(penalty, max_iterations, test_share=0)
    historical_df = config.split(read_table(spark, data_dir, "return_orders"))
    flow.train_and_publish(warehouse, historical_df, config.classifier())
    return flow.score_with_saved_model(spark, warehouse.root, data_dir, warehouse.root)


def return_model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Sequence[float] = (1, 0.1, 10),
) -> DataFrame:
    """Retrain with each penalty in turn, promoting only candidates that beat the current model."""
    warehouse_dir = Warehouse(spark, output_dir).root
    attempt_dfs = []
    for attempt_no, penalty in enumerate(penalties, start=1):
        scores_df = flow.attempt_promotion(
            spark, data_dir, warehouse_dir, flow.Settings(penalty)
        )
        attempt_dfs.append(scores_df.select(F.lit(attempt_no).alias("attempt_no"), "*"))
    return reduce(DataFrame.union, attempt_dfs)


def return_model_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict returns with gradient-boosted trees, on the same split as the logistic model."""
    warehouse = Warehouse(spark, output_dir)
    split_df = orders.with_split(_read_usable_orders(spark, data_dir))
    _, scores_df = flow.train_and_publish(
        warehouse, split_df, models.build_gbt_classifier(), encoding.UNSCALED
    )
    return flow.evaluate_test_scores(scores_df)[0]


def return_model_wide_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add one-hot encoded products to the return model, keeping all feature vectors sparse."""
    warehouse = Warehouse(spark, output_dir)
    split_df = orders.with_split(_read_usable_orders(spark, data_dir))
    classifier = models.build_logistic_regression(max_iterations=100)
    _, scores_df = flow.train_and_publish(
        warehouse, split_df, classifier, encoding.SPARSE_WITH_PRODUCT
    )
    return flow.evaluate_test_scores(scores_df)[0]


def return_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Sequence[float] = (0.01, 0.1, 1),
    num_folds: int = 3,
) -> DataFrame:
    """Tune the penalty on the training set only, then refit, save and evaluate the best model."""
    warehouse = Warehouse(spark, output_dir)
    split_df = orders.with_split(_read_usable_orders(spark, data_dir))
    trials = selection.cross_validate(
        orders.side(split_df, "train"), penalties, num_folds
    )
    mean_aucs = selection.compute_mean_aucs(trials)
    best_penalty = selection.select_best_penalty(trials)
    _, scores_df = flow.train_and_publish(
        warehouse, split_df, models.build_logistic_regression(best_penalty)
    )
    _, test_metrics = flow.evaluate_test_scores(scores_df)
    return create_small_df(
        spark,
        [
            (
                f"{penalty:g}",
                fold_no,
                row_count,
                auc,
                mean_aucs[penalty],
                penalty == best_penalty,
                test_metrics.auc,
            )
            for penalty, fold_no, row_count, auc in trials
        ],
        "penalty string, fold_no int, validation_rows bigint, fold_auc double, mean_auc double, "
        "is_best boolean, test_auc double",
    )


def return_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model to convergence and return its coefficients; empty if a class is missing."""
    usable_df = _read_usable_orders(spark, data_dir)
    if usable_df.select(orders.LABEL).distinct().count() < 2:
        return create_empty_df(spark, models.COEFFICIENT_SCHEMA)
    model = models.fit_model(
        usable_df, models.build_logistic_regression(max_iterations=500, tolerance=1e-10)
    )
    models.log_fit(model)
    return models.coefficients(spark, model)


def return_model_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set classification metrics at each decision threshold, for threshold tuning."""
    split_df = orders.with_split(_read_usable_orders(spark, data_dir))
    model = models.fit_model(
        orders.side(split_df, "train"), models.build_logistic_regression()
    )
    return evaluation.compute_threshold_metrics(
        models.score(model, orders.side(split_df, "test"))
    )


def return_model_collapse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per category and tier that scores vary and track the observed return rate."""
    usable_df = _read_usable_orders(spark, data_dir)
    return evaluation.check_score_collapse(
        models.fit_model(usable_df, models.build_logistic_regression()), usable_df
    )


def feature_auc_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature on its own, as a model baseline."""
    return evaluation.compute_exact_feature_auc(
        _read_usable_orders(spark, data_dir), orders.NUMERICS
    )


def order_train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = orders.SEED,
) -> DataFrame:
    """Write an 80/20 train/test split in which each order's assignment is stable across runs."""
    split_df = orders.with_split(read_table(spark, data_dir, "return_orders"), seed)
    stored_df = Warehouse(spark, output_dir).replace(
        "split_orders", split_df, ["data_split"]
    )
    return stored_df.select("order_id", orders.LABEL, "data_split")


def order_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index that the model's encoder assigns to each category and tier."""
    return orders.value_index(_read_usable_orders(spark, data_dir))


def order_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each usable order's standardised feature vector and label, and describe the vectors."""
    usable_df = _read_usable_orders(spark, data_dir)
    vectors_df = encoding.with_slots(encoding.fit_encoder(usable_df), usable_df).select(
        "order_id", "features", orders.LABEL, "category_slot", "customer_tier_slot"
    )
    return encoding.describe_vectors(
        Warehouse(spark, output_dir).replace("order_vectors", vectors_df)
    )


def new_order_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before scoring, check new orders for drift from the training data and flag unseen values."""
    new_df = read_table(spark, data_dir, "new_orders", allow_extra=False)
    return orders.compute_input_drift(_read_usable_orders(spark, data_dir), new_df)


def purchase_return_features(
    spark: SparkSession, data_dir: str, *, return_days: int = 30
) -> DataFrame:
    """Derive features and labels from clean events. Features count only prior refunds."""
    silver_df = clean_events(read_table(spark, data_dir, "raw_events"))
    catalogue_df = read_table(spark, data_dir, "product_catalogue")
    return cast_money_to_double(
        history.label_purchases(silver_df, catalogue_df, return_days)
    )


def _read_usable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.filter_usable(read_table(spark, data_dir, "return_orders"))
