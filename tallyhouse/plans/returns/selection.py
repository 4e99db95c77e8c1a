"""Cross-validation for tuning the regularisation penalty.

Spark's ``CrossValidator`` reports only averages and would refit the encoder for every candidate.
Here each fold is encoded once and reused by all candidates, and per-fold results are retained.
"""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reuse import cached, run_concurrently
from tallyhouse.plans.returns.encoding import fit_encoder
from tallyhouse.plans.returns.evaluation import compute_roc_auc
from tallyhouse.plans.returns.models import build_logistic_regression
from tallyhouse.plans.returns.orders import (
    CATEGORICALS,
    LABEL,
    WEIGHT,
    build_weighted_examples,
    with_fold,
)
from tallyhouse.storage.warehouse import materialize


class Trial(NamedTuple):
    """Validation result for one penalty on one held-out fold."""

    penalty: float
    fold_no: int
    validation_rows: int
    auc: float | None


def cross_validate(
    train_df: DataFrame, penalties: Sequence[float], num_folds: int
) -> list[Trial]:
    """Evaluate each penalty on each fold, fitting encoding and scaling on training folds only."""
    if num_folds < 2 or not penalties:
        raise ValueError("cross-validation needs at least two folds and one penalty")
    folds_df = with_fold(train_df, num_folds)
    weighted_df = materialize(
        build_weighted_examples(folds_df, [*CATEGORICALS, "fold_no"])
    )
    fold_tasks = [
        partial(_evaluate_fold, folds_df, weighted_df, fold_no, penalties)
        for fold_no in range(num_folds)
    ]
    return [
        trial
        for trials in run_concurrently(train_df.sparkSession, *fold_tasks)
        for trial in trials
    ]


def compute_mean_aucs(trials: Sequence[Trial]) -> dict[float, float | None]:
    """Compute the mean ROC AUC per penalty, skipping folds where AUC is undefined."""
    mean_aucs = {}
    for penalty in sorted({trial.penalty for trial in trials}):
        aucs = [
            trial.auc
            for trial in trials
            if trial.penalty == penalty and trial.auc is not None
        ]
        mean_aucs[penalty] = fmean(aucs) if aucs else None
    return mean_aucs


def select_best_penalty(trials: Sequence[Trial]) -> float:
    """Return the penalty with the highest mean ROC AUC, preferring the smallest on a tie."""
    mean_aucs = compute_mean_aucs(trials)
    return min(mean_aucs, key=lambda penalty: (-(mean_aucs[penalty] or 0), penalty))


def _evaluate_fold(
    orders: DataFrame, merged: DataFrame, fold_no: int, penalties: Sequence[float]
) -> list[Trial]:
    is_validation = F.col("fold_no") == fold_no
    class_counts = dict(
        merged.filter(is_validation).groupBy(LABEL).sum(WEIGHT).collect()
    )
    encoder = fit_encoder(orders.filter(~is_validation))
    encoded_df = encoder.transform(merged).select("features", LABEL, WEIGHT, "fold_no")

    def run_trial(penalty: float) -> Trial:
        lr_model = (
            build_logistic_regression(penalty)
            .setWeightCol(WEIGHT)
            .fit(encoded_df.filter(~is_validation))
        )
        scores_df = lr_model.transform(encoded_df.filter(is_validation))
        auc = (
            compute_roc_auc(scores_df, weight=WEIGHT)
            if len(class_counts) == 2
            else None
        )
        return Trial(penalty, fold_no, sum(class_counts.values()), auc)

    with cached(encoded_df):
        return [run_trial(penalty) for penalty in penalties]
