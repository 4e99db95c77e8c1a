"""Binary classification metrics for order return predictions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.columns import unpivot_columns
from tallyhouse.operators.windows import RunningSum, with_window_measures
from tallyhouse.plans.returns.models import score
from tallyhouse.plans.returns.orders import CATEGORICALS, LABEL, NUMERICS, WEIGHT
from tallyhouse.sources.literals import create_small_df


class EvaluationMetrics(NamedTuple):
    """Class counts and metrics for scored orders. ROC AUC is undefined without both classes."""

    positives: int
    negatives: int
    auc: float | None
    accuracy: float | None


def evaluate(scores: DataFrame) -> EvaluationMetrics:
    """Compute metrics for scored orders. The input is read twice, so store or cache it first."""
    accuracy_expr = F.avg((F.col("prediction") == F.col(LABEL)).cast("int"))
    positives, negatives, accuracy = scores.agg(*_class_counts(), accuracy_expr).first()
    auc = compute_roc_auc(scores) if positives and negatives else None
    return EvaluationMetrics(positives, negatives, auc, accuracy)


def compute_roc_auc(scores: DataFrame, weight: str | None = None) -> float:
    """Compute the ROC AUC of ``probability``, using every distinct score as a threshold."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, numBins=0
    )
    return (evaluator.setWeightCol(weight) if weight else evaluator).evaluate(scores)


def compute_exact_feature_auc(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each numeric column used alone as a score, without binning.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting half.
    Pairs are counted with a running sum of negatives by value, which avoids a cross join.
    """
    numeric_df = orders.select(
        LABEL, *(F.col(feature).cast("double") for feature in features)
    )
    value_counts = (
        unpivot_columns(numeric_df, features, "feature", "value", LABEL)
        .groupBy("feature", "value")
        .agg(*_class_counts())
    )
    cumulative = with_window_measures(
        value_counts, ["feature"], ["value"], {"kept_so_far": RunningSum("negatives")}
    )
    zero_counts = create_small_df(
        orders.sparkSession,
        [(feature, 0, 0) for feature in features],
        "feature string, positives bigint, negatives bigint",
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("kept_so_far") - F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        cumulative.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            safe_divide(u_statistic, total_pairs).alias("auc"),
        )
    )


def compute_threshold_metrics(scores: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute the confusion matrix and accuracy at each probability threshold in a single pass."""
    positives = F.count_if(_is_returned())
    negatives = F.count_if(~_is_returned())
    threshold_metrics = []
    for threshold_pct in range(0, 101, step_pct):
        predicted_positive = F.col("probability") > threshold_pct / 100
        true_pos = F.count_if(predicted_positive & _is_returned())
        false_pos = F.count_if(predicted_positive & ~_is_returned())
        threshold_metrics.append(
            F.struct(
                F.lit(threshold_pct).alias("threshold_pct"),
                true_pos.alias("true_pos"),
                false_pos.alias("false_pos"),
                (positives - true_pos).alias("false_neg"),
                (negatives - false_pos).alias("true_neg"),
                safe_divide(
                    true_pos + negatives - false_pos, positives + negatives
                ).alias("accuracy"),
            )
        )
    return scores.agg(F.array(*threshold_metrics).alias("lines")).select(
        F.inline("lines")
    )


def check_score_collapse(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Compare actual and predicted return rates per category and tier, and flag constant scores."""
    inputs = orders.groupBy(*CATEGORICALS, *NUMERICS).agg(
        F.count("*").alias(WEIGHT), F.sum(LABEL).alias("returns")
    )
    order_count = F.sum(WEIGHT)
    distinct_inputs = F.count("*")
    distinct_scores = F.count_distinct(F.round("probability", 9))
    return (
        score(model, inputs)
        .groupBy(*CATEGORICALS)
        .agg(
            order_count.alias("order_count"),
            distinct_inputs.alias("distinct_inputs"),
            (F.sum("returns") / order_count).alias("return_rate"),
            (F.sum(F.col("probability") * F.col(WEIGHT)) / order_count).alias(
                "mean_probability"
            ),
            distinct_scores.alias("distinct_scores"),
            ((distinct_scores == 1) & (distinct_inputs > 1)).alias("collapsed"),
        )
    )


def _is_returned() -> Column:
    return F.col(LABEL) == 1


def _class_counts() -> list[Column]:
    return [
        F.count_if(_is_returned()).alias("positives"),
        F.count_if(~_is_returned()).alias("negatives"),
    ]
