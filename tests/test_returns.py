"""Test the return prediction models against a brute-force NumPy reference implementation."""

import logging
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Row

from tallyhouse.cli import main
from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.returns import (
    encoding,
    flow,
    jobs,
    models,
    orders,
    selection,
    sql,
)
from tallyhouse.plans.returns.evaluation import compute_roc_auc
from tallyhouse.plans.returns.registry import ModelRegistry, load_model
from tallyhouse.sources.tables import SchemaMismatch, read_table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.jobs import stream_order_scoring
from tallyhouse.streaming.runtime import StreamConfig, await_termination
from tallyhouse.streaming.scoring import SCORES, start_scoring
from tests.compare import assert_matches_sql, assert_same_rows, job_name, run_sql
from tests.failures import stopped_at_load
from tests.tables import write_tables


class ReferenceLogisticRegression:
    """L2-regularised logistic regression on standardised features, fitted by Newton's method."""

    def __init__(self, train: list[Row], penalty: float = 0.1):
        self.indicators = []
        for feature in orders.CATEGORICALS:
            counts = Counter(order[feature] for order in train)
            ranked = sorted((-count, value) for value, count in counts.items())
            self.indicators += [(feature, value) for _, value in ranked[:-1]]
        unscaled = self._unscaled(train)
        self.mean = unscaled.mean(axis=0)
        self.deviation = unscaled.std(axis=0, ddof=1)

        x = self._with_ones(train)
        y = np.array([order.returned for order in train])
        ridge = np.diag([penalty] * unscaled.shape[1] + [0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(20):
            p = 1 / (1 + np.exp(-x @ self.weights))
            gradient = x.T @ (p - y) / len(y) + ridge @ self.weights
            self.weights -= np.linalg.solve(
                x.T * (p * (1 - p)) @ x / len(y) + ridge, gradient
            )

    def vectors(self, rows: list[Row]) -> np.ndarray:
        return (self._unscaled(rows) - self.mean) / np.where(
            self.deviation, self.deviation, np.inf
        )

    def probabilities(self, rows: list[Row]) -> np.ndarray:
        return 1 / (1 + np.exp(-self._with_ones(rows) @ self.weights))

    def _unscaled(self, rows: list[Row]) -> np.ndarray:
        one_hot = [
            [row[feature] == value for feature, value in self.indicators]
            for row in rows
        ]
        return np.hstack(
            [one_hot, [[row[name] for name in orders.NUMERICS] for row in rows]]
        )

    def _with_ones(self, rows: list[Row]) -> np.ndarray:
        return np.hstack([self.vectors(rows), np.ones((len(rows), 1))])


def load_valid_orders(data_dir: str) -> list[Row]:
    result = run_sql(sql.USABLE_ORDERS, data_dir)
    row_factory = Row(*(name for name, *_ in result.description))
    return [row_factory(*values) for values in result.fetchall()]


def pairwise_auc(rows: list[Row], scores=None) -> float:
    scores = np.array([row.probability for row in rows] if scores is None else scores)
    returned = np.array([row.returned == 1 for row in rows])
    return (
        np.sign(np.subtract.outer(scores[returned], scores[~returned])).mean() + 1
    ) / 2


def get_test_split(scores: list[Row]) -> list[Row]:
    return [row for row in scores if row.data_split == "test"]


@pytest.fixture(scope="module")
def run_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model-run"))


@pytest.fixture(scope="module")
def run(spark, sample_dir, run_folder) -> list[Row]:
    return jobs.return_model_run(spark, sample_dir, run_folder).collect()


@pytest.fixture(scope="module")
def sides(run) -> dict[str, str]:
    return {row.order_id: row.data_split for row in run}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.order_category_index, sql.ORDER_CATEGORY_INDEX),
        (jobs.new_order_input_check, sql.NEW_ORDER_INPUT_CHECK),
        (jobs.feature_auc_baseline, sql.FEATURE_AUC_BASELINE),
        (jobs.purchase_return_features, sql.PURCHASE_RETURN_FEATURES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


def test_input_check_rejects_extra_column(spark, odd_dir, warehouse):
    extra_column_df = read_table(spark, odd_dir, "new_orders").selectExpr(
        "*", "1 AS coupon"
    )
    warehouse.replace("new_orders.parquet", extra_column_df)
    with pytest.raises(SchemaMismatch, match="coupon"):
        jobs.new_order_input_check(spark, warehouse.root)


def test_split_holds_out_20_percent_of_each_group(spark, sample_dir, sides, warehouse):
    split = sorted(
        jobs.order_train_test_split(spark, sample_dir, warehouse.root).collect()
    )
    half = len(split) // 2
    by_label = [
        [row for row in split if row.returned == label] for label in (0, 1, None)
    ]
    for group in (split, split[:half], split[half:], *by_label):
        assert (
            abs(len(get_test_split(group)) - len(group) / 5)
            <= 1 + 2 * len(group) ** 0.5
        )
    assert sides.items() < {(row.order_id, row.data_split) for row in split}
    assert warehouse.read("split_orders/data_split=test").count() == len(
        get_test_split(split)
    )


def test_feature_vectors_are_one_hot_encoded_and_standardised(
    spark, data_dir, warehouse
):
    valid_orders = load_valid_orders(data_dir)
    reference = ReferenceLogisticRegression(valid_orders)
    indices = {indicator: index for index, indicator in enumerate(reference.indicators)}
    expected, vectors = [], []
    for order, vector in zip(
        valid_orders, reference.vectors(valid_orders), strict=True
    ):
        active_indices = (
            indices.get((feature, order[feature])) for feature in orders.CATEGORICALS
        )
        norm = np.linalg.norm(vector)
        expected.append(
            (order.order_id, len(vector), *active_indices, *vector[-2:], norm)
        )
        vectors.append((order.order_id, order.returned, *vector))
    summary_df = jobs.order_feature_vectors(spark, data_dir, warehouse.root)
    assert_same_rows(summary_df.collect(), expected, tolerance=1e-9)
    stored = warehouse.read("order_vectors").collect()
    assert_same_rows(
        [(r.order_id, r.returned, *r.features) for r in stored], vectors, tolerance=1e-9
    )


def test_coefficients_match_regularised_optimum(spark, data_dir, caplog):
    reference = ReferenceLogisticRegression(load_valid_orders(data_dir))
    names = [*map("=".join, reference.indicators), *orders.NUMERICS, "intercept"]
    with caplog.at_level(logging.INFO, "tallyhouse"):
        actual = jobs.return_model_coefficients(spark, data_dir).collect()
    assert_same_rows(actual, zip(names, reference.weights, strict=True), tolerance=1e-6)
    assert "the fit converged" in caplog.text


def test_model_is_fitted_on_train_split_only(sample_dir, run, sides):
    valid_orders = load_valid_orders(sample_dir)
    reference = ReferenceLogisticRegression(
        [o for o in valid_orders if sides[o.order_id] == "train"]
    )
    expected = zip(
        (o.order_id for o in valid_orders),
        reference.probabilities(valid_orders),
        strict=True,
    )
    assert_same_rows(
        [(row.order_id, row.probability) for row in run], expected, tolerance=1e-3
    )
    assert all(row.prediction == (row.probability > 0.5) for row in run)


def test_metrics_are_computed_on_test_split(run):
    ((auc, accuracy),) = {(row.test_auc, row.test_accuracy) for row in run}
    assert auc == pytest.approx(pairwise_auc(get_test_split(run)), abs=1e-9)
    assert auc > 0.73
    assert accuracy == pytest.approx(
        fmean(r.prediction == r.returned for r in get_test_split(run))
    )


def test_scoring_needs_only_the_saved_model(
    spark, sample_dir, run, run_folder, warehouse
):
    warehouse.replace("new_orders.parquet", read_table(spark, sample_dir, "new_orders"))
    main(["score", run_folder, warehouse.root, warehouse.root])
    expected_df = Warehouse(spark, run_folder).read("new_order_scores")
    assert_same_rows(
        warehouse.read("new_order_scores").collect(), expected_df.collect()
    )

    config = StreamConfig(
        warehouse, warehouse.path("new_orders.parquet"), warehouse.path("progress")
    )
    await_termination(start_scoring(config, run_folder))
    deduplicated_df = expected_df.drop("category").distinct()
    assert_same_rows(config.current(SCORES).collect(), deduplicated_df.collect())


def test_failed_reload_check_or_crash_keeps_previous_model(
    spark, odd_dir, run, run_folder
):
    old_model = load_model(run_folder)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(QualityGateFailed):
        patch.setattr(ModelRegistry, "load", lambda *_: old_model)
        jobs.return_model_run(spark, odd_dir, run_folder)
    with stopped_at_load(2):
        flow.attempt_promotion(spark, odd_dir, run_folder)
    assert (
        load_model(run_folder).stages[-1].coefficients
        == old_model.stages[-1].coefficients
    )


def test_penalty_iterations_and_split_are_configurable(spark, odd_dir, warehouse):
    settings = {"penalty": 0.5, "max_iterations": 3, "seed": 7, "test_share": 0.5}
    scores_df = jobs.return_model_run(spark, odd_dir, warehouse.root, **settings)
    split_df = orders.with_split(
        orders.filter_usable(read_table(spark, odd_dir, "return_orders")), 7, 0.5
    )
    assert_same_rows(
        *(df.select("order_id", "data_split").collect() for df in (scores_df, split_df))
    )
    regression = load_model(warehouse.root).stages[-1]
    assert (regression.getRegParam(), regression.getMaxIter()) == (0.5, 3)


def test_only_strictly_better_candidate_is_promoted(spark, sample_dir, warehouse):
    penalties = (1, 0.1, 0.1, 10)
    result_df = jobs.return_model_promotion(
        spark, sample_dir, warehouse.root, penalties=penalties
    )
    attempts = [
        sorted(result_df.filter(f"attempt_no = {n}").collect()) for n in range(1, 5)
    ]
    for scores, published in zip(
        attempts, [attempts[n] for n in (0, 1, 1, 1)], strict=True
    ):
        test = get_test_split(scores)
        auc = pairwise_auc(test, [row.candidate_probability for row in test])
        assert scores[0].candidate_auc == pytest.approx(auc, abs=1e-12)
        assert {row.promoted for row in scores} == {scores is published}
        actual = [row.published_probability for row in scores]
        assert actual == [row.candidate_probability for row in published]
    decisions_df = ModelRegistry(warehouse.root).ledger.entries(
        "penalty double, promoted boolean"
    )
    assert sorted(decisions_df.collect()) == [
        (n, p, n < 3) for n, p in enumerate(penalties, 1)
    ]


def test_roc_auc_does_not_bin_high_cardinality_scores(spark):
    scores_df = spark.range(6000).selectExpr(
        "rand(1) AS probability", "rand(2) AS luck"
    )
    labelled_df = scores_df.selectExpr(
        "probability", "int(luck < probability) AS returned"
    ).coalesce(1)
    assert compute_roc_auc(labelled_df) == pytest.approx(
        pairwise_auc(labelled_df.collect()), abs=1e-9
    )


def test_confusion_matrix_per_threshold_matches_run_scores(spark, sample_dir, run):
    test, expected = get_test_split(run), []
    for percent in range(0, 101, 5):
        counts = Counter(
            (row.probability > percent / 100, row.returned) for row in test
        )
        confusion = [
            counts[True, 1],
            counts[True, 0],
            counts[False, 1],
            counts[False, 0],
        ]
        expected.append(
            (percent, *confusion, (confusion[0] + confusion[3]) / len(test))
        )
    assert jobs.return_model_thresholds(spark, sample_dir).collect() == expected


def test_collapse_check_reports_distinct_scores_and_return_rate(spark, data_dir):
    valid_orders = load_valid_orders(data_dir)
    groups = defaultdict(list)
    reference = ReferenceLogisticRegression(valid_orders)
    for order in valid_orders:
        groups[order.category, order.customer_tier].append(order)
    for row in jobs.return_model_collapse_check(spark, data_dir).collect():
        group = groups.pop((row.category, row.customer_tier))
        inputs = {(order.order_amount, order.prior_returns) for order in group}
        assert (row.order_count, row.distinct_inputs) == (len(group), len(inputs))
        assert row.return_rate == pytest.approx(
            fmean(order.returned for order in group)
        )
        assert row.mean_probability == pytest.approx(
            reference.probabilities(group).mean(), abs=1e-3
        )
        assert (row.distinct_scores, row.collapsed) == (len(inputs), False)
    assert not groups


def test_scores_unseen_categories_but_not_missing_numerics(spark, odd_dir, warehouse):
    reference = ReferenceLogisticRegression(load_valid_orders(odd_dir))
    expected = []
    for order in read_table(spark, odd_dir, "new_orders").collect():
        if order.order_id in ("n1", "n2", "n3"):
            (prob,) = reference.probabilities([order])
            expected.append(
                (order.order_id, order.category, True, prob, int(prob > 0.5))
            )
        else:
            expected.append((order.order_id, order.category, False, None, None))
    scores_df = jobs.score_new_orders(spark, odd_dir, warehouse.root)
    assert_same_rows(scores_df.collect(), expected, tolerance=1e-3)

    streamed_df = stream_order_scoring(spark, odd_dir, warehouse.root)
    assert_same_rows(
        streamed_df.collect(), scores_df.drop("category").distinct().collect(), 1e-9
    )


@pytest.mark.parametrize(
    ("job", "scale", "least_auc"),
    [
        (jobs.return_model_boosted_trees, "sf0.01", 0.73),
        (jobs.return_model_wide_features, "sf0.01", 0.72),
        (jobs.return_model_wide_features, "sf0.1", 0.80),
    ],
)
def test_other_models_exceed_min_auc_on_same_split(
    spark, sample_dir, job, scale, least_auc
):
    data_dir = str(Path(sample_dir).with_name(scale))
    scores = job(spark, data_dir).collect()
    split_df = orders.with_split(
        orders.filter_usable(read_table(spark, data_dir, "return_orders"))
    )
    assert_same_rows(
        [row[:2] for row in scores], split_df.select("order_id", "data_split").collect()
    )
    (auc,) = {row.test_auc for row in scores}
    assert auc == pytest.approx(pairwise_auc(get_test_split(scores)), abs=0.001)
    assert auc > least_auc


def test_wide_feature_vectors_are_sparse(spark, sample_dir):
    valid_df = orders.filter_usable(read_table(spark, sample_dir, "return_orders"))
    encoder = encoding.fit_encoder(valid_df, encoding.SPARSE_WITH_PRODUCT)
    for (vector,) in encoder.transform(valid_df).select("features").collect():
        assert isinstance(vector, SparseVector)
        assert len(vector.values) <= 5 < 500 < vector.size


def test_high_cardinality_encoding_produces_same_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    def get_scores_and_coefficients(folder):
        scores_df = jobs.return_model_wide_features(spark, odd_dir, str(folder)).drop(
            "test_auc"
        )
        return (
            scores_df.collect(),
            models.coefficients(spark, load_model(str(folder))).collect(),
        )

    list_based = get_scores_and_coefficients(tmp_path / "listed")
    monkeypatch.setattr(encoding, "MAX_LISTED_VALUES", 20)
    join_based = get_scores_and_coefficients(tmp_path / "joined")
    assert len([*tmp_path.glob("*/return_model/*/stages/*/names")]) == 3
    for actual, expected in zip(join_based, list_based, strict=True):
        assert_same_rows(actual, expected, tolerance=1e-9)


def test_cross_validation_uses_out_of_fold_predictions(
    spark, sample_dir, sides, warehouse
):
    folds_df = orders.with_fold(read_table(spark, sample_dir, "return_orders"), 3)
    fold_by_id = dict(folds_df.select("order_id", "fold_no").collect())
    valid_orders = load_valid_orders(sample_dir)
    train, test = (
        [o for o in valid_orders if sides[o.order_id] == split]
        for split in ("train", "test")
    )
    trials = jobs.return_model_cross_validation(
        spark, sample_dir, warehouse.root
    ).collect()
    assert {row[:2] for row in trials} == {
        (p, f) for p in ("0.01", "0.1", "1") for f in range(3)
    }
    for trial in trials:
        validation = [
            order for order in train if fold_by_id[order.order_id] == trial.fold_no
        ]
        fold_train = [
            order for order in train if fold_by_id[order.order_id] != trial.fold_no
        ]
        scores = ReferenceLogisticRegression(
            fold_train, float(trial.penalty)
        ).probabilities(validation)
        assert (
            trial.validation_rows
            == len(validation)
            == pytest.approx(len(train) / 3, rel=0.1)
        )
        assert trial.fold_auc == pytest.approx(
            pairwise_auc(validation, scores), abs=0.001
        )
        assert trial.mean_auc == fmean(
            t.fold_auc for t in trials if t.penalty == trial.penalty
        )
        assert trial.is_best == (trial.mean_auc == max(t.mean_auc for t in trials))
    best = next(trial for trial in trials if trial.is_best)
    scores = ReferenceLogisticRegression(train, float(best.penalty)).probabilities(test)
    assert best.test_auc == pytest.approx(pairwise_auc(test, scores), abs=0.001)
    assert load_model(warehouse.root).stages[-1].getRegParam() == float(best.penalty)


def test_selects_smallest_penalty_on_auc_tie():
    trials = [
        selection.Trial(p, 0, 9, auc) for p, auc in ((1, 0.8), (0.1, 0.8), (0.01, None))
    ]
    assert selection.select_best_penalty(trials) == 0.1


@pytest.mark.parametrize("outcome", [0, 1])
def test_single_class_produces_no_auc_or_coefficients(spark, tmp_path, outcome):
    past_orders = [
        (f"r{n}", "toys", "guest", 5.0, n % 3, outcome, None) for n in range(30)
    ]
    data_dir = write_tables(tmp_path, return_orders=past_orders, new_orders=[])
    columns = ["probability", "prediction", "test_auc", "test_accuracy"]
    scores_df = jobs.return_model_run(spark, data_dir).select(*columns)
    assert scores_df.collect() == [(outcome, outcome, None, 1.0)] * 30
    assert jobs.return_model_coefficients(spark, data_dir).count() == 0


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no orders to learn from"):
        jobs.return_model_run(spark, empty_dir)
