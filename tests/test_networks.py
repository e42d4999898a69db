"""Test neural network regressors: gradients, the optimizer, distributed training and the jobs that use them."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from brinelab.models import minibatch
from brinelab.operators.experiments import score
from brinelab.plans import scoring
from tests.helpers import read_complete_rows, load, r2, rmse, predict_with_network


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(6000, numPartitions=3).selectExpr(
        "id AS row_id",
        "100 + 20 * sin(id) AS a",
        "int(id % 7) AS b",
        "0.1D AS flat",
        "2 * abs(sin(id)) + b / 3 AS log_s",
        "element_at(array('train', 'train', 'train', 'validation', 'test'), int(id % 5) + 1) AS split",
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    widths = (3, 5, 4, 1)
    flat_params = rng.normal(size=(1, minibatch.parameter_count(widths)))
    x = rng.normal(size=(9, 3))
    y = rng.normal(size=(9, 1))
    masks = [rng.integers(0, 2, (9, units)) * 2.0 for units in widths[1:-1]]

    def compute_loss_and_gradient(parameters):
        gradient = np.empty_like(parameters)
        errors = minibatch.backpropagate(
            *(minibatch.as_layers(v, widths) for v in (parameters, gradient)),
            x,
            y,
            masks
        )
        return np.mean(errors**2), gradient[0]

    perturbations = 1e-6 * np.eye(flat_params.size)
    numerical_gradient = [
        (
            compute_loss_and_gradient(flat_params + delta)[0]
            - compute_loss_and_gradient(flat_params - delta)[0]
        )
        / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(flat_params)[1], numerical_gradient, atol=1e-5
    )


def test_updates_match_reference_adam_with_weight_decay():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 2))
    y = rng.normal(size=20)
    group = minibatch.NetworkGroup(
        ("n",), (0.05,), (0.1,), ("a", "b"), (2, 1), True, 0.0, 64, 0
    )
    state = minibatch.initial_state(group, [0])
    design_matrix = np.column_stack([x, np.ones(20)])
    weights = state[0, 0].astype(float)
    first_moment = 0
    second_moment = 0
    for step in range(1, 31):
        minibatch.train_epoch(group, state, x, y, step - 1, [step])
        gradient = design_matrix.T @ (design_matrix @ weights - y) / 10 + 0.1 * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.05
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    np.testing.assert_allclose(state[0, 0], weights, atol=1e-5)


def test_saved_network_permutation_importance_approximates_expected_value(spark, tiny):
    table = read_complete_rows(tiny)
    network = load(tiny, "saved_networks").set_index("model").loc["MLP_ext"]
    baseline = rmse(table.log_s, predict_with_network(network, table))
    rng = np.random.default_rng(0)
    result = scoring.saved_network_permutation_importance(spark, tiny).collect()
    assert {row.feature for row in result} == set(network.features)
    for row in result:
        permutations = (
            table.assign(**{row.feature: rng.permutation(table[row.feature])})
            for _ in range(60)
        )
        expected = (
            np.mean(
                [
                    rmse(table.log_s, predict_with_network(network, permuted))
                    for permuted in permutations
                ]
            )
            - baseline
        )
        assert row.baseline_rmse == pytest.approx(baseline)
        assert row.delta_rmse == pytest.approx(
            expected, abs=0.05 + 0.05 * abs(expected)
        )


def test_training_shards_together_exactly_matches_training_separately():
    rng = np.random.default_rng(0)
    group = minibatch.NetworkGroup(
        ("m", "n"), (0.01, 0.02), (0.1, 0.0), ("a", "b"), (2, 6, 3, 1), True, 0.3, 8, 0
    )
    for sizes in ((40, 45, 59), (0, 7, 20)):
        shards = [(rng.normal(size=(size, 2)), rng.normal(size=size)) for size in sizes]
        seeds = [[1], [2], [3]]
        stacked_state = np.stack([minibatch.initial_state(group, [0])] * 3, axis=1)
        squared_errors = minibatch.train_epoch_on_shards(
            group, stacked_state, shards, 60, seeds
        )
        for i, (x, y) in enumerate(shards):
            shard_state = minibatch.initial_state(group, [0])
            np.testing.assert_array_equal(
                minibatch.train_epoch(group, shard_state, x, y, 60, seeds[i]),
                squared_errors[i],
            )
            np.testing.assert_array_equal(shard_state, stacked_state[:, i])


@pytest.mark.parametrize("n_firing", [0, 1, 32])
def test_wide_layer_skips_inactive_units_without_changing_gradient(
    monkeypatch, n_firing
):
    rng = np.random.default_rng(0)
    widths = (3, 256, 128, 1)
    matmul = np.matmul
    flat_params = rng.normal(size=(2, minibatch.parameter_count(widths)))
    layers = minibatch.as_layers(flat_params, widths)
    x = rng.normal(size=(9, 3))
    y = rng.normal(size=(9, 1))
    layers[1][1][:] = [
        [rng.permutation(np.where(np.arange(128) < n_firing, 1e3, -1e3))]
        for _ in flat_params
    ]

    def compute_gradient_and_op_count():
        gradient = np.full_like(flat_params, np.nan)
        op_counts = []

        def matmul_spy(left, right, out=None):
            op_counts.append(left.shape[-2] * right.size)
            return matmul(left, right, out=out)

        monkeypatch.setattr(np, "matmul", matmul_spy)
        minibatch.backpropagate(
            layers, minibatch.as_layers(gradient, widths), x, y, [None] * 2
        )
        return gradient, sum(op_counts)

    gradient, n_ops = compute_gradient_and_op_count()
    assert n_ops < flat_params.size * len(x)
    monkeypatch.setattr(minibatch, "WIDE_LAYER", flat_params.size)
    np.testing.assert_allclose(gradient, compute_gradient_and_op_count()[0], rtol=1e-9)


def test_wide_layer_layout_does_not_change_trained_weights(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 2))
    y = rng.normal(size=20)
    group = minibatch.NetworkGroup(
        ("m", "n"),
        (0.01, 0.02),
        (0.1, 0.0),
        ("a", "b"),
        (2, 6, 5, 3, 1),
        True,
        0.3,
        8,
        0,
    )
    states = {threshold: minibatch.initial_state(group, [0]) for threshold in (1, 1000)}
    for threshold, state in states.items():
        monkeypatch.setattr(minibatch, "WIDE_LAYER", threshold)
        minibatch.train_epoch(group, state, x, y, 62, [1])
    np.testing.assert_allclose(*states.values(), atol=1e-5)


def test_transposed_layout_does_not_change_trained_weights(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 2))
    y = rng.normal(size=20)
    group = minibatch.NetworkGroup(
        ("m", "n"),
        (0.01, 0.02),
        (0.1, 0.0),
        ("a", "b"),
        (2, 6, 5, 3, 1),
        True,
        0.3,
        8,
        0,
    )
    states = {threshold: minibatch.initial_state(group, [0]) for threshold in (1, 1000)}
    for threshold, state in states.items():
        monkeypatch.setattr(minibatch, "TALL_BATCH", threshold)
        minibatch.train_epoch(group, state, x, y, 62, [1])
    np.testing.assert_allclose(*states.values(), atol=1e-5)
