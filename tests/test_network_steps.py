"""Tests for one epoch of neural network training on a single partition."""

from types import SimpleNamespace

import numpy as np

from riskloom.training import network
from riskloom.training.blocks import Block
from riskloom.training.dataset import FitSpec, DataProfile


def state_after_epoch() -> np.ndarray:
    """Return the weights and optimizer moments after 2000 steps on synthetic data, with a dead first hidden unit."""
    rng, num_rows = np.random.default_rng(0), 9000
    x = rng.normal(size=(num_rows, 2))
    random_bits = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    block = Block(
        (),
        x,
        (x[:, 0] > rng.normal(size=num_rows)).astype(int),
        np.zeros(num_rows, dtype=int),
        random_bits,
    )
    data = SimpleNamespace(
        features="ab",
        profile=lambda *_, **__: DataProfile(1, 1, np.zeros(2), np.ones(2)),
    )
    epoch = network._NetworkTrainer(
        FitSpec(network.NetworkParams((4,), l2=0.01, learning_rate=0.01, batch_size=4)),
        data,
    ).epoch
    network._unflatten_layers(epoch.state[0], 2, epoch.params)[0][1][0] = -100
    [(_, (_, _, train_count, _, state))] = network._run_epochs(
        {0: epoch}, iter([block])
    )
    return state / train_count


def test_dead_units_flush_to_zero_instead_of_subnormals_without_affecting_other_weights(
    monkeypatch,
):
    state = state_after_epoch()
    assert (
        np.abs(state[state != 0]).min() >= np.finfo(np.float32).tiny
        and not state[0, :2].any()
    )

    monkeypatch.setattr(network, "_NEGLIGIBLE", 0)
    assert np.abs(state[0] - state_after_epoch()[0]).max() < 1e-12
