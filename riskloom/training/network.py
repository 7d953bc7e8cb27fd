"""Dense neural networks trained on log loss, using data-parallel Adam with model averaging.

MLlib's multilayer perceptron supports only sigmoid units, with no regularisation or early stopping. Here each epoch
is one scan: every partition runs mini-batch Adam on its own rows, starting from the shared weights, and Spark
averages the results weighted by row count. The same scan computes the loss of those shared weights on an
early-stopping set, by default 10% of the fit's rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.conventions import SEED
from riskloom.models.predictors import (
    DenseNetwork,
    apply_activation,
    sigmoid,
    standardize,
)
from riskloom.training.blocks import Block
from riskloom.training.dataset import FitSpec, FitResult, DataProfile, TrainingSet
from riskloom.training.passes import aggregate_blocks

# Inputs are standardised using their non-missing values and clipped to this many standard deviations. Otherwise the
# -999 missing-value sentinel, or a single extreme income, would compress all typical values into a tiny range.
INPUT_LIMIT = 3.0

# Adam's decay rates for the first and second moments of the gradient, and its epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# The L2 penalty shrinks the weights of inactive units indefinitely, and CPUs are many times slower on subnormal floats.
# Weights and moments below these thresholds, far too small to affect a float32 sum, are periodically flushed to zero.
_NEGLIGIBLE = np.array([[1e-12], [1e-18], [1e-33]], dtype=np.float32)
_STEPS_PER_SWEEP = 32


@dataclass(frozen=True)
class NetworkParams:
    """Network hyperparameters. ``layers`` lists the hidden layer sizes.

    Training stops early after ``patience`` epochs in which the loss does not improve by more than ``tolerance``.
    """

    layers: Sequence[int] = (50, 25)
    activation: str = "relu"
    l2: float = 1e-4
    learning_rate: float = 1e-3
    max_epochs: int = 100
    batch_size: int = 64
    stopping_share: float = 0.1
    patience: int = 10
    tolerance: float = 1e-4
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.activation not in ("relu", "tanh"):
            raise ValueError("activation must be 'relu' or 'tanh'")


def fit_networks(data: TrainingSet, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Train all fits in shared scans, keeping each fit's weights with the lowest early-stopping loss."""
    trainers = [_NetworkTrainer(fit, data) for fit in fits]
    while epochs := {
        index: trainer.epoch
        for index, trainer in enumerate(trainers)
        if not trainer.done
    }:
        byte_sizes = [epoch.state.nbytes for epoch in epochs.values()]
        for index, statistics in aggregate_blocks(
            data.blocks, partial(_run_epochs, epochs), byte_sizes
        ).items():
            trainers[index].advance(*statistics)
    return [trainer.result() for trainer in trainers]


class _EpochStart(NamedTuple):
    """A fit's state at the start of an epoch. The rows of ``state`` are the flat weights and Adam's two moments."""

    params: NetworkParams
    held_out: int
    profile: DataProfile
    number: int
    steps: float
    state: np.ndarray


class _NetworkTrainer:
    """Driver-side training state for one fit, kept between scans."""

    def __init__(self, fit: FitSpec, data: TrainingSet):
        params = fit.params
        profile = data.profile(fit.held_out, skip_missing=True)
        layer_sizes = (len(data.features), *params.layers, 1)
        state = np.zeros(
            (
                3,
                sum(
                    fan_out * (fan_in + 1) for fan_in, fan_out in pairwise(layer_sizes)
                ),
            ),
            dtype=np.float32,
        )
        rng = np.random.default_rng(params.seed)
        for weights, _ in _unflatten_layers(state[0], len(data.features), params):
            weights[:] = rng.uniform(-1, 1, weights.shape) * math.sqrt(
                6 / sum(weights.shape)
            )
        state[0, -1] = math.log(profile.positives / profile.negatives)

        self.epoch = _EpochStart(params, fit.held_out, profile, 0, 0.0, state)
        self.best = self.epoch
        self.best_loss = math.inf
        self.last_gain = 0
        self.done = False

    def advance(
        self,
        loss: float,
        judged: int,
        train_count: int,
        steps: float,
        state: np.ndarray,
    ) -> None:
        """Update the early-stopping state from one scan and, unless training is done, set up the next epoch.

        ``loss`` is the total loss of the epoch's starting weights over the ``judged`` early-stopping rows.
        ``steps`` and ``state`` are sums over the partitions, weighted by training row count.
        """
        epoch, params = self.epoch, self.epoch.params
        if not judged:
            self.best, self.last_gain = epoch, epoch.number
        elif epoch.number and loss / judged < self.best_loss:
            if loss / judged < self.best_loss - params.tolerance:
                self.last_gain = epoch.number
            self.best, self.best_loss = epoch, loss / judged
        self.done = not train_count or epoch.number >= min(
            params.max_epochs, self.last_gain + params.patience
        )
        if not self.done:
            self.epoch = epoch._replace(
                number=epoch.number + 1,
                steps=steps / train_count,
                state=state / train_count,
            )

    def result(self) -> FitResult:
        params = self.best.params
        profile = self.best.profile
        layers = tuple(
            _unflatten_layers(
                self.best.state[0].astype(float), len(profile.center), params
            )
        )
        metrics = {"best_epoch": self.best.number, "epochs": self.epoch.number}
        return FitResult(
            DenseNetwork(
                profile.center, profile.spread, layers, params.activation, INPUT_LIMIT
            ),
            metrics,
        )


class _Replica:
    """A partition-local copy of one fit's model and optimiser state for a single epoch."""

    def __init__(self, epoch: _EpochStart):
        self.epoch, self.params = epoch, epoch.params
        self.state = epoch.state.copy()
        self.steps = epoch.steps
        self.gradient, self.scratch = np.zeros_like(self.state[:2])
        self.start, self.layers, self.slopes = (
            _unflatten_layers(flat, len(epoch.profile.center), self.params)
            for flat in (epoch.state[0], self.state[0], self.gradient)
        )
        self.shuffler = np.random.default_rng([self.params.seed, epoch.number])
        self.stopping_salt = int(
            np.random.default_rng(self.params.seed).integers(2**63)
        )
        self.loss, self.judged, self.trained = 0.0, 0, 0

    def learn(self, block: Block, x: np.ndarray) -> None:
        """Evaluate the starting weights on a block's early-stopping rows, then train on its other training rows.

        ``x`` holds the block's standardised inputs.
        """
        label = block.label.astype(np.float32)
        train_mask = block.trains(self.epoch.held_out)
        eval_mask = train_mask & block.chance(
            self.params.stopping_share, self.stopping_salt
        )
        margin = self._forward(self.start, x[eval_mask])[-1][:, 0].astype(float)
        self.loss += float(np.sum(np.logaddexp(0, margin) - label[eval_mask] * margin))
        self.judged += len(margin)

        indices = self.shuffler.permutation(np.flatnonzero(train_mask & ~eval_mask))
        if len(indices):
            for step, batch in enumerate(
                np.array_split(
                    indices, math.ceil(len(indices) / self.params.batch_size)
                )
            ):
                if step % _STEPS_PER_SWEEP == 0:
                    self.state *= np.abs(self.state) >= _NEGLIGIBLE
                self._backpropagate(x.take(batch, axis=0), label.take(batch))
                self._adam_step()
        self.trained += len(indices)

    def statistics(self) -> tuple:
        return (
            self.loss,
            self.judged,
            self.trained,
            self.steps * self.trained,
            self.state * self.trained,
        )

    def _forward(self, layers: list, x: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input followed by each layer's output."""
        outputs = [x]
        for weights, bias in layers[:-1]:
            pre_activation = outputs[-1] @ weights.T
            pre_activation += bias
            outputs.append(apply_activation(pre_activation, self.params.activation))
        return [*outputs, outputs[-1] @ layers[-1][0].T + layers[-1][1]]

    def _backpropagate(self, x: np.ndarray, label: np.ndarray) -> None:
        *inputs, margin = self._forward(self.layers, x)
        error = (sigmoid(margin) - label[:, None]) / len(x)
        for layer_index in reversed(range(len(inputs))):
            weights = self.layers[layer_index][0]
            layer_input = inputs[layer_index]
            weight_grad, bias_grad = self.slopes[layer_index]
            np.matmul(error.T, layer_input, out=weight_grad)
            weight_grad += (self.params.l2 / len(x)) * weights
            np.add.reduce(error, axis=0, out=bias_grad)
            if layer_index:
                error = error * weights if len(weights) == 1 else error @ weights
                error *= (
                    layer_input > 0
                    if self.params.activation == "relu"
                    else 1 - layer_input**2
                )

    def _adam_step(self) -> None:
        """Apply one Adam update in place. This overwrites the gradient buffer."""
        (weights, first_moment, second_moment), gradient, scratch = (
            self.state,
            self.gradient,
            self.scratch,
        )
        self.steps += 1
        np.subtract(gradient, first_moment, out=scratch)
        scratch *= 1 - _MEAN_DECAY
        first_moment += scratch
        gradient *= gradient
        gradient -= second_moment
        gradient *= 1 - _SQUARE_DECAY
        second_moment += gradient
        step_size = (
            self.params.learning_rate
            * math.sqrt(1 - _SQUARE_DECAY**self.steps)
            / (1 - _MEAN_DECAY**self.steps)
        )
        np.sqrt(second_moment, out=scratch)
        scratch += _EPSILON
        np.multiply(first_moment, step_size, out=gradient)
        gradient /= scratch
        weights -= gradient


def _run_epochs(
    epochs: dict[int, _EpochStart], blocks: Iterator[Block]
) -> Iterator[tuple[int, tuple]]:
    replicas = {index: _Replica(epoch) for index, epoch in epochs.items()}
    profiles = {epoch.held_out: epoch.profile for epoch in epochs.values()}
    for block in blocks:
        for held_out, profile in profiles.items():
            x = standardize(
                block.x, profile.center, profile.spread, INPUT_LIMIT
            ).astype(np.float32)
            for replica in replicas.values():
                if replica.epoch.held_out == held_out:
                    replica.learn(block, x)
    return ((index, replica.statistics()) for index, replica in replicas.items())


def _unflatten_layers(
    flat: np.ndarray, inputs: int, params: NetworkParams
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weights and bias as views into a flat vector."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise((inputs, *params.layers, 1)):
        bias_start = start + fan_out * fan_in
        layers.append(
            (
                flat[start:bias_start].reshape(fan_out, fan_in),
                flat[bias_start : bias_start + fan_out],
            )
        )
        start = bias_start + fan_out
    return layers
