"""Linear, tree ensemble and neural network predictors. Each maps a feature matrix, one row per sample, to scores."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CACHE_LINE_BYTES = 64


def arrow_to_matrix(list_array: pa.ListArray, num_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, without copying."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), num_columns)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )


def allocate_aligned(
    shape: tuple[int, ...], values: np.ndarray | float = 0.0
) -> np.ndarray:
    """Allocate a cache-line-aligned array of doubles, so that SIMD instructions do not cross cache lines."""
    num_bytes = 8 * math.prod(shape)
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, dtype=np.uint8)
    array = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(float)
        .reshape(shape)
    )
    array[...] = values
    return array


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def standardize(
    x: np.ndarray, center: np.ndarray, scale: np.ndarray, limit: float | None
) -> np.ndarray:
    """Center and scale the values, clipping them to ``[-limit, limit]`` if ``limit`` is set."""
    scaled = (x - center) / scale
    return scaled if limit is None else np.clip(scaled, -limit, limit, out=scaled)


def apply_activation(x: np.ndarray, activation: str) -> np.ndarray:
    """Apply ``relu`` or ``tanh`` in place."""
    return np.maximum(x, 0, out=x) if activation == "relu" else np.tanh(x, out=x)


@dataclass(frozen=True, eq=False)
class LinearPredictor:
    """A linear model whose log-odds are a weighted sum of the inputs plus an intercept."""

    weights: np.ndarray
    intercept: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + sum(
            weight * column for weight, column in zip(self.weights, x.T)
        )

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


@dataclass(frozen=True, eq=False)
class Tree:
    """A binary decision tree stored as arrays indexed by node, with node 0 as the root.

    A sample goes to ``children[node, 0]`` if its value for ``feature[node]`` is at most ``cut[node]``, and otherwise
    to ``children[node, 1]``. A leaf has feature -1, and both of its children point to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        level_nodes, depth = np.zeros(1, dtype=np.intp), 0
        while len(split_nodes := level_nodes[self.feature[level_nodes] >= 0]):
            level_nodes = self.children[split_nodes].ravel()
            depth = depth + 1
        return depth

    def descend(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each sample. Fastest on a column-major matrix."""
        return self._by_split(x.T) if len(self.feature) < 256 else self._by_level(x.T)

    def output(self, x: np.ndarray) -> np.ndarray:
        return self.leaf.take(self.descend(x))

    def _by_split(self, columns: np.ndarray) -> np.ndarray:
        """Traverse a small tree: evaluate every split on all samples and select leaf indices with uint8 arithmetic."""
        feature = self.feature.tolist()
        thresholds = self.cut.tolist()
        children = self.children.tolist()

        def find_leaves(node: int) -> np.ndarray | np.uint8:
            if feature[node] < 0:
                return np.uint8(node)
            left, right = map(find_leaves, children[node])
            return left ^ (left ^ right) * (
                columns[feature[node]] > thresholds[node]
            ).view(np.uint8)

        return (
            find_leaves(0)
            if feature[0] >= 0
            else np.zeros(columns.shape[1], dtype=np.uint8)
        )

    def _by_level(self, columns: np.ndarray) -> np.ndarray:
        """Traverse a large tree: advance all samples one level at a time, each along its own decision path."""
        values = columns.ravel()
        children = self.children.ravel()
        sample_indices = np.arange(columns.shape[1])
        node = np.zeros_like(sample_indices)
        while (feature := self.feature[node]).max(initial=-1) >= 0:
            node = children[
                2 * node
                + (
                    values[feature * len(sample_indices) + sample_indices]
                    > self.cut[node]
                )
            ]
        return node


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees whose leaf values are ``averaged`` into a score (random forest) or summed into log-odds (boosting)."""

    trees: tuple[Tree, ...]
    intercept: float = 0.0
    averaged: bool = False

    def staged_margins(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the log-odds after each boosting round."""
        x, total = np.asfortranarray(x), np.zeros(len(x))
        for tree in self.trees:
            total += tree.output(x)
            yield self.intercept + total

    def output(self, x: np.ndarray) -> np.ndarray:
        """Return the raw output, which is additive over trees: the score for a forest, or log-odds for boosting."""
        x = np.asfortranarray(x)
        total = sum((tree.output(x) for tree in self.trees), np.zeros(len(x)))
        return total / len(self.trees) if self.averaged else self.intercept + total

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.output(x) if self.averaged else sigmoid(self.output(x))


@dataclass(frozen=True, eq=False)
class DenseNetwork:
    """A dense network on standardized inputs. Each layer is ``(weights, bias)`` with one row of weights per unit."""

    center: np.ndarray
    spread: np.ndarray
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    activation: str
    input_limit: float | None = None

    def scale(self, x: np.ndarray) -> np.ndarray:
        return standardize(x, self.center, self.spread, self.input_limit)

    def margin(self, x: np.ndarray) -> np.ndarray:
        # Use einsum for reproducibility: matmul rounding can depend on a sample's position in the batch.
        hidden = self.scale(x)
        for layer_index, (weights, bias) in enumerate(self.layers):
            hidden = (
                np.einsum(
                    "ni,ji->nj",
                    (
                        apply_activation(hidden, self.activation)
                        if layer_index
                        else hidden
                    ),
                    weights,
                )
                + bias
            )
        return hidden[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))

    def first_layer_scorer(
        self, max_matrices: int, num_samples: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that scores up to ``max_matrices`` matrices of first-layer pre-activations.

        Each matrix has one row per sample and is overwritten. The function is several times faster than
        :meth:`score` and is intended for scores that are only averaged. Buffers are preallocated at full size, since
        NumPy's fastest loops need operands of the same shape. Because ``max(s + b, 0)`` equals ``max(s, -b) + b``, a
        ReLU layer's bias is folded into the next layer instead of being added to every sample. All matrices are
        stacked into one matmul per layer, which is faster than many small ones.
        """
        remaining_layers, deferred_bias = [], np.zeros(len(self.layers[0][1]))
        for weights, bias in self.layers[1:]:
            remaining_layers.append(
                (
                    weights.T.copy(),
                    allocate_aligned((num_samples, len(deferred_bias)), -deferred_bias),
                    allocate_aligned((max_matrices * num_samples, len(bias))),
                )
            )
            deferred_bias = (
                bias + weights @ deferred_bias if self.activation == "relu" else bias
            )

        def score(hidden: np.ndarray) -> np.ndarray:
            for layer_index, (weights, negated_bias, out) in enumerate(
                remaining_layers
            ):
                if self.activation == "relu":
                    np.maximum(hidden, negated_bias, out=hidden)
                else:
                    np.tanh(
                        (
                            np.subtract(hidden, negated_bias, out=hidden)
                            if layer_index
                            else hidden
                        ),
                        out=hidden,
                    )
                stacked = hidden.reshape(-1, len(weights))
                hidden = np.matmul(stacked, weights, out=out[: len(stacked)]).reshape(
                    len(hidden), num_samples, -1
                )
            return sigmoid(hidden[:, :, 0] + deferred_bias[0])

        return score


Predictor = LinearPredictor | TreeEnsemble | DenseNetwork
