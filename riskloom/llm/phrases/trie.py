"""A byte-level double-array trie (Aoe, 1989) with vectorised construction and traversal in NumPy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import sizes_to_offsets

DEAD, ROOT = 0, 1
BYTES_PER_CELL = 8

_ALPHABET_SIZE = 256


class TrieTooLargeError(ValueError):
    """Raised when the keys require more cells than the limit allows."""


@dataclass(frozen=True, eq=False)
class DoubleArrayTrie:
    """A trie in which state ``s`` transitions on byte ``b`` to ``t = base[s] + codes[b]`` only if ``check[t] == s``.

    ``accepting`` is a bitmap of the states at which a key ends. Accepting states are indexed in order:
    ``accepted_before`` counts those preceding each bitmap word, and ``labels`` maps each index to its key's label.
    """

    codes: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray
    accepted_before: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, labels: np.ndarray, max_cells: int) -> Self:
        """Build a trie from distinct, non-empty binary keys."""
        order = pc.sort_indices(keys)
        sorted_keys = keys.take(order)
        data = np.frombuffer(sorted_keys.buffers()[2] or b"", dtype=np.uint8)
        # Assign adjacent codes to frequent bytes to keep each node's children close together.
        codes = np.argsort(
            np.argsort(
                -np.bincount(data[:: 1 + len(data) // 2**20], minlength=_ALPHABET_SIZE)
            )
        )
        parents, symbols, terminal_nodes = _build_edges(
            data, pc.binary_length(sorted_keys).to_numpy()
        )
        edge_codes = codes.astype(np.int32)[symbols]
        cells = _place(parents, edge_codes, max_cells)

        size = (int(cells.max()) + _ALPHABET_SIZE + 64) // 64 * 64
        base = np.zeros(size, np.int32)
        check = np.full(size, -1, np.int32)
        is_accepting = np.zeros(size, bool)
        base[cells[parents]], check[cells[1:]], is_accepting[cells[terminal_nodes]] = (
            cells[1:] - edge_codes,
            cells[parents],
            True,
        )
        accepting = np.packbits(is_accepting, bitorder="little").view("<u8")
        labels_by_state = labels[order.to_numpy()][np.argsort(cells[terminal_nodes])]
        return cls(
            codes,
            base,
            check,
            accepting,
            sizes_to_offsets(np.bitwise_count(accepting)),
            labels_by_state,
        )

    def advance(
        self,
        states: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Advance all states in lockstep, each over its own byte range of ``data``. Ranges must be non-empty."""
        final_states = np.full(len(states), DEAD)
        active = np.arange(len(states))
        while len(active):
            next_states = self.base[states] + self.codes[data[starts]]
            is_valid = self.check[next_states] == states
            starts = starts + 1
            at_end = starts == stops[active]
            finished = np.flatnonzero(is_valid & at_end)
            remaining = np.flatnonzero(is_valid & ~at_end)
            final_states[active[finished]] = next_states[finished]
            active = active[remaining]
            states = next_states[remaining]
            starts = starts[remaining]
        return final_states

    def accepted(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which ``states`` are accepting, and the indices of those states into ``labels``."""
        shifted_words = self.accepting[states >> 6] << (63 - (states & 63)).astype(
            np.uint64
        )
        is_accepting = shifted_words >= np.uint64(1 << 63)
        return (
            is_accepting,
            self.accepted_before[states[is_accepting] >> 6]
            + np.bitwise_count(shifted_words[is_accepting])
            - 1,
        )


def _build_edges(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given sorted keys, return each non-root node's parent and byte in level order, and each key's terminal node."""
    starts = sizes_to_offsets(lengths)[:-1]
    current_nodes = np.zeros(len(lengths), dtype=np.int32)
    parents = [current_nodes[:0]]
    symbols = [data[:0]]
    num_nodes = 1
    active_keys = np.arange(len(lengths))
    for depth in range(lengths.max(initial=0)):
        active_keys = active_keys[lengths[active_keys] > depth]
        parent = current_nodes[active_keys]
        symbol = data[starts[active_keys] + depth]
        is_new = np.append(
            True, (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
        )
        parents.append(parent[is_new])
        symbols.append(symbol[is_new])
        current_nodes[active_keys] = num_nodes + np.cumsum(is_new) - 1
        num_nodes += len(parents[-1])
    return np.concatenate(parents), np.concatenate(symbols), current_nodes


def _place(parents: np.ndarray, codes: np.ndarray, max_cells: int) -> np.ndarray:
    """Assign a cell to each node. Each sibling group gets its own range, and nodes without siblings fill the gaps."""
    same_parent = np.diff(parents, prepend=-1, append=-1) == 0
    has_siblings = same_parent[:-1] | same_parent[1:]
    group_starts = np.flatnonzero(~same_parent[:-1][has_siblings])
    sibling_codes = codes[has_siblings]
    min_codes = np.minimum.reduceat(sibling_codes, group_starts)
    # Reserve the first _ALPHABET_SIZE cells so that no base is negative.
    group_offsets = _ALPHABET_SIZE + sizes_to_offsets(
        np.maximum.reduceat(sibling_codes, group_starts) - min_codes + 1
    )
    if (size := max(group_offsets[-1], _ALPHABET_SIZE + len(parents))) > max(
        max_cells, _ALPHABET_SIZE
    ):
        raise TrieTooLargeError(f"the trie needs {size} cells")

    cells = np.full(len(parents) + 1, ROOT, dtype=np.int32)
    is_free = np.ones(size, dtype=bool)
    sibling_cells = (group_offsets[:-1] - min_codes).repeat(
        np.diff(group_starts, append=len(sibling_codes))
    ) + sibling_codes
    is_free[:_ALPHABET_SIZE] = is_free[sibling_cells] = False
    cells[1:][has_siblings] = sibling_cells
    cells[1:][~has_siblings] = np.flatnonzero(is_free)[
        : len(parents) - len(sibling_cells)
    ]
    return cells
