"""Vectorised word splitting and hashing for a batch of texts, backed by a single byte buffer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import sizes_to_offsets, ranges

_SPACE, _BREAK = b" \n"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def build_separator_table(blanks: bytes, breaks: bytes = b"") -> bytes:
    """Build a translation table for :meth:`WordArray.of` that normalises separators and lower-cases A-Z.

    ``blanks`` separate words and always include the space; ``breaks`` end segments and always include the line feed.
    """
    table = bytes.maketrans(
        blanks + breaks + b"\n", b" " * len(blanks) + b"\n" * (len(breaks) + 1)
    )
    return table.lower()


@dataclass(frozen=True)
class WordArray:
    """Space-terminated words packed into ``buffer``, with word ``i`` spanning ``offsets[i]`` to ``offsets[i + 1]``.

    ``per_text`` holds each text's word count. ``piece_ends`` holds the number of words before each segment break.
    """

    buffer: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray
    piece_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator_table: bytes) -> Self:
        """Split texts, which must be non-null, into words. The end of each text is a segment break."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        raw = np.frombuffer(
            b"\n".join([b"", *contents, b""]).translate(separator_table), dtype=np.uint8
        )
        word_mask = (raw != _SPACE) & (raw != _BREAK)
        before_start, last_byte = (
            np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2).T.copy()
        )
        offsets = sizes_to_offsets(last_byte - before_start + 1)
        word_mask[last_byte + 1] = True
        # Pad with eight bytes so that 64-bit reads of any word stay in bounds.
        buffer = np.concatenate([raw[word_mask], np.zeros(8, dtype=np.uint8)])
        buffer[offsets[1:] - 1] = _SPACE
        text_bounds = before_start.searchsorted(
            sizes_to_offsets([len(content) + 1 for content in contents])
        )
        return cls(
            buffer,
            offsets,
            np.diff(text_bounds),
            before_start.searchsorted(np.flatnonzero(raw == _BREAK)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.offsets) - 1

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its segment, including itself."""
        return self.piece_ends[1:].repeat(np.diff(self.piece_ends)) - np.arange(
            len(self)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self.offsets[:-1]
        lengths = self.lengths()
        totals = (
            self.bytes_at(starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = long_words.repeat(n_extra_blocks)
        block_offsets = 8 * ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        extra_blocks = self.bytes_at(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        )
        np.add.at(
            totals,
            word_indices,
            mix64(extra_blocks) * (block_offsets + 1).view(np.uint64),
        )
        return mix64(totals)

    def bytes_at(self, starts: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read ``n_bytes`` (capped at eight) from each start offset as a little-endian ``uint64``."""
        sliding_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def spelt(self, word_indices: np.ndarray, n_words: int) -> pa.Array:
        """Return the bytes of the ``n_words`` words starting at each index, including each word's trailing space."""
        starts = self.offsets[word_indices]
        sizes = self.offsets[word_indices + n_words] - starts
        buffers = (
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(self.buffer[ranges(starts, sizes)]),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(word_indices), buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer (two multiply-xorshift rounds) so each output bit depends on all input bits."""
    for _ in range(2):
        values = values * _GOLDEN_RATIO
        values ^= values >> np.uint64(32)
    return values
