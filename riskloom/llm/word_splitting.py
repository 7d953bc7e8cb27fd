"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently.

A word is a contraction, whitespace, or a run of letters, digits or other visible characters with an optional leading
space. Word boundaries depend only on nearby characters, so all boundaries in a batch of texts are found at once with
vectorised array comparisons.
"""

import re
import sys
from collections.abc import Collection, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from riskloom.llm.batches import sizes_to_offsets

# Contraction suffixes (after the apostrophe) that are split off as separate words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _DIGIT, _BLANK = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _BLANK: r"\s"}


class WordSplitter:
    """Splits texts using :func:`character_classes`. A special token is never split or merged with adjacent text."""

    def __init__(self, classes: np.ndarray, special_tokens: Collection[str] = ()):
        self.classes = classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def __call__(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the UTF-8 words of all texts, in order, and each text's offsets into that array."""
        joined = "".join(texts)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts.tolist(), texts)
            for match in self.special.finditer(text)
        ]
        hard_boundaries = np.zeros(len(joined) + 1, bool)
        hard_boundaries[[*text_starts, *chain.from_iterable(special_spans)]] = True
        is_start = self._starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), hard_boundaries
        )
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False

        encoded = joined.encode()
        starts = np.flatnonzero(is_start)
        is_lead_byte = np.append(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80, True)
        buffers = [
            None,
            pa.py_buffer(np.flatnonzero(is_lead_byte)[starts]),
            pa.py_buffer(encoded),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, text_starts)

    def _starts(
        self, code_points: np.ndarray, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. It is always true at ``hard_boundaries``, which include the end of input."""
        classes = self.classes[code_points]
        is_start = hard_boundaries.copy()
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~hard_boundaries[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, since Unicode versions disagree on what is a letter."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        classes[
            [
                *map(
                    ord,
                    normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                        all_chars
                    ),
                )
            ]
        ] = class_id
    return classes
