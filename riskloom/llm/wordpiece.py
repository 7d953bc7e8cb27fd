"""Linear-time greedy WordPiece token counting, without materialising the tokens.

Longest-match-first tokenisation normally backtracks after every piece. Here each node of the vocabulary trie stores a
failure link to follow when the next character does not match, and the number of pieces emitted by following it, so no
character is read twice (LinMaxMatch: Song, Salcianu, Song, Dopson and Zhou, 2021).
"""

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.llm.batches import BoundedCache
from riskloom.llm.frames import text_or_empty

CONTINUATION_PREFIX = "##"
MAX_VOCABULARY_CHARS = 8 << 20

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1

# Every Unicode punctuation mark and ASCII symbol is treated as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(f"[{_PUNCTUATION}]|[^{_PUNCTUATION}]+")

# Bits per count. The three counts are packed into one integer so that a single sum over a text computes them all.
_COUNT_BITS = 32


class WordPieceAutomaton:
    """Tries of word-initial and continuation pieces, connected by failure links with popped-token counts."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.failure = [_DEAD_END] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                link = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word under greedy matching, or ``None`` if matching fails."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces += popped[node]
                if (node := failure[node]) == _DEAD_END:
                    return None
            node = edges[node][character]
        while node > _WORD_INSIDE:
            n_pieces += popped[node]
            node = failure[node]
        return None if node == _DEAD_END else n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _WORD_INSIDE if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int, int]:
        """Follow the parent's failure links until ``character`` matches, summing the popped-token counts."""
        node = self.failure[parent]
        n_pieces = self.popped[parent]
        while node != _DEAD_END and character not in self.edges[node]:
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return (
            (_DEAD_END, 0)
            if node == _DEAD_END
            else (self.edges[node][character], n_pieces)
        )


def load_sentencepiece_vocabulary(path: str) -> list[str]:
    """Load a SentencePiece model's regular pieces in WordPiece format. Single characters may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix("▁")
        if stripped and "▁" not in stripped:
            vocabulary.add(
                CONTINUATION_PREFIX + stripped if stripped == piece else stripped
            )
            if len(stripped) == 1:
                vocabulary.add(stripped)
    return sorted(vocabulary)


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[str], output_col: str = "token_counts"
) -> DataFrame:
    """Add a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` computed over each full ``text``.

    Words are split on whitespace and punctuation and have no length limit. A word that cannot be tokenised counts as
    one unknown token. Null and empty texts have zero counts. All rows are preserved, including duplicates, and other
    columns pass through, except that an existing ``output_col`` is overwritten. No shuffle is required, and empty
    input returns an empty result.
    """
    vocabulary = list(vocabulary)
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_CHARS:
        raise ValueError(
            f"expected at most {MAX_VOCABULARY_CHARS} characters of vocabulary"
        )
    automaton = WordPieceAutomaton(vocabulary)

    def compute_packed_counts(chunk: str) -> int:
        piece_counts = [automaton.count(word) for word in _WORD_PATTERN.findall(chunk)]
        n_unknown = piece_counts.count(None)
        return (
            len(piece_counts)
            | (sum(filter(None, piece_counts)) + n_unknown) << _COUNT_BITS
            | n_unknown << 2 * _COUNT_BITS
        )

    @arrow_udf(", ".join(f"{name} bigint" for name in _COUNT_COLUMNS))
    def word_piece_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = BoundedCache(compute_packed_counts).__getitem__
        for texts in batches:
            totals = [sum(map(lookup, text.as_py().split())) for text in texts]
            fields = [
                [(total >> i * _COUNT_BITS) % (1 << _COUNT_BITS) for total in totals]
                for i in range(3)
            ]
            yield pa.StructArray.from_arrays(
                [pa.array(field, pa.int64()) for field in fields], _COUNT_COLUMNS
            )

    return documents.withColumn(output_col, word_piece_counts(text_or_empty()))
