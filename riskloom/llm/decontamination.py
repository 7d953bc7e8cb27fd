"""Detect benchmark contamination in documents, tolerating changes in case and punctuation and small edits.

If a passage of ``m`` characters occurs with at most ``k`` edits, then at least ``m + 1 - q * (k + 1)`` of its
q-grams are preserved, all within ``k + 1`` adjacent diagonals (the q-gram lemma). Shared q-grams are therefore counted
in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006). In each band that meets this threshold, a
sliding-window count of shorter q-grams selects candidate start offsets in the item, and only those are aligned. The
filters are lossless: every match within the edit budget is found, wherever the passage lies in its item.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, product

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.batches import (
    BoundedCache,
    sizes_to_offsets,
    ranges,
    iter_with_memory_release,
    slice_by_size,
    iter_text_chunks,
)
from riskloom.llm.frames import MaterializedTable, unique_column_name, text_or_empty
from riskloom.llm.lookups import LookupTable
from riskloom.runtime import BROADCAST_BYTES, checkpoint, union_all

_SPACE = ord(" ")
_CHUNK_BYTES = 1 << 20
_SEGMENT_BYTES = 16 << 20
_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 1 << 9
_START_BATCH_SIZE = 1 << 11
_LEAKS_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("short", pa.bool_())])
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item. Lengths refer to the normalised text.

    An item matches if any passage of at least ``passage_chars`` characters occurs with at most ``error_rate`` edits
    per character. Shorter items must match in full. Items shorter than ``min_chars`` could match by chance, so they
    are searched with a word boundary on each side and flagged. Q-grams have ``q`` characters, or fewer if the allowed
    edits could otherwise alter every q-gram in a passage.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 80
    min_chars: int = 24

    def __post_init__(self):
        if not (
            0 <= self.error_rate * self.q < 1
            and 0 < self.q <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "need error_rate * q < 1 and q <= min_chars <= passage_chars"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return (np.asarray(lengths) * self.error_rate + 1e-9).astype(np.int64)

    @property
    def longest(self) -> int:
        """Maximum passage length to check. If a longer passage is within its edit budget, so is one of its halves."""
        return 2 * self.passage_chars - 1

    def gram_size(self, length: int) -> int:
        """Return the largest q-gram size that guarantees an intact q-gram in any passage of an item of this length."""
        sizes = (
            np.arange(self.passage_chars, self.longest + 1)
            if length >= self.passage_chars
            else np.array([length])
        )
        return min(self.q, int(np.min(sizes // (self.edit_budget(sizes) + 1))))

    def pieces(self, item: np.ndarray) -> list[np.ndarray]:
        """Split an item into bounded-size pieces that overlap enough for every candidate passage to fit in one."""
        if len(item) < self.min_chars:
            return [np.pad(item, 1, constant_values=_SPACE)] if len(item) else []
        starts = range(0, max(len(item) - self.longest, 1), 3 * self.longest)
        return [item[start : start + 4 * self.longest] for start in starts]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2 << 20,
    output: str = "leaks",
    scan_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``benchmark`` items found anywhere in each ``text``, as a sorted array of ``(item_id, edits, short)``.

    Both sides are lower-cased, and each run of non-alphanumeric characters is collapsed to one space. Texts that are
    null or empty after normalisation never match, on either side. ``edits`` is the minimum edit distance over the
    matching passages, and ``short`` flags items that may match by chance. Items with the same id, including null, are
    reported once, and flagged as short only if all matching items are short. All rows are preserved, including
    duplicates, as are all columns except an existing ``output`` column, which is replaced. Either input may be empty.

    The benchmark is split into compressed blocks of about ``block_chars`` characters. Each task normalises its texts
    once and searches them with one block's index at a time, so the search is a projection in a single scan. If the
    blocks exceed ``scan_bytes``, they are split into groups with one scan each, and the matches are joined back.
    """
    block_groups = _group_blocks_by_size(
        _serialize_benchmark_blocks(benchmark, block_chars), scan_bytes
    )
    first = next(block_groups)
    second = next(block_groups, None)
    if second is None:
        return documents.withColumn(output, _search_blocks(first, config))

    digest_col = unique_column_name(documents, f"{output}_digest")
    leaks_col = unique_column_name(documents, f"{output}_found")

    def scan(blocks: Sequence[bytes]) -> DataFrame:
        return checkpoint(
            documents.select(
                md5("text").alias(digest_col), inline(_search_blocks(blocks, config))
            )
        )

    best = F.min(struct("short", "edits")).alias("best")
    leak = struct("item_id", "best.edits", "best.short")
    best_matches = (
        union_all(map(scan, chain([first, second], block_groups)))
        .groupBy(digest_col, "item_id")
        .agg(best)
    )
    leaks_by_digest = best_matches.groupBy(digest_col).agg(
        sort_array(collect_list(leak)).alias(leaks_col)
    )
    joined = LookupTable(
        MaterializedTable.of(leaks_by_digest, 48 + 32 * F.size(leaks_col)), digest_col
    ).join(documents, md5("text"), "left")
    return joined.withColumn(output, coalesce(leaks_col, array())).drop(leaks_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    include_short_items: bool = False,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, ignoring short items by default. Columns are unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    is_contaminated = exists(
        leaks_col, lambda leak: ~leak.short | lit(include_short_items)
    )
    return (
        find_leaks(documents, benchmark, config, output=leaks_col)
        .filter(~is_contaminated)
        .drop(leaks_col)
    )


class QGramIndex:
    """Hash index of the q-grams in a block of benchmark pieces. Collisions only add candidate bands to verify."""

    def __init__(self, pieces: Sequence[np.ndarray], config: MatchConfig, q: int):
        self.matching = config
        self.q = q
        self.short_q = (q + 1) // 2
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.characters = np.concatenate([np.empty(0, np.uint32), *pieces])
        self.shortest = np.minimum(self.lengths, config.passage_chars)
        self.budgets = config.edit_budget(np.minimum(self.lengths, config.longest))
        sizes = np.arange(config.longest + 1)
        min_shared_grams = sizes + 1 - self.q * (config.edit_budget(sizes) + 1)
        min_shared_grams[config.passage_chars] = min_shared_grams[
            config.passage_chars :
        ].min()
        self.needed = min_shared_grams[self.shortest]
        self.margin = 8 * config.longest
        self.short_grams = self._short_grams(self.characters)

        counts = self.lengths - self.q + 1
        hashes = _hash_qgrams(self.characters, self.q)[ranges(self.starts, counts)]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
        self.offset = ranges(np.zeros_like(counts), counts).astype(np.int32)[order]
        self.slot_bits = min(len(hashes).bit_length() + 5, 23)
        self.slots = self.occupied = None

    def search(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text, piece, edits)`` matches, including the best, in normalised texts delimited by ``offsets``."""
        short_grams = self._short_grams(characters)
        for bands in self._promising_bands(characters, offsets):
            best_starts = np.full(bands.shape[1], -1)
            for batch in _batch_slices(bands.shape[1], _BAND_BATCH_SIZE):
                band, start, missing_counts = self._possible_starts(
                    short_grams, bands[:, batch]
                )
                order = np.argsort(missing_counts)
                band, first = np.unique(band[order], return_index=True)
                best_starts[batch][band] = start[order][first]
            bands = bands[:, best_starts >= 0]
            best_starts = best_starts[best_starts >= 0]

            # An exact match cannot be improved on, so skip the remaining starts of any band that has one.
            edits = self._fewest_edits(characters, offsets, bands, best_starts)
            yield from np.vstack([bands[:2], edits]).T[edits == 0].tolist()
            bands = bands[:, edits != 0]
            for batch in _batch_slices(bands.shape[1], _BAND_BATCH_SIZE):
                band, start, _ = self._possible_starts(short_grams, bands[:, batch])
                candidates = bands[:, batch][:, band]
                edits = self._fewest_edits(characters, offsets, candidates, start)
                yield from np.unique(
                    np.vstack([candidates[:2], edits]).T[edits >= 0], axis=0
                ).tolist()

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and index entries with equal q-gram hashes, in overlapping batches of bounded size."""
        shift = np.uint32(32 - self.slot_bits)
        if self.slots is None:
            sizes = np.bincount(self.hashes >> shift, minlength=1 << self.slot_bits)
            self.slots, self.occupied = (
                sizes_to_offsets(sizes).astype(np.int32),
                sizes > 0,
            )
        hashes = _hash_qgrams(characters, self.q)
        positions = np.flatnonzero(self.occupied[hashes >> shift])
        slots = hashes[positions] >> shift
        slot_starts = self.slots[slots]
        sizes = self.slots[slots + 1] - slot_starts
        for start, stop in slice_by_size(sizes, _HIT_BATCH_SIZE):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self.margin)
            )
            position = np.repeat(positions[batch], sizes[batch])
            entry = ranges(slot_starts[batch], sizes[batch])
            is_match = hashes[position] == self.hashes[entry]
            yield position[is_match], entry[is_match]

    def _promising_bands(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the text, piece and lowest diagonal of the bands that meet the shared q-gram threshold.

        A bin spans ``k + 1`` diagonals and a band spans two adjacent bins, so every match lies within one band.
        Texts are separated by gaps so that no band counts q-grams from two texts.
        """
        gaps = (2 * np.arange(len(offsets)) + 1) * self.margin
        stride = offsets[-1] + gaps[-1]
        for position, entry in self._hits(characters):
            piece = self.piece[entry].astype(np.int64)
            diagonal = (
                position
                + np.repeat(gaps[:-1], np.diff(np.searchsorted(position, offsets)))
                - self.offset[entry]
            )
            bins, counts = np.unique(
                piece * stride + diagonal // (self.budgets[piece] + 1),
                return_counts=True,
            )
            band_counts = counts.copy()
            band_counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
            min_hits = self.needed[bins // stride]
            piece, bin_index = np.divmod(
                np.union1d(bins[band_counts >= min_hits], bins[counts >= min_hits] - 1),
                stride,
            )
            min_diagonal = bin_index * (self.budgets[piece] + 1)
            text = (
                np.searchsorted(
                    offsets + gaps - self.margin, min_diagonal, side="right"
                )
                - 1
            )
            yield np.stack([text, piece, min_diagonal - gaps[text]])

    def _short_grams(self, characters: np.ndarray) -> np.ndarray:
        """Hash the shorter q-grams, padding both ends by ``margin`` because bands may extend past the text."""
        return np.pad(
            (_hash_qgrams(characters, self.short_q) >> 16).astype(np.uint16),
            self.margin,
        )

    def _possible_starts(
        self, short_grams: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band, start and missing q-gram count of passages whose edit budget could explain the misses."""
        _, piece, diagonal = bands
        width = 2 * (self.budgets[piece].max() + 1)
        span = self.lengths[piece].max() + width
        piece_grams = sliding_window_view(self.short_grams, span)[
            self.starts[piece] + self.margin
        ].ravel()
        text_grams = sliding_window_view(short_grams, span)[
            diagonal + self.margin
        ].ravel()
        is_missing = np.ones(len(piece_grams), bool)
        for shift in range(width):
            is_missing[:-width] &= (
                piece_grams[:-width] != text_grams[shift : shift - width]
            )
        is_missing = is_missing.reshape(-1, span)

        max_miss_rate = self.short_q * self.matching.error_rate + 1e-6
        num_grams = self.shortest[piece] - self.short_q + 1
        candidates = np.flatnonzero(
            span - is_missing.sum(axis=1, dtype=np.int32)
            >= num_grams - max_miss_rate * self.shortest[piece]
        )
        positions = np.arange(span)
        cum_missing = np.zeros((len(candidates), span), np.int32)
        np.cumsum(
            is_missing[candidates, :-1], axis=1, dtype=np.int32, out=cum_missing[:, 1:]
        )
        excess = cum_missing - max_miss_rate * positions
        suffix_min = np.full((len(candidates), 2 * span), np.inf)
        np.minimum.accumulate(
            excess[:, ::-1], axis=1, out=suffix_min[:, span - 1 :: -1]
        )
        end_excess = sliding_window_view(suffix_min, span, axis=1)[
            np.arange(len(candidates)), num_grams[candidates]
        ]
        row, start = np.divmod(
            np.flatnonzero(end_excess - excess <= max_miss_rate * (self.short_q - 1)),
            span,
        )
        in_bounds = (
            start <= (self.lengths[piece] - self.shortest[piece])[candidates[row]]
        )
        row, start = row[in_bounds], start[in_bounds]
        return (
            candidates[row],
            start,
            cum_missing[row, start + num_grams[candidates[row]]]
            - cum_missing[row, start],
        )

    def _fewest_edits(
        self,
        characters: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance of a passage at each band's start, or -1 if none is within budget."""
        edits = np.empty(len(starts), np.int64)
        for batch in _batch_slices(len(starts), _START_BATCH_SIZE):
            edits[batch] = self._align(
                characters, offsets, bands[:, batch], starts[batch]
            )
        return edits

    def _align(
        self,
        characters: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances. They never decrease with length, so the first length within budget is best."""
        text, piece, diagonal = bands
        lengths = np.minimum(self.lengths[piece] - starts, self.matching.longest)
        width = 2 * (self.budgets[piece].max() + 1)
        budgets = self.matching.edit_budget(np.arange(lengths.max() + 1))
        positions = diagonal + starts + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= offsets[text]) & (positions < offsets[text + 1])
        text_chars = np.where(in_bounds, characters.take(positions, mode="clip"), 0)
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(piece)), np.int32)
        edits = np.full(len(piece), -1)
        passage_starts = self.starts[piece] + starts
        min_lengths = self.shortest[piece]
        max_edits = budgets[lengths]
        for row in range(lengths.max()):
            next_costs = costs + (
                text_chars[row : row + width]
                != self.characters.take(passage_starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            min_cost = costs.min(axis=0)
            if not (
                active := (edits < 0) & (row < lengths) & (min_cost <= max_edits)
            ).any():
                break
            edits = np.where(
                active & (row + 1 >= min_lengths) & (min_cost <= budgets[row + 1]),
                min_cost,
                edits,
            )
        return edits


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _serialize_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[bytes]:
    """Hash-partition the distinct items into blocks, and lazily collect each as a compressed Arrow IPC stream."""
    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        F.length("text") > 0
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    for block_id in range(num_blocks):
        table = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(table.combine_chunks())
        yield sink.getvalue().to_pybytes()


def _group_blocks_by_size(
    blocks: Iterable[bytes], max_bytes: int
) -> Iterator[list[bytes]]:
    """Group blocks up to ``max_bytes``. An oversized block gets its own group; empty input yields one empty group."""
    group = []
    for block in blocks:
        if group and sum(map(len, group)) + len(block) > max_bytes:
            yield group
            group = []
        group.append(block)
    yield group


def _build_indexes(
    block: bytes, config: MatchConfig, fold_table: np.ndarray
) -> list[tuple[bool, list, QGramIndex]]:
    """Group a block's pieces by short flag and q-gram size, and return ``(is_short, item_ids, index)`` per group."""
    table = pa.ipc.open_stream(block).read_all()
    characters, offsets = _normalise(table["text"].to_pylist(), fold_table)
    normalised = zip(table["item_id"].to_pylist(), np.split(characters, offsets[1:]))
    pieces = [
        (piece, item_id, len(item) - 1)
        for item_id, item in normalised
        for piece in config.pieces(item[:-1])
    ]
    groups = defaultdict(list)
    gram_size = cache(config.gram_size)
    # Each batch of bands is padded to its longest piece, so sort by length to minimise padding.
    for piece, item_id, length in sorted(pieces, key=lambda entry: len(entry[0])):
        groups[length < config.min_chars, gram_size(len(piece))].append(
            (item_id, piece)
        )
    return [
        (
            is_short,
            [item_id for item_id, _ in entries],
            QGramIndex([piece for _, piece in entries], config, q),
        )
        for (is_short, q), entries in groups.items()
    ]


def _search_blocks(blocks: Sequence[bytes], config: MatchConfig) -> Column:
    """Return a column of the items in ``blocks`` that match ``text``. Each task indexes only one block at a time."""
    fold_table = _build_case_fold_table()
    # With multiple blocks, the indexes are rebuilt for every segment of texts, so larger segments amortise the cost.
    segment_bytes = _SEGMENT_BYTES if len(blocks) > 1 else _CHUNK_BYTES

    def search_segment(
        segment: pa.Array, index_cache: BoundedCache
    ) -> list[list[tuple]]:
        chunks = [
            (_normalise(chunk.to_pylist(), fold_table), [{} for _ in range(len(chunk))])
            for chunk in iter_text_chunks(segment, _CHUNK_BYTES)
        ]
        for block in blocks:
            for (is_short, item_ids, index), (normalised, best) in product(
                index_cache[block], chunks
            ):
                for text, piece, edits in index.search(
                    *(_with_leading_spaces(*normalised) if is_short else normalised)
                ):
                    best[text][item_ids[piece]] = min(
                        (is_short, edits),
                        best[text].get(item_ids[piece], (is_short, edits)),
                    )
        matches_per_text = (matches for _, best in chunks for matches in best)
        return [
            [
                (item_id, edits, is_short)
                for item_id, (is_short, edits) in matches.items()
            ]
            for matches in matches_per_text
        ]

    @arrow_udf("array<struct<item_id: bigint, edits: int, short: boolean>>")
    def benchmark_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index_cache = BoundedCache(
            lambda block: _build_indexes(block, config, fold_table), capacity=1
        )
        for texts in iter_with_memory_release(batches):
            segments = iter_text_chunks(texts, segment_bytes)
            yield pa.array(
                [
                    leaks
                    for segment in segments
                    for leaks in search_segment(segment, index_cache)
                ],
                _LEAKS_TYPE,
            )

    return sort_array(benchmark_leaks(text_or_empty()))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps letters, marks and digits to lower case, and other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    word_chars = regex.findall(
        r"[\p{L}\p{M}\p{N}]", "".join(map(chr, range(len(table))))
    )
    table[[ord(character) for character in word_chars]] = [
        ord(character.lower()[0]) for character in word_chars
    ]
    return table


def _normalise(
    texts: Sequence[str], fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points, with one space after each word, and the text offsets."""
    folded = fold_table[
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    ]
    keep_mask = folded != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    sizes = np.add.reduceat(
        keep_mask,
        sizes_to_offsets([len(text) + 1 for text in texts])[:-1],
        dtype=np.int64,
    )
    return folded[keep_mask], sizes_to_offsets(sizes)


def _with_leading_spaces(
    characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each normalised text so that its first word also has a leading word boundary."""
    return np.insert(characters, offsets[:-1], _SPACE), offsets + np.arange(
        len(offsets)
    )


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += characters[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes
