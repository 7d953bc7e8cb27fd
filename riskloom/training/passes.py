"""Aggregation for one pass of an iterative fit: each partition computes bounded-size statistics, and Spark sums them.

A pass serves many fits at once, such as all folds of all trials, so they share the scan and the per-job overhead.
Statistics have integer keys, and each key is merged independently.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark import RDD

from riskloom.training.blocks import Block

# A plain tuple of numbers and NumPy arrays. Instances of this package's classes cannot be returned from the executors.
Statistics = tuple
KeyedStatistics = Iterable[tuple[int, Statistics]]

FAN_IN = 16
COLLECTED_BYTES = 16 << 20

# A fit runs thousands of passes, so above this partition count each may collect only a fraction of COLLECTED_BYTES.
FEW_PARTITIONS = 8
_SHARE_FROM_MANY = 1 / 32

_BYTES_PER_TASK = 32 << 20
_OBJECTS_WORTH_FREEZING = 20_000


def add_up(*parts: Statistics) -> Statistics:
    """Sum statistics element-wise."""
    return tuple(sum(others, first) for first, *others in zip(*parts))


def aggregate_blocks(
    blocks: RDD,
    measure: Callable[[Iterator[Block]], KeyedStatistics],
    sizes: Sequence[float],
) -> dict[int, Statistics]:
    """Sum the statistics that ``measure`` yields by key, across all blocks. See :func:`merge_partitions`."""
    return merge_partitions(
        blocks,
        lambda items: merge_by_key(measure(map(Block._make, items)), add_up),
        sizes,
        add_up,
    )


def merge_by_key(
    keyed_statistics: KeyedStatistics, merge: Callable[..., Statistics]
) -> KeyedStatistics:
    """Merge statistics that share a key, returning one entry per key."""
    totals = {}
    for key, statistics in keyed_statistics:
        totals[key] = merge(totals[key], statistics) if key in totals else statistics
    return totals.items()


def merge_partitions(
    items: RDD,
    measure: Callable[[Iterator], KeyedStatistics],
    sizes: Sequence[float],
    merge: Callable[..., Statistics],
    finish: Callable[[int, Statistics], Any] = lambda key, statistics: statistics,
    collectable: bool = True,
) -> dict[int, Any]:
    """Merge each key's statistics across partitions and apply ``finish`` to the result.

    ``measure`` must yield each key at most once per partition. Statistics are shuffled by key and tree-reduced
    ``FAN_IN`` at a time, and only the output of ``finish`` is returned to the driver. ``sizes`` gives each key's
    maximum bytes per partition; if the total is small, the statistics are collected and merged on the driver instead.
    Merging follows partition order, so sums are bitwise reproducible. Set ``collectable`` to false when ``finish`` is
    the expensive step, so that it always runs on the executors and uses all their cores.
    """
    fan_in = FAN_IN
    num_partitions = items.getNumPartitions()
    partition_bytes = sum(sizes)

    def aggregate_partition(partition_id: int, partition: Iterator) -> Iterator[tuple]:
        _freeze_imports_for_gc()
        return (
            ((key, partition_id), statistics) for key, statistics in measure(partition)
        )

    def merge_adjacent(sorted_partials: Iterable[tuple]) -> Iterator[tuple]:
        for group_key, parts in groupby(
            sorted_partials, lambda part: (part[0][0], part[0][1] // fan_in)
        ):
            yield group_key, merge(*map(itemgetter(1), parts))

    def finalize_results(merged: Iterable[tuple]) -> Iterator[tuple]:
        return ((key, finish(key, statistics)) for (key, _), statistics in merged)

    partials = items.mapPartitionsWithIndex(aggregate_partition)
    if collectable and num_partitions * partition_bytes <= COLLECTED_BYTES * (
        1 if num_partitions <= FEW_PARTITIONS else _SHARE_FROM_MANY
    ):
        merged = sorted(partials.collect(), key=itemgetter(0))
        for _ in _counts_per_merge_step(num_partitions):
            merged = merge_adjacent(merged)
        return dict(finalize_results(merged))
    cores = items.context.defaultParallelism
    for count in _counts_per_merge_step(num_partitions):
        target_tasks = max(
            cores // 2 if collectable else cores,
            math.ceil(count * partition_bytes / _BYTES_PER_TASK),
        )
        num_tasks = min(target_tasks, len(sizes) * math.ceil(count / fan_in))
        shuffled = partials.repartitionAndSortWithinPartitions(
            num_tasks, _make_partitioner(len(sizes), fan_in)
        )
        partials = shuffled.mapPartitions(merge_adjacent)
    results_rdd = partials.mapPartitions(finalize_results)
    results = dict(results_rdd.collect())
    if num_partitions * partition_bytes > _BYTES_PER_TASK:
        # Otherwise shuffle files from many passes would accumulate until the next garbage collection.
        results_rdd.cleanShuffleDependencies()
    return results


def _counts_per_merge_step(num_partials: int) -> Iterator[int]:
    """Yield the number of partial aggregates per key before each step of the tree reduction."""
    yield num_partials
    while (num_partials := math.ceil(num_partials / FAN_IN)) > 1:
        yield num_partials


def _make_partitioner(num_keys: int, fan_in: int) -> Callable[[tuple[int, int]], int]:
    """Return a partition function that numbers a step's merge groups consecutively, to distribute them evenly."""
    return lambda key: key[0] + num_keys * (key[1] // fan_in)


def _freeze_imports_for_gc() -> None:
    """Freeze existing objects, mostly from imported modules, so that the garbage collector skips them.

    A Python worker runs garbage collection after every task, and traversing all imported modules takes longer than a
    short pass. Even counting the frozen objects would be too slow, so the check counts the unfrozen ones.
    """
    if len(gc.get_objects()) > _OBJECTS_WORTH_FREEZING:
        gc.freeze()
