"""Partition the metric space into task-sized regions and run a similarity self-join within each.

A *placement* assigns one set to one region: ``region``, ``node``, ``copies``, ``shingles`` and ``marks``. Pairs of
placements that share a mark are skipped, because they are handled in another region.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.llm.frames import MaterializedTable, join_side, store
from riskloom.llm.jaccard import metric
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.jaccard.sets import Sets
from riskloom.runtime import get_shuffle_partitions, union_all

_PLACEMENT_COLUMNS = ["region", "node", "copies", "shingles", "marks"]

# A set uses one slot of a task's capacity per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024

# Node IDs are non-negative, so negative values are safe as marks. The guest mark is decremented at each split level.
_CORE_MARK = -1
_FIRST_BLOCK_MARK = -2
_SECOND_BLOCK_MARK = -3
_FIRST_GUEST_MARK = -4


def assign_initial_regions(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to first-level pivot regions using prefix filtering.

    Random pivots would not work here: nearly every document is at distance 1 from all of them, so every window would
    contain the whole corpus. Instead, each shared shingle's pivot is the lowest node containing it, and a set is
    assigned to the pivots of its rarest shingles. The prefix is one shingle longer than the number a match could be
    missing, so two linked sets always share a pivot. Each placement is marked with the set's lower pivots, so a pair
    is joined only at its lowest common pivot.
    """
    postings = nodes.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("pivot")
    )
    candidates = postings.join(
        join_side(shingle_stats.filter(col("holders") > 1), 32), "shingle"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("pivot")
    )
    pivots = (
        candidates.groupBy("node", "size", "holders", "pivot")
        .count()
        .withColumn("as_common", F.sum("count").over(frequency_window))
        .filter(100 * col("as_common") >= similarity.percent * col("size"))
        .groupBy("node")
        .agg(sort_array(collect_set("pivot")).alias("pivots"))
    )
    placements = nodes.join(join_side(pivots, 32 + 8 * F.size("pivots")), "node")
    placements = placements.select("*", posexplode("pivots").alias("earlier", "region"))
    return placements.withColumn("marks", F.slice("pivots", 1, col("earlier"))).select(
        *_PLACEMENT_COLUMNS
    )


def join_regions(
    placements: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return rows of ``node``, a connected ``root`` and a partial ``links`` count, without emitting all pairs.

    A region of up to ``capacity`` sets is joined in a single task. Larger regions are recursively split into Voronoi
    cells. A region that pivots cannot split is a dense cluster of near-duplicates: its core is linked without pairwise
    comparison, and the rest is compared in tiles.
    """
    task_dfs, link_dfs = [], []
    for guest_mark in count(_FIRST_GUEST_MARK, -1):
        sizes = placements.groupBy("region").agg(
            ceil(F.sum(_required_slots()) / capacity).alias("blocks")
        )
        oversized = MaterializedTable.of(sizes.filter(col("blocks") > 1), 24)
        if not oversized.count:
            task_dfs.append(placements)
            break
        task_dfs.append(placements.join(oversized.join_side, "region", "left_anti"))
        assigned = store(
            _assign_cells(placements.join(oversized.join_side, "region"), similarity),
            8 * F.size("shingles"),
        )
        summaries = MaterializedTable.of(
            _summarise_regions(assigned), 40, splitting=count_if("splits")
        )
        with_summary = assigned.join(summaries.join_side, "region")
        if summaries.measures["splitting"] < summaries.count:
            dense_regions = with_summary.filter(~col("splits"))
            link_dfs.append(_core_links(dense_regions))
            task_dfs.append(_tile_dense_regions(dense_regions, capacity))
        if not summaries.measures["splitting"]:
            break
        placements = _explode_cells(with_summary.filter("splits"), guest_mark)

    def join_region(region: pa.Table) -> pa.Table:
        return _join_region_locally(region, similarity)

    partitioned = union_all(task_dfs).repartition(
        get_shuffle_partitions(placements.sparkSession), "region"
    )
    link_dfs.append(
        partitioned.groupBy("region").applyInArrow(
            join_region, "node bigint, root bigint, links bigint"
        )
    )
    return union_all(link_dfs)


def _required_slots() -> Column:
    return ceil(F.size("shingles") / _SHINGLES_PER_SLOT)


def _draw(num_buckets: Column | int) -> Column:
    """Hash each (node, region) pair to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64("node", "region"), lit(num_buckets))


def _append_mark_if(condition: Column, mark: int) -> Column:
    return when(condition, array_append("marks", mark)).otherwise(col("marks"))


def _assign_cells(oversized: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each set's ``home`` cell, all its ``cells`` and whether it is in the ``core`` around the first pivot.

    Regions are processed in blocks. All blocks of a region receive the same small sample, so they select the same
    pivots.
    """

    def assign_block_cells(block: pa.Table, sample: pa.Table) -> pa.Table:
        pivots = metric.choose_pivots(
            Sets.from_arrow(sample.sort_by("slot")["sampled"]), similarity.radius
        )
        distances = metric.jaccard_distances(Sets.from_arrow(block["shingles"]), pivots)
        home, cell_mask = metric.place(distances, similarity.radius)
        new_columns = {
            "home": home,
            "cells": Sets.of([np.flatnonzero(row) for row in cell_mask]).to_arrow(),
            "core": metric.is_in_core(distances[:, 0], similarity.radius)
            & (Sets.from_arrow(block["marks"]).sizes == 0),
        }
        return pa.table(
            {name: block[name] for name in _PLACEMENT_COLUMNS} | new_columns
        )

    samples = (
        oversized.groupBy(
            col("region").alias("sampled_region"),
            "blocks",
            _draw(metric.NUM_PIVOTS).alias("slot"),
        )
        .agg(min_by("shingles", struct(xxhash64("node"), "node")).alias("sampled"))
        .withColumn("sampled_for", explode(sequence(lit(0), col("blocks") - 1)))
        .drop("blocks")
    )
    blocks = oversized.select(*_PLACEMENT_COLUMNS, _draw(col("blocks")).alias("block"))
    cogrouped = blocks.groupBy("region", "block").cogroup(
        samples.groupBy("sampled_region", "sampled_for")
    )
    new_fields = StructType.fromDDL("home bigint, cells array<bigint>, core boolean")
    return cogrouped.applyInArrow(
        assign_block_cells, StructType([*blocks.drop("block").schema, *new_fields])
    )


def _summarise_regions(assigned: DataFrame) -> DataFrame:
    """Return, per region, whether splitting saves work (``splits``) and its core's lowest node and document count."""
    cell_sizes = [
        count_if(array_contains("cells", cell)) for cell in range(metric.NUM_PIVOTS)
    ]
    return assigned.groupBy("region").agg(
        metric.should_split(
            F.count("*"), sum(F.pow(size, 2) for size in cell_sizes)
        ).alias("splits"),
        F.min(when(col("core"), col("node"))).alias("core_root"),
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
    )


def _explode_cells(assigned: DataFrame, guest_mark: int) -> DataFrame:
    updates = {
        "region": xxhash64("region", "cell"),
        "marks": _append_mark_if(col("cell") != col("home"), guest_mark),
    }
    return (
        assigned.withColumn("cell", explode("cells"))
        .withColumns(updates)
        .select(*_PLACEMENT_COLUMNS)
    )


def _core_links(dense_regions: DataFrame) -> DataFrame:
    link_count = col("core_copies") - col("copies")
    return dense_regions.filter("core").select(
        "node", col("core_root").alias("root"), link_count.alias("links")
    )


def _tile_dense_regions(dense_regions: DataFrame, capacity: int) -> DataFrame:
    """Split each dense region into half-capacity blocks and create a region per block pair that needs comparing.

    Sets with the region's most frequent mark, usually the core mark, go into separate "settled" blocks. Two settled
    blocks need no tile, so the cost scales with the number of remaining sets rather than quadratically with the size
    of the region.
    """
    marked = dense_regions.withColumn(
        "marks", _append_mark_if(col("core"), _CORE_MARK)
    ).select(*_PLACEMENT_COLUMNS)
    slots_per_mark = (
        marked.select(
            "region",
            _required_slots().alias("places"),
            explode(array_append("marks", None)).alias("mark"),
        )
        .groupBy("region", "mark")
        .agg(F.sum("places").alias("places"))
    )
    top_mark = F.max(when(col("mark").isNotNull(), struct("places", "mark")))
    settled_slots = coalesce(top_mark["places"], lit(0))
    layout = slots_per_mark.groupBy("region").agg(
        top_mark["mark"].alias("common_mark"),
        ceil(2 * (F.max("places") - settled_slots) / capacity).alias("open_blocks"),
        ceil(2 * settled_slots / capacity).alias("settled_blocks"),
    )
    block = col("block")
    partner = col("partner")
    open_blocks = col("open_blocks")
    is_settled = array_contains("marks", col("common_mark"))
    block_id = when(is_settled, open_blocks + _draw(col("settled_blocks"))).otherwise(
        _draw(open_blocks)
    )
    num_partners = when(is_settled, open_blocks).otherwise(
        open_blocks + col("settled_blocks")
    )
    return (
        marked.join(join_side(layout.filter(open_blocks > 0), 40), "region")
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("marks", _append_mark_if(block < partner, _FIRST_BLOCK_MARK))
        .withColumn("marks", _append_mark_if(block > partner, _SECOND_BLOCK_MARK))
        .withColumn(
            "region",
            xxhash64("region", least(block, partner), greatest(block, partner)),
        )
        .select(*_PLACEMENT_COLUMNS)
    )


def _join_region_locally(region: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Self-join one region in memory and label its connected components.

    Each component's root is its lowest node, so a component contained in a single region needs no later merging.
    """
    region = region.sort_by("node")
    nodes = region["node"].to_numpy()
    copies = region["copies"].to_numpy()
    pairs = metric.join_recursively(
        Sets.from_arrow(region["shingles"]),
        Sets.from_arrow(region["marks"]),
        similarity,
    )
    left, right = np.concatenate(
        [np.empty((2, 0), np.int64), *map(np.stack, pairs)], axis=1
    )
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[metric.label_components(len(nodes), left, right)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
