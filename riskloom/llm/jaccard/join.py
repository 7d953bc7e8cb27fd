"""Group near-duplicate documents using an exact metric-space similarity join.

1. :mod:`.screen` filters out documents that cannot match, and identical shingle sets are deduplicated into one node.
2. :mod:`.regions` assigns nodes to pivots, and splits regions into Voronoi cells until each fits in a task.
3. :mod:`.metric` continues partitioning recursively within each task and compares pairs in the leaf cells.
4. :mod:`.components` merges the results from all regions into connected components.

Shingles are compared by their 64-bit hashes. Nothing else is approximated, and no group or list is truncated.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    xxhash64,
)

from riskloom.functions.columns import named
from riskloom.llm.batches import iter_with_memory_release, iter_text_chunks
from riskloom.llm.frames import MaterializedTable, join_side, store, unique_column_name
from riskloom.llm.jaccard.components import connected_components
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.jaccard.regions import assign_initial_regions, join_regions
from riskloom.llm.jaccard.screen import profile_documents
from riskloom.llm.jaccard.sets import build_shingle_sets
from riskloom.llm.lookups import LookupTable

TASK_CAPACITY = 1024

_CHUNK_BYTES = 4 << 20


def find_similarity_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    capacity: int = TASK_CAPACITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and ``n_links`` counts the
    other rows that it matches directly. The threshold is inclusive. Null, empty and blank texts never match. Duplicate
    rows are treated like any other copies. Rows with a null id can match, but ``component_id`` is null only if every
    id in the component is null. Texts are not truncated, other columns are ignored, and empty input gives an empty
    result. ``capacity``, the number of sets joined per task, does not affect the result.
    """
    profiles = profile_documents(documents, config)
    singletons = profiles.filter(~col("may_link")).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    members = _assign_components(documents, profiles, config, capacity).withColumn(
        "component_id", col("first.doc_id")
    )
    columns = ["doc_id", "n_shingles", "component_id", "n_links"]
    return members.select(*columns).unionByName(singletons.select(*columns))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    capacity: int = TASK_CAPACITY,
) -> DataFrame:
    """Keep one row per component of :func:`find_similarity_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    members = _assign_components(
        documents, profile_documents(documents, config), config, capacity
    )
    key_counts = members.groupBy(
        struct("doc_id", "text_hash").alias("identity"), "first"
    ).count()
    is_canonical = col("identity") == struct("first.doc_id", "first.text_hash")
    key_col = unique_column_name(documents, "identity")
    tied_col = unique_column_name(documents, "tied")
    duplicate_keys = (
        key_counts.filter(~is_canonical | (col("count") > 1))
        .select("identity", is_canonical)
        .toDF(key_col, tied_col)
    )
    duplicate_lookup = LookupTable(
        MaterializedTable.of(duplicate_keys, 48, ties=count_if(tied_col)), key_col
    )

    unique_rows = duplicate_lookup.join(documents, _identity(), "left_anti")
    if not duplicate_lookup.table.measures["ties"]:
        return unique_rows
    row = struct(*map(named, documents.columns))
    tied_rows = duplicate_lookup.join(documents, _identity()).filter(tied_col)
    deduplicated = tied_rows.groupBy(_identity().alias(key_col)).agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _identity() -> Column:
    """Return the ``(doc_id, text_hash)`` key that joins a profile back to its source row."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def _assign_components(
    documents: DataFrame, profiles: DataFrame, config: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return the candidate profiles, each with its ``n_links`` and its component's canonical row as ``first``."""
    candidates = profiles.filter("may_link")
    canonical_row = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    ).alias("first")
    distinct_sets = candidates.groupBy("digest").agg(
        count("*").alias("copies"), canonical_row
    )
    distinct_sets = MaterializedTable.of(
        distinct_sets.withColumn("node", monotonically_increasing_id()), 64
    )
    nodes = _shingle_distinct_sets(documents, distinct_sets, config)

    matches = store(
        join_regions(assign_initial_regions(nodes, config), config, capacity), 24
    )
    node_attributes = distinct_sets.rows.withColumn("links", col("copies") - 1)
    for df in (
        matches.select("node", "links"),
        connected_components(matches.select("node", "root")),
    ):
        node_attributes = node_attributes.unionByName(df, allowMissingColumns=True)
    aggregated = node_attributes.groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("digest", "first", "root")),
        F.sum("links").alias("n_links"),
    )
    with_roots = store(
        aggregated.select(
            "digest", "first", coalesce("root", "node").alias("root"), "n_links"
        ),
        64,
    )
    canonical_rows = join_side(
        with_roots.groupBy("root").agg(F.min("first").alias("first")), 56
    )
    return candidates.join(
        join_side(
            with_roots.drop("first").join(canonical_rows, "root").drop("root"), 80
        ),
        "digest",
    )


def _shingle_distinct_sets(
    documents: DataFrame, distinct_sets: MaterializedTable, config: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``copies`` and ``shingles`` for each distinct set, using the text of its canonical row."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            chunks = iter_text_chunks(batch["text"], _CHUNK_BYTES)
            if sets := [
                build_shingle_sets(texts, config.width).to_arrow() for texts in chunks
            ]:
                yield batch.drop_columns("text").append_column(
                    "shingles", pa.concat_arrays(sets)
                )

    canonical_keys = distinct_sets.rows.select(
        struct("first.doc_id", "first.text_hash").alias("identity"), "node", "copies"
    )
    canonical_docs = LookupTable(
        replace(distinct_sets, rows=canonical_keys), "identity"
    ).join(documents.select("doc_id", "text"), _identity())
    schema = "node bigint, copies bigint, shingles array<bigint>"
    row_bytes = 8 * size("shingles")
    nodes = MaterializedTable.of(
        canonical_docs.select("node", "copies", "text").mapInArrow(
            shingle_batches, schema
        ),
        row_bytes,
    )
    # A node is duplicated only if its canonical row repeats with the same id and text. Otherwise, skip the shuffle.
    return (
        nodes.rows
        if nodes.count == distinct_sets.count
        else store(nodes.rows.dropDuplicates(["node"]), row_bytes)
    )
