"""Prefilter documents that provably have no match, before any full shingle set is shuffled.

At a 90% threshold, at most 10% of a matching document's shingles can be unique to it. To prove that a document exceeds
this limit, it is enough to check the shingles in a fixed part of the hash range, since every other document containing
them emits them too. Documents that cannot be ruled out stay in the join, so the filter has no false negatives.

Shingles are shuffled in binary packs, one per document chunk and bucket, at six bytes per shingle. They are
deduplicated within each chunk, so frequent shingles do not skew a bucket. The bucket count scales with the corpus and a
task loads one bucket at a time, so task memory is independent of the session's partition count.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, octet_length, xxhash64

from riskloom.llm.batches import (
    find_equal_runs,
    iter_with_memory_release,
    slice_by_size,
)
from riskloom.llm.frames import store, text_or_empty
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.jaccard.sets import build_shingle_sets
from riskloom.runtime import get_shuffle_partitions
from riskloom.sources.files import scratch_folder

BUCKET_BYTES = 32 << 20

# Fraction of the hash range to check, on top of the fraction of shingles that may be unique to a matching document.
_EXTRA_PREFIX_FRACTION = 0.2
_CHUNK_BYTES = 4 << 20
_ROW_BYTES = 128
_MULTIPLE_OWNERS = np.iinfo(np.uint16).max
_CHUNK_SCHEMA = (
    "documents array<struct<row: bigint, doc_id: bigint, text_hash: bigint, digest: binary, n_shingles: bigint, "
    "must_share: bigint>>, packs array<struct<bucket: int, first_row: bigint, shingles: binary, holders: binary>>"
)


def profile_documents(
    documents: DataFrame, similarity: SimilarityConfig, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the shingle set's ``digest``, ``n_shingles`` and ``may_link`` per input row.

    Uses at least one bucket per ``bucket_bytes`` of text.
    """
    spark = documents.sparkSession
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = num_partitions * (1 + text_bytes // (num_partitions * bucket_bytes))

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row = TaskContext.get().partitionId() << 33
        for batch in iter_with_memory_release(batches):
            for start, stop in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, _CHUNK_BYTES
            ):
                yield _profile_chunk(
                    batch[start:stop], first_row, similarity, num_buckets
                )
                first_row += stop - start

    text_hash = xxhash64("text").alias("text_hash")
    texts = documents.select(
        col("doc_id").cast("long"), text_hash, text_or_empty().alias("text")
    )
    with scratch_folder(spark) as temp_dir:
        chunk_profiles = texts.mapInArrow(profile_partition, _CHUNK_SCHEMA)
        chunk_profiles.write.option("parquet.enable.dictionary", False).parquet(
            f"{temp_dir}/chunks"
        )
        chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(f"{temp_dir}/chunks")
        packs = (
            chunks.select(inline("packs"))
            .repartitionById(num_partitions, "bucket")
            .sortWithinPartitions("bucket")
        )
        shared_counts = (
            packs.mapInArrow(_find_shared_shingles, "row bigint").groupBy("row").count()
        )
        may_link = (col("n_shingles") > 0) & (
            coalesce("count", lit(0)) >= col("must_share")
        )
        profiles = chunks.select(inline("documents")).join(shared_counts, "row", "left")
        return store(
            profiles.select(
                "doc_id",
                "text_hash",
                "digest",
                "n_shingles",
                may_link.alias("may_link"),
            ),
            48,
        )


def _profile_chunk(
    chunk: pa.RecordBatch,
    first_row: int,
    similarity: SimilarityConfig,
    num_buckets: int,
) -> pa.RecordBatch:
    """Return a single row containing the chunk's document profiles and shingle packs.

    ``must_share`` is how many of a document's emitted shingles must also appear in other chunks for it to match.
    """
    sets = build_shingle_sets(chunk["text"], similarity.width)
    in_prefix = sets.values >> 56 & 255 < 256 * (
        similarity.radius + _EXTRA_PREFIX_FRACTION
    )
    values = sets.values[in_prefix]
    owners = sets.owners[in_prefix]
    keys = (values >> 32 & 0xFFFFFF) % num_buckets << 32 | values & 0xFFFFFFFF
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    key_owners = np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS).astype(
        np.uint16
    )
    local_unique_counts = np.bincount(key_owners[counts == 1], minlength=len(sets))
    documents = {
        "row": first_row + np.arange(len(sets)),
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "digest": pa.array(sets.digests(), pa.binary()),
        "n_shingles": sets.sizes,
        "must_share": local_unique_counts
        - sets.sizes * (100 - similarity.percent) // 100,
    }
    spans = [slice(*span) for span in find_equal_runs(keys >> 32)]
    packs = {
        "bucket": pa.array([keys[span.start] >> 32 for span in spans], pa.int32()),
        "first_row": np.full(len(spans), first_row),
        "shingles": pa.array(
            [keys[span].astype(np.uint32).tobytes() for span in spans], pa.binary()
        ),
        "holders": pa.array(
            [key_owners[span].tobytes() for span in spans], pa.binary()
        ),
    }
    structs = [
        pa.record_batch(columns).to_struct_array() for columns in (documents, packs)
    ]
    return pa.record_batch(
        [pa.ListArray.from_arrays([0, len(rows)], rows) for rows in structs],
        ["documents", "packs"],
    )


def _find_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the owning row ID of each shingle that another chunk also emitted. Packs must be sorted by bucket."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in find_equal_runs(batch["bucket"].to_numpy())
    )
    for _, bucket_batches in iter_with_memory_release(
        groupby(runs, lambda run: run["bucket"][0].as_py())
    ):
        yield pa.record_batch([_rows_with_shared_shingles(bucket_batches)], ["row"])


def _rows_with_shared_shingles(bucket_batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    shingles, row_ids = [], []
    for packs in bucket_batches:
        owners = np.frombuffer(b"".join(packs["holders"].to_pylist()), np.uint16)
        first_rows = np.repeat(
            packs["first_row"].to_numpy(),
            pc.binary_length(packs["holders"]).to_numpy() // 2,
        )
        row_ids.append(np.where(owners == _MULTIPLE_OWNERS, -1, first_rows + owners))
        shingles.append(
            np.frombuffer(b"".join(packs["shingles"].to_pylist()), np.uint32)
        )
    # Store each shingle's index in the low 32 bits, so a plain sort groups duplicates without a hash table.
    sort_keys = np.concatenate(shingles).astype(np.int64) << 32
    sort_keys |= np.arange(len(sort_keys))
    sort_keys.sort()
    equals_next = np.diff(sort_keys >> 32) == 0
    matches = np.concatenate(row_ids)[
        sort_keys[np.append(equals_next, False) | np.append(False, equals_next)]
        & 0xFFFFFFFF
    ]
    return matches[matches >= 0]
