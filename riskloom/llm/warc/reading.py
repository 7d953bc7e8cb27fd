"""Read normalised archives in parallel using their offset index."""

import gzip
import io
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.frames import join_side
from riskloom.llm.warc import storage
from riskloom.llm.warc.normalise import INDEX_SUFFIX
from riskloom.llm.warc.records import (
    PAGE_ID_FIELD,
    extract_payload,
    read_block,
    read_header,
)
from riskloom.runtime import checkpoint, get_shuffle_partitions
from riskloom.sources import files

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)
_BATCH_BYTES = 4 << 20


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url`` for each record."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json([folder] if files.exists(spark, folder) else [])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read only the records listed in ``index``, returning ``headers`` (keyed by lower-case name) and ``payload``.

    Large records are not truncated, duplicate index entries produce duplicate rows, and an empty index returns no rows.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive_name, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with storage.open_file(f"{folder}/{archive_name}") as archive:
                for entry in archive_entries:
                    member = io.BytesIO(
                        gzip.decompress(
                            archive.read_at(entry["length"], entry["offset"])
                        )
                    )
                    header = read_header(member)
                    block = b"".join(read_block(member, header))
                    records.append(
                        {
                            "headers": header.fields,
                            "payload": extract_payload(header, block),
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + member.tell()
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    sort_cols = ["archive", "offset"]
    partitioned = index.select(*sort_cols, "length").repartitionByRange(
        get_shuffle_partitions(index.sparkSession), *sort_cols
    )
    return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and SHA-256 are computed from the payload as read. A revisit record takes the size, digest and page ID (as
    ``refers_to``) of the response it references; all three are null if that response is not in ``records``.
    """
    headers = col("headers")
    payload_stats = struct(
        length("payload").cast("long").alias("size"),
        sha2("payload", 256).alias("digest"),
    )
    metadata = checkpoint(
        records.select(
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            payload_stats.alias("own"),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("wanted"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        metadata.where(is_revisit).select(col("wanted").alias("record_id")).distinct()
    )
    originals = (
        metadata.where(~is_revisit)
        .join(referenced_ids, "record_id", "left_semi")
        .select("record_id", "own", "page_id")
    )
    lookup = join_side(
        originals.dropDuplicates(["record_id"]).toDF("wanted", "own", "refers_to"), 192
    )
    resolved_revisits = (
        metadata.where(is_revisit).drop("own").join(lookup, "wanted", "left")
    )
    return resolved_revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        col("own.size").alias("payload_bytes"),
        col("own.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
