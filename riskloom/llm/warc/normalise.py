"""Recompress whole-file gzip archives so that each record can be read independently.

A single gzip stream is not splittable, so every read processes the whole file in one task. Normalising pays that cost
once: each record becomes its own gzip member, and a sidecar offset index lets later jobs split the file or fetch
individual records. The output is still a standard ``.warc.gz``.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.warc import storage
from riskloom.llm.warc.records import (
    RECORD_END,
    CorruptArchiveError,
    read_block,
    read_header,
)
from riskloom.runtime import checkpoint, get_shuffle_partitions

INDEX_SUFFIX = ".index.jsonl"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder`` without opening any of them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each ``path`` into ``folder`` and return ``source``, ``archive``, ``n_records`` and ``n_bytes``.

    A source may be a single gzip stream, multi-member gzip with arbitrary boundaries, or uncompressed. It is streamed,
    so neither a file nor a record has to fit in memory. Output names are derived from the source path, so task retries
    and reruns are idempotent. Null paths are skipped, paths are deduplicated and other columns are ignored. An empty
    source produces an empty archive, and empty input produces no files. A corrupt source raises an error that includes
    its path and leaves no output.
    """

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(path, folder, compression_level)
                for path in batch[0].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives.sparkSession))
    )
    return checkpoint(
        paths.mapInArrow(normalise_batches, from_arrow_schema(_REPORT_SCHEMA))
    )


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    archive_name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    n_records = offset = 0
    # The index is committed last so that it never references a missing archive.
    with (
        storage.open_file(source) as source_file,
        storage.publish(f"{folder}/{archive_name}{INDEX_SUFFIX}") as index,
        storage.publish(f"{folder}/{archive_name}") as archive,
    ):
        try:
            for entry in _write_gzip_members(
                _open_decompressed(source_file), archive, compression_level
            ):
                index.write(
                    json.dumps(
                        {"archive": archive_name, "offset": offset} | entry
                    ).encode()
                    + b"\n"
                )
                n_records, offset = n_records + 1, offset + entry["length"]
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(
                f"{source} is damaged after {n_records} records: {error}"
            ) from error
    return {
        "source": source,
        "archive": archive_name,
        "n_records": n_records,
        "n_bytes": offset,
    }


def _open_decompressed(source_file: pa.NativeFile) -> BinaryIO:
    buffered = io.BufferedReader(source_file, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if buffered.peek(2).startswith(_GZIP_MAGIC)
        else buffered
    )


def _write_gzip_members(
    stream: BinaryIO, archive: pa.NativeFile, compression_level: int
) -> Iterator[dict]:
    """Write each record as a separate gzip member and yield its compressed length and metadata."""
    while header := read_header(stream):
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        chunks = chain([header.raw], read_block(stream, header), [RECORD_END])
        yield {
            "length": sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            + archive.write(compressor.flush()),
            "record_type": header.fields.get("warc-type"),
            "record_id": header.fields.get("warc-record-id"),
            "url": header.fields.get("warc-target-uri"),
        }
