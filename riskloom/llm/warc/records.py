"""Build WARC records (ISO 28500) from pages with column expressions, and parse them from a stream."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    split,
    transform,
    url_encode,
    when,
)

from riskloom.llm.frames import join_side

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes, its fields keyed by lower-case name, and the size of its content block."""

    raw: bytes
    fields: dict[str, str]
    block_bytes: int


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Parse the next record header, stopping at its content block. Return ``None`` at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, None
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return RecordHeader(bytes(raw + line), fields, int(fields["content-length"]))


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield a record's content block in bounded chunks. The block is delimited by length only, not by content."""
    remaining = header.block_bytes
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def extract_payload(header: RecordHeader, block: bytes) -> bytes:
    """Return the content block with its HTTP header, if any, stripped."""
    is_http = (
        header.fields.get("content-type", "").lower().startswith("application/http")
    )
    return block.partition(RECORD_END)[2] if is_http else block


def build_page_records(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one binary ``record`` per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest ID becomes a
    response, and the others become revisit records that reference it instead of storing the payload again. Rows tied
    for that ID are all responses, and null IDs sort last. Null HTML is treated as empty, the URI header is omitted for
    a null URL, and control characters in URLs are percent-encoded. Large pages are not split or truncated. Other
    columns are ignored, and empty input produces no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = (
        captures.filter(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": _escape_control_chars(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    record = concat(warc_header, lit(RECORD_END), block, lit(RECORD_END))
    return captures.join(join_side(originals, 96), "digest", "left").select(
        record.alias("record")
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_control_chars(url: Column) -> Column:
    control_pattern = r"[\x00-\x1f]"
    chars = split(url, "")
    escaped = transform(
        chars,
        lambda char: when(char.rlike(control_pattern), url_encode(char)).otherwise(
            char
        ),
    )
    return when(url.rlike(control_pattern), array_join(escaped, "")).otherwise(url)
