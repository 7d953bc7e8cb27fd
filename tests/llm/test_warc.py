import gzip
import hashlib
import os

import pytest

from riskloom.llm.jobs import normalise_web_archives
from riskloom.llm.warc.normalise import normalise_archives
from riskloom.llm.warc.reading import build_page_inventory, read_index, read_records
from riskloom.llm.warc.records import build_page_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import column, make_df, records

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.org/{number}\r\nNote: two\r\n lines\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def paths(spark, *files):
    return make_df(spark, "path string", [(file and str(file),) for file in files])


@pytest.fixture(scope="module")
def blocks():
    return [
        b"plain",
        b"",
        record(9, b"a record inside a block"),
        os.urandom(3 << 20),
        b"\r\n\r\n",
    ]


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda stream: gzip.compress(stream[:50]) + gzip.compress(stream[50:]),
    ],
)
def test_each_record_is_one_gzip_member_at_its_indexed_offset(
    spark, tmp_path, blocks, pack
):
    originals = [record(number, block) for number, block in enumerate(blocks)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl 1%20.warc.gz").write_bytes(pack(b"".join(originals)))
    (report,) = normalise_web_archives(
        spark, str(tmp_path / "in"), str(tmp_path)
    ).collect()
    archive_bytes = (tmp_path / "archives" / report.archive).read_bytes()
    index = read_index(spark, str(tmp_path / "archives")).orderBy("offset").collect()
    assert [
        gzip.decompress(archive_bytes[entry.offset : entry.offset + entry.length])
        for entry in index
    ] == originals
    assert (report.n_records, report.n_bytes, gzip.decompress(archive_bytes)) == (
        5,
        len(archive_bytes),
        b"".join(originals),
    )


def test_rerun_overwrites_output_and_index_supports_single_record_lookup(
    spark, tmp_path, blocks
):
    source_path = tmp_path / "a.warc.gz"
    empty_path = tmp_path / "empty.warc.gz"
    output_dir = str(tmp_path / "out")
    source_path.write_bytes(
        gzip.compress(
            b"".join(record(*indexed_block) for indexed_block in enumerate(blocks[:3]))
        )
    )
    empty_path.touch()
    for _ in range(2):
        report_df = normalise_archives(
            with_conflicting_columns(
                paths(spark, source_path, source_path, None, empty_path), "archive"
            ),
            output_dir,
        )
    assert (
        sorted(column(report_df, "n_records")) == [0, 3]
        and len(os.listdir(output_dir)) == 4
    )
    (fetched,) = read_records(
        read_index(spark, output_dir).filter("url = 'http://example.org/2'"), output_dir
    ).collect()
    assert (fetched.payload, fetched.headers["note"]) == (blocks[2], "two lines")


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "stored",
    [gzip.compress(record(0, b"abc"))[:-12], record(0, b"abcdefgh")[:-8], b"<html>"],
)
def test_corrupt_archive_raises_with_file_name_and_leaves_no_output(
    spark, tmp_path, stored
):
    (tmp_path / "bad.warc.gz").write_bytes(stored)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        normalise_archives(
            paths(spark, tmp_path / "bad.warc.gz"), str(tmp_path / "out")
        )
    assert os.listdir(tmp_path / "out") == []


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "<p>long</p>\r\n\r\n" * 200_000
    pages = [
        (5, "http://example.org/", large, 2),
        (2, None, large, None),
        (2, None, large, None),
        (None, "", large, 2),
        (7, "http://example.org/\r\nWARC-Type: revisit", small, None),
        (8, "http://example.org/ü", small, None),
        (9, "a", None, None),
        (10, "a", "", None),
        (11, "a", huge, None),
        (12, "a", huge, 11),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [page[:3] for page in pages]),
        "digest",
        "payload",
        "original",
        "record",
    )
    (tmp_path / "pages.warc.gz").write_bytes(
        gzip.compress(b"".join(column(build_page_records(pages_df), "record")))
    )
    normalise_archives(
        paths(spark, tmp_path / "pages.warc.gz"), output_dir := str(tmp_path / "out")
    )
    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    actual = build_page_inventory(
        read_records(read_index(spark, output_dir), output_dir)
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_produces_no_records_or_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        records(build_page_records(make_df(spark, PAGES_SCHEMA, [])))
        == records(normalise_archives(paths(spark), output_dir))
        == []
    )
    assert (
        records(
            build_page_inventory(
                read_records(read_index(spark, output_dir), output_dir)
            )
        )
        == []
    )
