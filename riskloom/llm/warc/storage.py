"""Streaming file I/O from within Spark tasks, for archives too large to load as a single column value."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate tasks never expose partial output."""
    file_system, location = _resolve_filesystem(path)
    parent_dir = location.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded, ``s3a`` for S3) to a PyArrow filesystem and location."""
    return fs.FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    )
