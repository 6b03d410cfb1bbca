"""Executor-side file I/O for formats and file names that Spark's readers do not support.

Paths are absolute URIs on shared storage supported by PyArrow: ``file``, ``hdfs``, ``s3``,
``gs`` and ``abfs``. Credentials come from the executors' environment.
"""

import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from tillscope.operators.arrays import register_pickle_by_value

UNFINISHED_SUFFIX = ".unfinished"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success.

    Each task attempt writes its own temporary file, so a failed or speculative attempt never
    leaves a partial file at the final path.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}{UNFINISHED_SUFFIX}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)


def copy_file(source: str, target: str) -> None:
    """Copy a file, creating the parent directories of ``target`` as needed."""
    fs, path = _resolve_filesystem(target)
    fs.create_dir(path.rpartition("/")[0])
    with open_file(source) as source_file, new_file(target) as target_file:
        shutil.copyfileobj(source_file, target_file)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a/s3n schemes for S3.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(uri, safe="%/:@")))


register_pickle_by_value(__name__)
