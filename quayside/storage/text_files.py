"""Distributed reads and writes of many small files with exact file names.

Spark's file writers generate their own names, and they list and rename every file on a single
node. Here a DataFrame supplies the paths, so the I/O is parallelized across Spark tasks.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from quayside.storage.locations import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 * 2**20
_BATCH_FILES = 10_000


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_file_atomically(
    file_system: FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write a file atomically by renaming a temporary file into place."""
    _write_chunks_atomically(file_system, path, [content])


def _write_chunks_atomically(
    file_system: FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def write_text_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Write each row's ``text`` to its ``path`` under ``folder``; return the rows minus ``text``.

    Writes are lazy and run when the result is evaluated. Each file is written atomically, and
    task retries are idempotent.
    """
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        for batch in batches:
            for path, text in zip(
                batch["path"].to_pylist(), batch["text"], strict=True
            ):
                write_file_atomically(
                    file_system, posixpath.join(base, path), text.as_buffer()
                )
            yield batch.drop_columns("text")

    return files_df.mapInArrow(write_partition, files_df.drop("text").schema)


def write_file_parts(parts_df: DataFrame, folder: Location) -> DataFrame:
    """Like ``write_text_files``, but for files too large to fit in a single column value.

    Each file contains the ``header`` of its first row followed by the ``text`` of all its rows,
    ordered by ``part``. Returns one row per file.
    """
    uri = folder.uri
    schema = parts_df.drop("part", "header", "text").schema
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, group in groupby(rows, itemgetter("path")):
            first_row = next(group)
            chunks = chain(
                [first_row["header"], first_row["text"]], map(itemgetter("text"), group)
            )
            _write_chunks_atomically(
                file_system, posixpath.join(base, path), map(str.encode, chunks)
            )
            yield pa.RecordBatch.from_pylist([first_row], arrow_schema)

    return (
        parts_df.repartition("path")
        .sortWithinPartitions("path", "part")
        .mapInArrow(write_partition, schema)
    )


def list_files(folder: Location) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of each non-hidden file in ``folder``."""
    uri = folder.uri
    schema = StructType.fromDDL("path string, length bigint, modified_at timestamp_ntz")
    arrow_schema = to_arrow_schema(schema)

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        files = (
            {"path": info.base_name, "length": info.size, "modified_at": info.mtime}
            for info in file_system.get_file_info(FileSelector(base))
            if info.is_file and not info.base_name.startswith(("_", "."))
        )
        for batch in batched(files, _BATCH_FILES):
            yield pa.RecordBatch.from_pylist(list(batch), arrow_schema)

    return folder.spark.range(1, numPartitions=1).mapInArrow(scan_folder, schema)


def read_text_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Add a ``text`` column with the contents of each row's ``path`` under ``folder``."""
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(posixpath.join(base, path)) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or n_read == len(batch):
                    rows = batch.slice(n_read - len(contents), len(contents))
                    yield rows.append_column(
                        "text", pa.array(contents, batch["path"].type)
                    )
                    contents, buffered_bytes = [], 0

    return files_df.mapInArrow(
        read_partition,
        StructType([*files_df.schema, StructField("text", StringType())]),
    )
