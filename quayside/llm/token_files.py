"""Read and write a tokenized corpus in parallel as compressed binary files.

A folder contains ``.qtok`` files and a Parquet table, ``manifest``, with each file's ``path``,
``n_docs``, ``n_ids`` and ``start`` offset in the corpus. The manifest is written last, and readers
only load the files it lists, so an interrupted run publishes nothing.

The file layout is little-endian: the magic bytes ``QTOK``, the version and the index size (32 bits
each), the index, and the ``range_coder`` blocks. The index starts with a CRC-32 of its remaining
bytes, followed by the token IDs per block and the document count (32 bits each); each document's
ID (64 bits), has-ID flag (8) and token count (32); and the size of each block (32). No document
spans two files.
"""

import posixpath
import struct
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.batches import binary_array, lengths_to_offsets, split_batch
from quayside.llm.corpus import KEY, Corpus, materialize_step
from quayside.llm.range_coder import (
    MAX_BLOCK_IDS,
    decode_blocks,
    encode_blocks,
    prepend_checksum,
    unpack,
    verify_and_strip_checksum,
)
from quayside.llm.running_totals import with_running_totals
from quayside.llm.tokenizing import TextEncoder
from quayside.storage.locations import Location
from quayside.storage.text_files import resolve_file_system, write_file_atomically

_SIGNATURE = (b"QTOK", 1)
_PREAMBLE_FORMAT = "<4sII"
_COUNTS_FORMAT = "<II"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCKS_PER_BATCH = 2048
_IDS_PER_BATCH = 2**20
_TASKS_PER_CORE = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_ids: int = 4096,
    file_ids: int = 7_000_000,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    Returns the manifest. A task rolls over to a new file after reaching ``file_ids`` tokens. Task
    retries are idempotent. Raises ``QuaysideError`` if the folder already has a manifest.

    A null or empty text is encoded as just ``end_id``. Every row is written, including duplicates.
    Rows with a null ID sort last, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    if not 1 <= block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must be from 1 to {MAX_BLOCK_IDS}")
    spark = docs.sparkSession
    root = Location(spark, folder)
    if (root / "manifest").exists():
        raise QuaysideError(f"{folder} already holds token files")
    corpus = Corpus(docs)
    texts = (
        corpus.rows.select(
            *KEY,
            corpus["doc_id"].isNotNull().alias("has_id"),
            corpus.text.alias("text"),
            F.spark_partition_id().alias("split"),
        )
        .repartitionByRange(*KEY, "split")
        .sortWithinPartitions(*KEY)
    )
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    with root.new_child("files-") as data_dir:
        write = partial(
            _write_files, encoder, root.uri, data_dir.name, block_ids, file_ids
        )
        written = materialize_step(
            texts.mapInArrow(write, "path string, n_docs long, n_ids long")
        )
        manifest = with_running_totals(written, ["path"], end=F.col("n_ids"))
        staging_dir = data_dir / "manifest"
        manifest.selectExpr(*written.columns, "end - n_ids AS start").write.parquet(
            staging_dir.path
        )
        staging_dir.move_to(root / "manifest")
    return spark.read.parquet((root / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt file fails the read.
    """
    root = Location(spark, folder)
    manifest = spark.read.parquet((root / "manifest").path)
    # Set the partition count explicitly, since Spark cannot estimate the work from file paths.
    n_tasks = min(
        manifest.count() or 1, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        partial(_read_files, root.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_file(documents: np.ndarray, ids: np.ndarray, block_ids: int) -> bytes:
    """Serialize document metadata and token IDs to the ``.qtok`` format."""
    step = block_ids * _BLOCKS_PER_BATCH
    parts = (ids[start : start + step] for start in range(0, len(ids), step))
    blocks = [block for part in parts for block in encode_blocks(part, block_ids)]
    sizes = np.array([len(block) for block in blocks], "<u4")
    counts = struct.pack(_COUNTS_FORMAT, block_ids, len(documents))
    index = prepend_checksum(counts + documents.tobytes() + sizes.tobytes())
    return b"".join(
        [struct.pack(_PREAMBLE_FORMAT, *_SIGNATURE, len(index)), index, *blocks]
    )


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a file into documents (``doc_id``, ``has_id``, ``n_tokens``) and flat token IDs."""
    *signature, index_size, body = unpack(_PREAMBLE_FORMAT, content)
    if tuple(signature) != _SIGNATURE:
        raise ValueError("This is not a token file of a known version")
    block_ids, n_docs, index = unpack(
        _COUNTS_FORMAT, verify_and_strip_checksum(body[:index_size])
    )
    documents = np.frombuffer(index, _DOCUMENT_DTYPE, n_docs)
    sizes = np.frombuffer(index, "<u4", offset=documents.nbytes)
    blocks = (
        body[start:end]
        for start, end in pairwise(lengths_to_offsets(sizes) + index_size)
    )
    parts = [
        decode_blocks(batch, block_ids) for batch in batched(blocks, _BLOCKS_PER_BATCH)
    ]
    return documents, np.concatenate(parts)


def _write_files(
    encoder: TextEncoder,
    uri: str,
    subfolder: str,
    block_ids: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_file_system(uri)
    for file_index, (documents, ids) in enumerate(
        _iter_file_payloads(encoder, file_ids, batches)
    ):
        # Zero-pad the file names so that they sort in corpus order.
        path = (
            f"{subfolder}/{TaskContext.get().partitionId():08d}-{file_index:06d}.qtok"
        )
        write_file_atomically(
            file_system,
            posixpath.join(base, path),
            encode_file(documents, ids, block_ids),
        )
        yield pa.record_batch(
            {"path": [path], "n_docs": [len(documents)], "n_ids": [len(ids)]}
        )


def _iter_file_payloads(
    encoder: TextEncoder, file_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the document metadata and token IDs for each output file."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> list[np.ndarray]:
        payload = [np.concatenate(parts) for parts in zip(*buffer, strict=True)]
        buffer.clear()
        return payload

    remaining = file_ids
    for batch, ids, counts in encoder.encode(batches):
        columns = [np.asarray(batch["doc"]), np.asarray(batch["has_id"]), counts]
        documents = np.rec.fromarrays(columns, _DOCUMENT_DTYPE)
        while len(documents):
            ends = np.cumsum(documents["n_tokens"], dtype=np.int64)
            n_docs = min(len(ends), np.searchsorted(ends, remaining) + 1)
            n_ids = ends[n_docs - 1]
            buffer.append((documents[:n_docs], ids[:n_ids]))
            documents = documents[n_docs:]
            ids = ids[n_ids:]
            remaining = remaining - n_ids
            if remaining <= 0:
                yield flush()
                remaining = file_ids
    if buffer:
        yield flush()


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_file_system(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(posixpath.join(base, entry["path"])) as stream:
            try:
                documents, ids = decode_file(stream.read())
            except (ValueError, struct.error) as error:
                raise ValueError(f"Cannot read {entry['path']}: {error}") from error
        offsets = lengths_to_offsets(documents["n_tokens"])
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(ids, offsets),
        }
        row_indices = np.arange(len(documents))
        yield from split_batch(
            pa.record_batch(columns), row_indices, offsets[:-1] // _IDS_PER_BATCH
        )
