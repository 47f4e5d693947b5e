"""Bin-pack tokenized documents into training sequences, splitting only those over capacity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from quayside.llm.corpus import (
    AliasedTable,
    Corpus,
    hint_shuffle_hash,
    repartition_if_small,
    materialize_step,
)
from quayside.llm.packing_plan import Pattern, plan_packing
from quayside.llm.tokenizing import TextEncoder
from quayside.operators.ordered import with_row_numbers


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). Only a document's first piece can be shorter than the capacity.
    Null or empty text yields only the end id. Every row is a document, including duplicates and
    rows with a null id. Other columns are ignored, and an empty table yields no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    corpus = Corpus(repartition_if_small(docs))
    texts = corpus.rows.select(corpus["doc_id"].cast("long"), corpus.text).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        partial(
            _tokenize_and_split,
            TextEncoder(docs.sparkSession, tokenizer_path, end_id),
            capacity,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    The whole corpus is one bin packing problem. Spark counts the pieces of each ``length``, a plan
    is built from that histogram (at most ``capacity`` rows), and Spark assigns pieces to its slots,
    ordering equal-length pieces by ``doc_id`` and ``piece``. Duplicate rows each get a slot, and
    other columns pass through. Raises ``QuaysideError`` for a length outside 1 to ``capacity``.
    """
    aliased = AliasedTable(pieces)
    rows = materialize_step(
        aliased.rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    length = aliased["length"].cast("long")
    valid_length = F.when(length.between(1, capacity), length).alias("length")
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise QuaysideError(
            f"{counts[None]} piece(s) have no length from 1 to {capacity}"
        )

    sort_keys = rows.select(valid_length, aliased["doc_id"], aliased["piece"], "row_id")
    ranked = with_row_numbers(
        sort_keys.sort(*sort_keys.columns).select("length", "row_id"), "rank"
    )
    plan = _build_plan_table(pieces.sparkSession, plan_packing(counts, capacity))
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where("0 <= nth AND nth < n_each * n_sequences")
        .selectExpr(
            "row_id",
            "first_sequence + nth div n_each AS sequence_id",
            "first_offset + nth % n_each * length AS offset",
        )
    )
    packed = rows.join(hint_shuffle_hash(assignments), "row_id")
    return aliased.restore(packed, sequence_id="sequence_id", offset="offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.arrow_udf(_concat_binary_lists, "binary")("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    encoder: TextEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, ids, token_counts in encoder.encode(batches):
        n_pieces = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            token_counts[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(ids, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(columns)


def _build_plan_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build one row per pattern and length, with the global rank of its first assigned piece."""
    entries, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, n_per_sequence in pattern.lengths.items():
            entries.append(
                (length, first_sequence, pattern.n_sequences, n_per_sequence, offset)
            )
            offset += length * n_per_sequence
        first_sequence += pattern.n_sequences
    column_names = ("length", "first_sequence", "n_sequences", "n_each", "first_offset")
    values = np.array(sorted(entries), np.int64).reshape(-1, len(column_names))
    plan = dict(zip(column_names, values.T, strict=True))
    plan["first_rank"] = lengths_to_offsets(plan["n_each"] * plan["n_sequences"])[:-1]
    return spark.createDataFrame(pa.table(plan))


def _concat_binary_lists(parts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(parts.flatten())
    return binary_array(
        data, offsets[lengths_to_offsets(parts.value_lengths().to_numpy())]
    )
