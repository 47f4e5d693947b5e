"""Exact token counts for texts of any length, without encoding a huge text all at once.

A long text is split into overlapping chunks that can be encoded in parallel. Tokens near a chunk
boundary can be wrong, so adjacent chunks are spliced at a token they share at the same offset.

The splice is provably correct. A token sequence is the byte-pair encoding of its text if and only
if every adjacent pair of tokens is the encoding of the text it covers. Every adjacent pair in the
spliced sequence came from one of the two chunks, so the result matches encoding the whole text.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import rebatch_by_text_bytes
from quayside.llm.corpus import KEY, Corpus, repartition_if_small, materialize_step
from quayside.operators.frames import union_all

_BATCH_BYTES = 2**22
_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, each text's SentencePiece BPE token count with no special tokens added.

    Texts longer than ``chunk_chars`` are encoded in chunks. If adjacent chunks share no token, as
    in a long run of one letter, the text is retried with larger overlaps until they do. Chunk and
    overlap sizes do not affect the result. A null text has zero tokens. See
    ``quayside.llm.corpus`` for how ties, duplicate rows and other columns are handled.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be at least 1")
    model = Path(model_path).read_bytes()

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = SentencePieceProcessor(model_proto=model).encode
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    corpus = Corpus(repartition_if_small(docs))
    is_long = F.length(corpus.text) > chunk_chars
    short_docs = corpus.rows.where(~is_long).withColumn(
        "n_tokens", token_count_udf(corpus.text)
    )
    long_docs = corpus.rows.where(is_long)
    texts = long_docs.select(*KEY, corpus.text.alias("text"))
    counts = _count_in_chunks(texts, model, chunk_chars, overlap_chars)
    return corpus.restore(
        short_docs.unionByName(long_docs.join(counts, KEY)), n_tokens="n_tokens"
    )


def _count_in_chunks(
    texts: DataFrame, model: bytes, chunk_chars: int, overlap: int
) -> DataFrame:
    counts, pending = [], texts
    while True:
        # A stride of at least the overlap keeps a chunk's two splice points in order.
        split_texts = partial(_split_into_chunks, max(chunk_chars, overlap), overlap)
        encoded = (
            pending.mapInArrow(
                split_texts, "doc long, digest long, start long, text string"
            )
            .dropDuplicates([*KEY, "start"])
            .mapInArrow(
                partial(_encode_chunks, model, overlap),
                "doc long, digest long, start long, n long, head array<long>, tail array<long>",
            )
        )
        merged_counts = materialize_step(_merge_chunk_counts(encoded))
        counts.append(merged_counts.where("aligned").drop("aligned"))
        unaligned = merged_counts.where("NOT aligned")
        if unaligned.isEmpty():
            return union_all(counts)
        pending = texts.join(unaligned, KEY, "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        chunks = [
            (row_index, start, text[start : start + stride + overlap])
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(1, len(text) - overlap), stride)
        ]
        row_indices, starts, texts = map(pa.array, zip(*chunks, strict=True))
        keys = {name: batch[name].take(row_indices) for name in KEY}
        yield pa.record_batch(keys | {"start": starts, "text": texts})


def _encode_chunks(
    model: bytes, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token count and overlap tokens, packing offset and ID into one integer."""
    processor = SentencePieceProcessor(model_proto=model)
    vocab_size = processor.vocab_size()
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        counts, heads, tails = [], [], []
        for start, text in zip(
            batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            encoding = processor.encode_as_offset_mapping(text)
            pairs = zip(encoding["offsets"], encoding["ids"], strict=True)
            tokens = [
                (start + offset) * vocab_size + token_id
                for (offset, _), token_id in pairs
            ]
            head_end, tail_start = (start + overlap) * vocab_size, (
                start + len(text) - overlap
            ) * vocab_size
            counts.append(len(tokens))
            # Replace the outermost tokens with sentinels that never match: the model prepends a
            # space to the first, and the last may represent a truncated character sequence.
            heads.append([-1, *(token for token in tokens[1:] if token < head_end)])
            tails.append([*(token for token in tokens[:-1] if token >= tail_start), -2])
        keys = {name: batch[name] for name in (*KEY, "start")}
        yield pa.record_batch(keys | {"n": counts, "head": heads, "tail": tails})


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each text's ``n_tokens``, which is valid only if all its chunks are ``aligned``."""
    prev_tail = F.col("before")
    splice_token = F.col("common")
    overcount = (
        F.size(prev_tail)
        - F.array_position(prev_tail, splice_token)
        + F.array_position("head", splice_token)
    )
    return (
        chunks.withColumn(
            "before", F.lag("tail").over(Window.partitionBy(*KEY).orderBy("start"))
        )
        .withColumn("common", F.get(F.array_intersect(prev_tail, "head"), 0))
        .groupBy(*KEY)
        .agg(
            F.sum(F.col("n") - F.zeroifnull(overcount)).alias("n_tokens"),
            F.bool_and(prev_tail.isNull() | splice_token.isNotNull()).alias("aligned"),
        )
    )
