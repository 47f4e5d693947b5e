"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

A single suffix array over the whole corpus would shuffle every suffix many times. Instead, each
minimum-length window gets an anchor that depends only on its bytes, so identical windows have the
same anchor. Consecutive windows with the same anchor form a segment. Segments are partitioned by
anchor and indexed in small blocks, so that every pair of identical windows shares a block.
A segment whose anchor is unique in the corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import (
    rebatch_by_text_bytes,
    get_bytes_and_offsets,
    concat_ranges,
    split_batch,
    gather_binary_slices,
    rebatch_by_group,
)
from quayside.llm.corpus import (
    KEY,
    Corpus,
    hint_shuffle_hash,
    repartition_if_small,
    materialize_step,
)
from quayside.llm.spans import let, merged, or_empty, span
from quayside.llm.suffix_array import MAX_BLOCK_BYTES, first_occurrences
from quayside.llm.winnowing import sliding_uint64, combine_hashes, winnow
from quayside.operators.frames import union_all
from quayside.operators.joins import join_skewed

_BATCH_BYTES = 2**22
_WINNOW_CHUNK_BYTES = 2**15
_BLOCK_BYTES = 2**17
_RUNS_SCHEMA = "doc long, digest long, start long, n_windows long"
_CORPUS_ORDER = [(name, "ascending") for name in (*KEY, "start")]


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, *, max_anchor_bytes: int = 2**17
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    The earlier occurrence may be in a previous document or in the same one. Occurrences may
    overlap, never cross documents, and are matched against the original input. Adds
    ``removed_spans``, as UTF-8 byte offsets, and ``kept_bytes``. ``text`` is replaced with the
    decoded ``kept_bytes``, dropping any partially removed character.

    An anchor whose distinct segments exceed ``max_anchor_bytes`` would not fit in a block, so it
    is extended until they split into smaller groups. This does not affect the result. Null texts
    and texts shorter than ``min_length`` are unchanged. See ``quayside.llm.corpus`` for how ties,
    duplicate rows and other columns are handled.
    """
    if min_length < 1 or max_anchor_bytes + _BLOCK_BYTES > MAX_BLOCK_BYTES:
        raise ValueError(
            "min_length must be positive, and max_anchor_bytes fit into a block"
        )
    corpus = Corpus(docs)
    texts = corpus.texts("binary")
    candidates = materialize_step(
        _find_candidate_runs(repartition_if_small(texts), min_length)
    )
    first_runs = (
        _split_skewed_anchors(
            _extract_segments(texts, candidates, min_length),
            min_length,
            max_anchor_bytes,
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_index_blocks, min_length), _RUNS_SCHEMA)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "n_windows")).alias("firsts"))
    )
    spans = _find_duplicate_spans(F.col("suspects"), or_empty("firsts"), min_length)
    removals = materialize_step(
        candidates.join(first_runs, KEY, "left").select(*KEY, spans.alias("spans"))
    )

    remove_udf = F.arrow_udf(_remove_spans, "kept binary, text string")
    affected_text = F.when(F.size("spans") > 0, corpus.text.cast("binary"))
    return corpus.restore(
        corpus.rows.join(hint_shuffle_hash(removals), KEY, "left").withColumn(
            "cut", remove_udf(affected_text, "spans")
        ),
        text=F.coalesce("cut.text", corpus["text"]),
        kept_bytes=F.coalesce("cut.kept", corpus.text.cast("binary")),
        removed_spans=or_empty("spans"),
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs of windows that may have a duplicate in the corpus."""
    # Run boundaries and salts depend on row order, so sort to keep task retries deterministic.
    runs = texts.sortWithinPartitions(*KEY).mapInArrow(
        partial(_find_anchor_runs, length), f"{_RUNS_SCHEMA}, anchor long, salt long"
    )
    return (
        runs.withColumn(
            "n_runs", F.count("*").over(Window.partitionBy("anchor", "salt"))
        )
        .where((F.col("n_runs") > 1) | (F.col("salt") > 0))
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("anchor", "start", "n_windows")).alias("suspects"))
    )


def _find_anchor_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        chunk_runs = [
            _winnow_chunk(
                data[pos : pos + _WINNOW_CHUNK_BYTES + length - 1],
                length,
                offsets - pos,
            )
            for pos in range(0, len(data) - length + 1, _WINNOW_CHUNK_BYTES)
        ]
        if not chunk_runs:
            continue
        anchors, row_indices, starts, counts = np.concatenate(chunk_runs, axis=1)
        # Two runs per batch are enough to show that an anchor repeats. Salt its remaining runs
        # so that a very common anchor does not skew one partition.
        order = np.argsort(anchors)
        salted_indices = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
        salts = np.zeros(len(anchors), np.int64)
        salts[salted_indices] = salted_indices + 1
        columns = {
            "start": starts,
            "n_windows": counts,
            "anchor": anchors,
            "salt": salts,
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in KEY} | columns
        )


def _anchor_length(length: int) -> int:
    return max(1, 2 * length // 5)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    step = min(ngram_size, 8)
    words = sliding_uint64(data) & np.uint64(256**step - 1)
    word_offsets = [*range(0, ngram_size - step, step), ngram_size - step]
    return combine_hashes(
        [words[pos : pos + len(data) - ngram_size + 1] for pos in word_offsets]
    )


def _winnow_chunk(data: np.ndarray, length: int, offsets: np.ndarray) -> np.ndarray:
    """Winnow a chunk. Runs whose anchor recurs in it may match themselves, so emit them twice."""
    ngram_size = _anchor_length(length)
    hashes = _hash_ngrams(data, ngram_size)
    runs = winnow(hashes, ngram_size, length, offsets)
    # Sorting 32-bit hashes is much faster, and a false positive only shuffles one extra segment.
    hashes32 = np.sort(hashes.astype(np.uint32))
    anchors = runs[0].astype(np.uint32)
    is_repeated = (
        np.searchsorted(hashes32, anchors, "right") - np.searchsorted(hashes32, anchors)
        > 1
    )
    return np.concatenate([runs, runs[:, is_repeated]], axis=1)


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the ``anchor``, ``start`` and ``text`` of each candidate run."""
    runs = texts.join(candidates, KEY).select(*KEY, "text", F.inline("suspects"))
    segment_text = F.substring(
        "text", F.col("start") + 1, F.col("n_windows") + length - 1
    )
    return runs.withColumn("text", segment_text)


def _split_skewed_anchors(
    segments: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    """Keep each segment's first occurrence and split anchors that exceed ``max_anchor_bytes``."""
    results = []
    width = (length - _anchor_length(length)) // 2 + 1
    while True:
        segments = materialize_step(
            segments.groupBy("anchor", "text")
            .agg(F.min(F.struct(*KEY, "start")).alias("first"))
            .select("anchor", "text", "first.*")
        )
        sizes = segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("n_bytes"))
        skewed_anchors = materialize_step(
            sizes.where(F.col("n_bytes") > max_anchor_bytes).select("anchor")
        )
        # After a split into single windows, an anchor is a whole window and has one segment.
        if width == 0 or skewed_anchors.isEmpty():
            return union_all([*results, segments])
        results.append(join_skewed(segments, skewed_anchors, "anchor", "left_anti"))
        segments = (
            join_skewed(segments, skewed_anchors, "anchor", "left_semi")
            .mapInArrow(
                partial(_split_segments, length, width),
                "doc long, digest long, start long, text binary, core binary",
            )
            .withColumn("anchor", F.xxhash64("core"))
        )
        width = (width + 2) // 4


def _split_segments(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments by grouping their windows into bands of ``width`` by anchor offset.

    All windows in a band share a ``core`` around the anchor, which becomes the new anchor.
    Periodic text contains the anchor in every period, so it yields many identical subsegments.
    Only the earliest of them can contain a first occurrence, so the rest are dropped.
    """
    ngram_size = _anchor_length(length)
    for batch in rebatch_by_text_bytes(batches, _WINNOW_CHUNK_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        hashes = _hash_ngrams(data, ngram_size)
        packed = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers, row_indices, starts, counts = winnow(
            packed, ngram_size, length, offsets
        )
        anchor_pos = minimizers & (2**32 - 1)
        max_dist = anchor_pos - offsets[row_indices] - starts
        min_dist = max_dist - counts + 1
        n_bands = max_dist // width - min_dist // width + 1
        low = concat_ranges(min_dist // width, n_bands) * width
        high = np.minimum(low + width - 1, length - ngram_size)
        row_indices, anchor_pos, min_dist, max_dist = np.repeat(
            [row_indices, anchor_pos, min_dist, max_dist], n_bands, axis=1
        )
        first = anchor_pos - np.minimum(high, max_dist)
        last = anchor_pos - np.maximum(low, min_dist)
        columns = {
            "start": batch["start"].to_numpy()[row_indices]
            + first
            - offsets[row_indices],
            "text": gather_binary_slices(data, first, last - first + length),
            "core": gather_binary_slices(data, anchor_pos - low, length - high + low),
        }
        subsegments = pa.record_batch(
            {name: batch[name].take(row_indices) for name in KEY} | columns
        )
        yield _deduplicate_segments(subsegments)


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    segments = segments.sort_by(_CORPUS_ORDER)
    _, first_indices = np.unique(
        segments["text"].dictionary_encode().indices, return_index=True
    )
    return segments.take(first_indices)


def _index_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, anchor_starts in rebatch_by_group(batches, ["anchor"]):
        _, offsets = get_bytes_and_offsets(batch["text"])
        for block in split_batch(
            batch, anchor_starts, offsets[anchor_starts] // _BLOCK_BYTES
        ):
            yield _index_block(block, length)


def _index_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    # Sort so that a window's first occurrence in the block is also its first in the corpus.
    block = block.sort_by(_CORPUS_ORDER)
    data, offsets = get_bytes_and_offsets(block["text"])
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    first_starts = window_starts[first_occurrences(data, window_starts, length)]
    row_indices = np.searchsorted(offsets, first_starts, "right") - 1
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(first_starts) > 1) | (np.diff(row_indices) > 0))
    )
    row_indices = row_indices[run_starts]
    columns = {
        "start": block["start"].to_numpy()[row_indices]
        + first_starts[run_starts]
        - offsets[row_indices],
        "n_windows": np.diff(run_starts, append=len(first_starts)),
    }
    return pa.record_batch(
        {name: block[name].take(row_indices) for name in KEY} | columns
    )


def _find_duplicate_spans(
    candidates: Column, first_runs: Column, length: int
) -> Column:
    """Return the byte spans covered by candidate windows that are not first occurrences."""

    def get_endpoints(runs: Column) -> Column:
        spans = F.transform(
            runs, lambda run: span(run["start"], run["start"] + run["n_windows"])
        )
        return let(
            let(spans, merged),
            lambda disjoint: F.concat(disjoint["start"], disjoint["end"]),
        )

    def build_spans(points: Column) -> Column:
        # First occurrences are a subset of the candidates, so the sorted endpoints alternately
        # open and close a range of duplicates.
        def build_span(point: Column, index: Column) -> Column:
            end = F.get(points, index + 1)
            return F.when(
                (index % 2 == 0) & (point < end), span(point, end + length - 1)
            )

        return let(F.array_compact(F.transform(points, build_span)), merged)

    return let(
        F.sort_array(F.concat(get_endpoints(candidates), get_endpoints(first_runs))),
        build_spans,
    )


def _remove_spans(texts: pa.Array, removals: pa.Array) -> pa.Array:
    """Return each text without its spans, as raw bytes and as valid UTF-8. Nulls are preserved."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(removal["end"] for removal in spans)]
        ends = [*(removal["start"] for removal in spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    pairs = zip(texts, removals, strict=True)
    kept_bytes = [
        strip_spans(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in pairs
    ]
    decoded = [
        None if data is None else data.decode(errors="ignore") for data in kept_bytes
    ]
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(decoded, pa.string())]
    return pa.StructArray.from_arrays(columns, ["kept", "text"])
