"""Detect overlap between training documents and benchmark items.

Both sides are winnowed and joined on fingerprint. Each candidate match is expanded to its
surrounding windows, which are compared word for word. Winnowing gives identical windows the same
fingerprint, so no shared span of at least one window is missed, and the exact comparison
eliminates false positives.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    rebatch_by_text_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    gather_binary_slices,
)
from quayside.llm.corpus import (
    KEY,
    AliasedTable,
    Corpus,
    repartition_if_small,
    materialize_step,
)
from quayside.llm.spans import merged, or_empty, span
from quayside.llm.winnowing import combine_hashes, winnow, word_hashes
from quayside.operators.joins import join_skewed

# Listed individually: Java regex uses a lookup table for single characters but scans ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# ASCII letters and digits, plus all non-ASCII characters.
_WORD = f"[^{_SEPARATORS}]+"
# Maps each byte to lowercase, or to 0 if it is a separator.
_CASE_FOLD_TABLE = bytes(
    byte if re.match(_WORD, chr(byte)) else 0 for byte in range(256)
).lower()
_BATCH_BYTES = 2**20
_BITMAP_BYTES = 2**22
_RUNS_SCHEMA = "fingerprint long, width long, start long, words array<binary>"

# Filters runs by fingerprint, word count of the source text and window width.
_RunFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, *, gram: int = 5
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids`` and ``contaminated`` columns to the documents.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A word is a hit if it is part of a match with ``window`` consecutive words of a benchmark item,
    or with an entire shorter item. ``hit_spans`` uses zero-based word offsets, and ``item_ids``
    holds the matched item IDs as sorted strings. ``gram`` is the n-gram size for fingerprints; it
    affects performance but not results.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items with no words match nothing, items
    with the same ID count as one, and a null ID is reported as an empty string. See
    ``quayside.llm.corpus`` for the handling of null texts, ties, duplicate rows and other columns.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")
    corpus = Corpus(repartition_if_small(docs))
    benchmark_runs_df = materialize_step(_winnow_benchmark(benchmark, window, gram))
    widths = [
        row.width for row in benchmark_runs_df.select("width").distinct().collect()
    ]
    doc_runs_df = corpus.texts().mapInArrow(
        partial(
            _winnow_texts,
            widths,
            gram,
            partial(_bitmap_contains, _build_bitmap_filter(benchmark_runs_df)),
        ),
        f"doc long, digest long, {_RUNS_SCHEMA}",
    )
    candidates_df = join_skewed(
        doc_runs_df,
        benchmark_runs_df.select("fingerprint").distinct(),
        "fingerprint",
        "left_semi",
    )
    benchmark_windows_df = (
        _expand_runs_to_windows(benchmark_runs_df)
        .select("fingerprint", "words", "item_id")
        .distinct()
    )
    hit_span = span(F.col("start"), F.col("start") + F.col("width"))
    matches_df = materialize_step(
        join_skewed(
            _expand_runs_to_windows(candidates_df),
            benchmark_windows_df,
            ["fingerprint", "words"],
            "inner",
        )
        .groupBy(*KEY)
        .agg(
            F.collect_set(hit_span).alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
        .withColumns({"spans": merged(F.col("spans")), "items": F.sort_array("items")})
    )
    with_counts_df = corpus.rows.withColumn("n_words", _count_words(corpus.text))
    return corpus.restore(
        with_counts_df.join(matches_df, KEY, "left"),
        n_words=F.col("n_words").cast("long"),
        hit_spans=or_empty("spans"),
        item_ids=or_empty("items"),
        contaminated=F.col("spans").isNotNull(),
    )


def _count_words(text: Column) -> Column:
    """Count words via a non-participating group, since ``regexp_count`` would copy every word."""
    return F.size(F.regexp_extract_all(text, F.lit(_WORD + "(){0}"), 1))


def _winnow_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def matches_item_width(
        _: np.ndarray, n_words: np.ndarray, width: int
    ) -> np.ndarray:
        return np.minimum(n_words, window) == width

    items = AliasedTable(benchmark)
    col_names = ("item_id", "text")
    texts_df = items.rows.select(
        [F.coalesce(items[name].cast("string"), F.lit("")) for name in col_names]
    )
    return texts_df.toDF(*col_names).mapInArrow(
        partial(_winnow_texts, range(1, window + 1), gram, matches_item_width),
        f"item_id string, {_RUNS_SCHEMA}",
    )


def _build_bitmap_filter(benchmark_runs_df: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap that filters out most corpus fingerprints before the join.

    A very large benchmark saturates it, which adds false positives but does not change results.
    """
    nonzero_bytes = (
        benchmark_runs_df.groupBy(
            F.pmod(F.shiftright("fingerprint", 3), F.lit(_BITMAP_BYTES)).alias("place")
        )
        .agg(F.expr("bit_or(shiftleft(1, int(fingerprint & 7)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BYTES, np.uint8)
    bitmap[nonzero_bytes["place"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    return benchmark_runs_df.sparkSession.sparkContext.broadcast(bitmap)


def _bitmap_contains(sieve: Broadcast, fingerprints: np.ndarray, *_) -> np.ndarray:
    return (
        sieve.value[fingerprints >> 3 & _BITMAP_BYTES - 1] >> (fingerprints & 7) & 1
        == 1
    )


def _winnow_texts(
    widths: Sequence[int],
    gram: int,
    chosen: _RunFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing a fingerprint, with their words, filtered by ``chosen``."""
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        data, starts, lengths, offsets = _split_words(batch["text"])
        hashes = word_hashes(data, starts, lengths)
        for width in (width for width in widths if width <= len(hashes)):
            ngram_size = min(gram, width)
            ngram_hashes = combine_hashes(
                [
                    hashes[i : len(hashes) - ngram_size + 1 + i]
                    for i in range(ngram_size)
                ]
            )
            runs = winnow(ngram_hashes, ngram_size, width, offsets)
            runs = runs[:, chosen(runs[0], np.diff(offsets)[runs[1]], width)]
            fingerprints, row_indices, run_starts, window_counts = runs
            word_counts = window_counts + width - 1
            word_indices = concat_ranges(offsets[row_indices] + run_starts, word_counts)
            words = gather_binary_slices(
                data, starts[word_indices], lengths[word_indices]
            )
            keys = {
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "text"
            }
            columns = {
                "fingerprint": fingerprints,
                "width": np.full(len(row_indices), width),
                "start": run_starts,
                "words": pa.ListArray.from_arrays(
                    lengths_to_offsets(word_counts), words
                ),
            }
            yield pa.record_batch(keys | columns)


def _split_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the case-folded bytes, each word's start and length, and each text's word offset."""
    data, offsets = get_bytes_and_offsets(texts)
    delimited = np.insert(data, offsets, 0)
    folded = np.frombuffer(delimited.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff(folded != 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return (
        folded,
        starts,
        ends - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def _expand_runs_to_windows(runs_df: DataFrame) -> DataFrame:
    """Explode each run into one row per window that shares its fingerprint."""
    shift = F.col("shift")
    return runs_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    ).withColumns(
        {"start": F.col("start") + shift, "words": F.slice("words", shift + 1, "width")}
    )
