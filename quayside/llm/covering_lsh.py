"""Covering LSH: link all 64-bit fingerprints within a Hamming radius without comparing all pairs.

Each bit position is labelled with a non-zero vector of ``radius + 1`` bits. Each such vector
defines a mask that keeps the positions whose label has an odd dot product with it. For any
``radius`` positions, some vector has an even dot product with all their labels, so two
fingerprints within the radius collide under at least one mask. See Pagh, "Locality-sensitive
Hashing without False Negatives" (2016).
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import rebatch_by_group
from quayside.llm.corpus import materialize_step
from quayside.operators.frames import union_all
from quayside.operators.joins import join_skewed
from quayside.operators.union_find import link_to_least

_BUCKET = ["bucket", "mask"]
_EDGES_PER_TASK = 500_000


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that keep ``fixed_bits``. For any ``radius`` other bits, one mask clears all."""
    vectors = range(1, 2 ** (radius + 1))
    # Put unit vectors first so every mask keeps a new bit even when few bits are free.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() > 1, -label.bit_count())
    )
    free_bits = [
        1 << position for position in range(64) if not fixed_bits >> position & 1
    ]
    return [
        fixed_bits
        | sum(
            bit
            for bit, label in zip(free_bits, cycle(labels))
            if (label & v).bit_count() % 2
        )
        for v in vectors
    ]


def link_close_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must have distinct ``fingerprint`` values. Those that collide under a mask
    form a bucket. Buckets larger than ``max_bucket`` are split recursively on their masked-out
    bits, so no task compares more than that many at once and no pair is missed.
    """
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "radius must not be negative, and max_bucket at least 2 ** radius"
        )
    pending_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    edge_dfs = []
    while True:
        bucketed_df = pending_df.mapInArrow(
            partial(_refine_masks, radius), pending_df.schema
        ).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized_buckets_df = materialize_step(
            bucketed_df.groupBy(*_BUCKET).count().where(F.col("count") > max_bucket)
        )
        edges_df = (
            join_skewed(bucketed_df, oversized_buckets_df, _BUCKET, "left_anti")
            .repartition(*_BUCKET)
            .sortWithinPartitions(*_BUCKET)
            .mapInArrow(partial(_link_buckets, radius), "a long, b long")
        )
        edge_dfs.append(materialize_step(edges_df))
        if oversized_buckets_df.isEmpty():
            return _compress_paths(union_all(edge_dfs))
        remaining_df = join_skewed(
            bucketed_df, oversized_buckets_df, _BUCKET, "left_semi"
        )
        pending_df = materialize_step(remaining_df.select("fingerprint", "mask"))


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Merge the buckets' union-find forests within each partition to shorten paths."""
    distinct_df = materialize_step(edges_df.distinct())
    n_partitions = distinct_df.count() // _EDGES_PER_TASK + 1
    return distinct_df.coalesce(n_partitions).mapInArrow(
        link_to_least, distinct_df.schema
    )


def _refine_masks(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each row into one row per covering mask that refines its current mask."""
    for batch in filter(len, batches):
        masks, mask_indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        refined_masks = np.array(
            [covering_masks(radius, mask) for mask in masks.tolist()], np.uint64
        )
        fingerprints = np.repeat(
            batch["fingerprint"].to_numpy(), refined_masks.shape[1]
        )
        yield pa.record_batch(
            [fingerprints, refined_masks[mask_indices].ravel().view(np.int64)],
            batch.schema,
        )


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit at most one edge per fingerprint."""
    for batch, starts in rebatch_by_group(batches, _BUCKET):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        ends = np.append(starts[1:], len(batch))
        bucket_ends = np.repeat(ends, ends - starts)
        roots = np.arange(len(batch))
        rows = np.arange(len(batch))
        offset = 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
            _union_sets(roots, matches, matches + offset)
            offset += 1
        has_parent = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place, pointing every row at its set's smallest index."""
    while (roots[left] != roots[right]).any():
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
