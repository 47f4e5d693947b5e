"""Split an ordered table into contiguous shards, minimizing the size of the largest shard."""

import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import AliasedTable, materialize_step
from quayside.llm.running_totals import with_running_totals
from quayside.operators.joins import join_skewed

_MIN_PAGE_ROWS = 4096
_PAGES_PER_READ = 16
_PAGES_KEPT = 32


def assign_shards(
    df: DataFrame, n_shards: int, *, size: str, group: str, order: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns.

    Rows with the same ``group`` value stay together, and groups are sorted by their minimum
    ``order``. A binary search finds the smallest capacity at which greedy packing fits the sorted
    groups into ``n_shards``, and the rows are split using that capacity.

    Every row gets its own slot, including duplicates. A ``size`` that is null or below 1 counts
    as 1, null group values form one group, and a null ``order`` sorts last. If there are fewer
    groups than shards, the trailing shards are empty. Other columns pass through unchanged.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    aliased = AliasedTable(df)
    rows = materialize_step(
        aliased.rows.select(
            "*",
            F.greatest(aliased[size].cast("long"), F.lit(1)).alias("size"),
            F.struct(aliased[group]).alias("group"),
            F.struct(
                aliased[order].isNull().alias("last"),
                aliased[order].alias("order"),
                F.xxhash64(aliased[group]).alias("tie"),
                F.monotonically_increasing_id().alias("copy"),
            ).alias("place"),
        )
    )
    groups = rows.groupBy("group").agg(
        F.min("place").alias("first"), F.sum("size").alias("whole")
    )
    offsets_df = with_running_totals(
        join_skewed(rows, groups, "group"),
        ["first", "place"],
        end=F.col("size"),
        row_no=F.lit(1),
    ).withColumn("begin", F.col("end") - F.col("size"))

    boundaries = _GroupBoundaries(offsets_df)
    capacity = _find_min_capacity(boundaries, n_shards)
    # Bin the range join by capacity. No shard exceeds it, so each overlaps at most two bins.
    shards = _build_shard_table(
        df, boundaries, _find_shard_boundaries(boundaries, n_shards, capacity)
    ).withColumn(
        "stretch",
        F.explode(F.expr(f"sequence(low div {capacity}, (high - 1) div {capacity})")),
    )
    assigned_df = (
        offsets_df.withColumn("stretch", F.expr(f"begin div {capacity}"))
        .join(F.broadcast(shards), "stretch")
        .where((F.col("low") <= F.col("begin")) & (F.col("begin") < F.col("high")))
    )
    return aliased.restore(
        assigned_df, shard="shard", slot=F.col("row_no") - F.col("first_row")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks, and its file names sort in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


class _GroupBoundaries:
    """A paged index of group boundaries, the offsets at which a shard may start or end.

    A page covers about sqrt(row count) rows. The driver holds only the start offset of each page
    and a small page cache, so it never has to collect the sizes of all groups.
    """

    def __init__(self, line: DataFrame):
        stats = line.agg(
            *(F.zeroifnull(F.max(name)) for name in ("row_no", "end", "whole"))
        )
        n_rows, self.total, self.largest = stats.first()
        page_rows = max(_MIN_PAGE_ROWS, math.isqrt(n_rows))
        self._groups = materialize_step(
            line.where(F.col("place") == F.col("first")).select(
                F.expr(f"row_no div {page_rows}").alias("page"),
                "begin",
                (F.col("begin") + F.col("whole")).alias("end"),
                "row_no",
            )
        )
        page_index = self._groups.groupBy("page").min("begin").toArrow().sort_by("page")
        self._page_numbers, self._page_begins = (
            column.to_numpy() for column in page_index.columns
        )
        self._pages: dict[int, np.ndarray] = {}

    def at_or_before(self, offset: int, stride: int) -> int:
        """Round ``offset`` down to a boundary. ``stride`` is the expected step, for prefetching."""
        return self.total if offset >= self.total else self.group_at(offset, stride)[0]

    def at_or_after(self, offset: int, stride: int) -> int:
        """Round ``offset`` up to a boundary."""
        offset = min(offset, self.total)
        return 0 if offset <= 0 else self.group_at(offset - 1, stride)[1]

    def group_at(self, offset: int, stride: int) -> list[int]:
        """Return the start, end and first row number of the group containing ``offset``."""
        page = self._page_of(offset)
        if page not in self._pages:
            prefetch_offsets = (
                offset + step * stride for step in range(_PAGES_PER_READ)
            )
            self._read(
                {
                    self._page_of(pos)
                    for pos in prefetch_offsets
                    if 0 <= pos < self.total
                }
            )
        groups = self._pages[page]
        return groups[:, np.searchsorted(groups[0], offset, "right") - 1].tolist()

    def _page_of(self, offset: int) -> int:
        return int(
            self._page_numbers[np.searchsorted(self._page_begins, offset, "right") - 1]
        )

    def _read(self, pages: set[int]) -> None:
        if len(self._pages.keys() | pages) > _PAGES_KEPT:
            self._pages.clear()
        missing = list(pages - self._pages.keys())
        fetched = (
            self._groups.where(F.col("page").isin(missing)).toArrow().sort_by("begin")
        )
        groups = np.array([column.to_numpy() for column in fetched.columns])
        self._pages.update({page: groups[1:, groups[0] == page] for page in missing})


def _find_min_capacity(boundaries: _GroupBoundaries, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.at_or_before(offset + capacity, capacity)
        return offset == boundaries.total

    avg_size = -(-boundaries.total // n_shards)
    # Greedy packing wastes less than one group per shard, so average + largest group always fits.
    candidates = range(
        max(avg_size, boundaries.largest, 1), avg_size + boundaries.largest + 2
    )
    return candidates[bisect_left(candidates, True, key=is_feasible)]


def _find_shard_boundaries(
    boundaries: _GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard, followed by the end offset of the last.

    Forward and backward greedy passes bound each split point. Shard sizes are balanced within
    those bounds, because a forward pass alone would leave all the slack in the last shards.
    """
    lower_bounds = [boundaries.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(
            boundaries.at_or_after(lower_bounds[-1] - capacity, -capacity)
        )
    split_points = [0]
    for n_remaining in range(n_shards, 0, -1):
        start = split_points[-1]
        stride = max(1, (boundaries.total - start) // n_remaining)
        target = start + stride
        below = boundaries.at_or_before(target, stride)
        above = boundaries.at_or_after(target, stride)
        nearest = below if start < below and target - below <= above - target else above
        upper_bound = boundaries.at_or_before(start + capacity, stride)
        split_points.append(
            min(max(nearest, lower_bounds[n_remaining - 1]), upper_bound)
        )
    return split_points


def _build_shard_table(
    df: DataFrame, boundaries: _GroupBoundaries, split_points: list[int]
) -> DataFrame:
    shards = [
        {
            "shard": shard,
            "low": low,
            "high": high,
            "first_row": boundaries.group_at(low, high - low)[2],
        }
        for shard, (low, high) in enumerate(pairwise(split_points))
        if low < high
    ]
    offset_fields = dict.fromkeys(["low", "high", "first_row"], pa.int64())
    schema = pa.schema({"shard": pa.int32(), **offset_fields})
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(shards, schema))
