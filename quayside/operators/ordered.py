"""Window functions over groups that may be too large for one task.

A plain window sends a whole group to a single task. Here, groups above the size limit are
range-partitioned into consecutive slices. Windows run within each slice, and a small table of
per-slice aggregates carries values across slice boundaries. Results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.grouping import Grouping
from quayside.operators.joins import join_skewed
from quayside.storage.scratch import materialize

_UNSPLIT = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of ordered rows. Create with ``of`` and get the resulting DataFrame with ``table``."""

    _rows: DataFrame
    _order: Sequence[str]
    _has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        copies: bool = False
    ) -> "OrderedGroups":
        """Group by ``keys``. The input is read more than once, so materialize it if expensive.

        Rows in a group must not tie on ``order_by``. Set ``copies`` to allow ties between exact
        duplicates, provided the caller does not care whether they are kept or deduplicated.
        """
        grouping = Grouping.of(df, keys)
        df = df.withColumn("_hash", F.xxhash64(*keys))
        unsplit_cols = {"_group": F.struct(*keys), "_slice": F.lit(_UNSPLIT)}
        if grouping.large is None:
            return cls(df.withColumns(unsplit_cols), order_by, False)
        regular_df, skewed_df = grouping.split(df)
        # Spark resamples range boundaries on each action, so materialize to keep slices stable.
        sliced_df = materialize(
            (skewed_df.distinct() if copies else skewed_df)
            .repartitionByRange(grouping.n_slices, *keys, *order_by)
            .withColumn("_slice", F.spark_partition_id())
        )
        return cls(
            regular_df.withColumns(unsplit_cols).unionByName(sliced_df), order_by, True
        )

    def table(self) -> DataFrame:
        """Return the rows with the columns added so far, dropping internal columns."""
        return self._rows.drop("_hash", "_group", "_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; later steps see only those matching ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's value (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's value (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum over the group's preceding rows, or 0 for the first row."""

        def sum_preceding(col: Column | str, window: WindowSpec) -> Column:
            return F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1))

        df = self._with_carry(
            F.sum(value), lambda window: sum_preceding("_summary", window)
        )
        total = F.zeroifnull(sum_preceding(value, self._within_slice())) + F.zeroifnull(
            "_carry"
        )
        return replace(self, _rows=df.withColumn(name, total).drop("_carry"))

    def with_last_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null value among the group's preceding rows, if any."""

        def get_last_non_null(col: Column | str, window: WindowSpec) -> Column:
            return F.last(col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        slice_last = F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
        df = self._with_carry(
            slice_last, lambda window: get_last_non_null("_summary", window)
        )
        last_value = F.coalesce(
            get_last_non_null(value, self._within_slice()), "_carry"
        )
        return replace(self, _rows=df.withColumn(name, last_value).drop("_carry"))

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum over the whole group."""

        def sum_all(col: Column | str, window: WindowSpec) -> Column:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(col).over(full_window)

        df = self._with_carry(F.sum(value), lambda window: sum_all("_summary", window))
        total = F.coalesce("_carry", sum_all(value, self._within_slice()), F.lit(0))
        return replace(self, _rows=df.withColumn(name, total).drop("_carry"))

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> "OrderedGroups":
        # Wrap in a struct to distinguish a neighbour with a null value from a missing neighbour.
        wrapped = F.struct(value.alias("value"))
        df = self._with_carry(
            boundary_fn(wrapped, F.struct(*self._order)),
            lambda w: offset_fn("_summary").over(w),
        )
        neighbour = F.coalesce(offset_fn(wrapped).over(self._within_slice()), "_carry")[
            "value"
        ]
        return replace(self, _rows=df.withColumn(name, neighbour).drop("_carry"))

    def _within_slice(self) -> WindowSpec:
        # Spark sorts much faster when the leading sort key is numeric rather than a struct.
        return Window.partitionBy("_hash", "_group", "_slice").orderBy(*self._order)

    def _with_carry(
        self, slice_agg: Column, carry_fn: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        """Add ``_carry``, computed by applying ``carry_fn`` to the group's per-slice aggregates."""
        if not self._has_cuts:
            return self._rows.withColumn("_carry", F.lit(None))
        carry_df = (
            self._rows.where(F.col("_slice") != _UNSPLIT)
            .groupBy("_group", "_slice")
            .agg(slice_agg.alias("_summary"))
            .withColumn(
                "_carry", carry_fn(Window.partitionBy("_group").orderBy("_slice"))
            )
        )
        return self._rows.join(
            materialize(carry_df.drop("_summary")), ["_group", "_slice"], "left"
        )


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Materialize the DataFrame and add zero-based row numbers in its current order."""
    # monotonically_increasing_id is the partition ID times 2**33 plus the position within it.
    position = F.monotonically_increasing_id() % 2**33
    indexed_df = materialize(
        df.withColumns({"_partition": F.spark_partition_id(), name: position})
    )
    sizes = indexed_df.groupBy("_partition").count().toArrow().sort_by("_partition")
    offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets_df = df.sparkSession.createDataFrame(
        sizes.set_column(1, "_offset", offsets)
    )
    return (
        join_skewed(indexed_df, offsets_df, "_partition")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_partition", "_offset")
    )
