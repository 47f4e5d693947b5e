"""Exact order statistics from histograms.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. Running
totals over a histogram give the same results for groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordered import OrderedGroups
from quayside.storage.scratch import materialize


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``n_smaller`` and ``n_values`` to a histogram with one row per group and value.

    ``n_smaller`` counts the group's smaller values and ``n_values`` all of them, excluding nulls.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    groups = OrderedGroups.of(materialize(df), keys, [value_col])
    return (
        groups.with_sum_before("n_smaller", weight)
        .with_total("n_values", weight)
        .table()
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at the one-based ``rank`` in sorted order."""
    return F.max(F.when(F.col("n_smaller") < rank, F.col(value_col)))


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a ranked histogram to the nearest-rank quantile at ``fraction``."""
    return value_at(value_col, F.col("n_values") * fraction)


def median(value_col: str) -> Column:
    """Aggregate a ranked histogram to its median, averaging the middle two for an even count."""
    upper_median = value_at(value_col, (F.col("n_values") + 1) / 2)
    return quantile(value_col, 0.5) / 2 + upper_median / 2
