"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns, where the left side may be skewed.

    No broadcast is forced: Spark broadcasts a side if it is small enough. Otherwise, adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only do so if the join
    has its own shuffles, not ones shared with an adjacent aggregation on the same key. Adding
    the key's hash to the join condition prevents that sharing without changing the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Cannot join {key!r}: {left_types[key]} against {right_types[key]}"
            )
    left_keys = [column(key) for key in keys]
    right_keys = [F.col(alias) for alias in aliases.values()]
    conditions = [F.hash(*left_keys) == F.hash(*right_keys)]
    conditions += [a == b for a, b in zip(left_keys, right_keys, strict=True)]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, so it shuffles and can spill.

    Spark estimates table size from compressed files and counts an exploded array as one row.
    Millions of addresses can therefore be estimated at a few megabytes and get broadcast.
    """
    return df.hint("merge")


def filter_to_key_range(df: DataFrame, other_df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose ``key_col`` lies between its minimum and maximum in ``other_df``.

    Applied before a join on that column, this lets the scan skip files that cannot match.
    """
    min_key, max_key = other_df.agg(F.min(key_col), F.max(key_col)).first()
    return df.where(F.col(key_col).between(min_key, max_key))


def filter_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not stored yet. Keys must be unique on both sides.

    Existing keys are first semi-joined to the batch, so that a small batch does not trigger
    a shuffle of a large table.
    """
    matched_df = existing_df.select(*keys).join(
        batch_df.select(*keys), list(keys), "left_semi"
    )
    return batch_df.join(matched_df, list(keys), "left_anti")
