"""Enrich a DataFrame with columns from a lookup table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.functions.columns import column
from quayside.operators.grouping import Grouping
from quayside.operators.joins import join_skewed


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    column_mapping: Mapping[str, str],
    *,
    salt: bool = False,
) -> DataFrame:
    """Left-join columns of ``right`` onto ``left``; ``column_mapping`` maps old names to new.

    Rows with a null or unmatched join key get nulls. Duplicate keys on the right produce one row
    per match: nothing is deduplicated silently.

    Spark detects skew by compressed size, so it misses large numbers of identical rows. Use
    ``salt`` where these may occur; it costs an extra scan of the left side's keys.
    """
    collisions = sorted(set(column_mapping.values()) & set(left.columns))
    if collisions:
        raise ValueError(
            f"Rename {collisions}: the left table has columns of these names"
        )
    lookup_cols = [column(old).alias(new) for old, new in column_mapping.items()]
    right = right.select(column(right_on).alias(left_on), *lookup_cols)
    if salt:
        return Grouping.of(left, [left_on]).join_salted(left, right)
    return join_skewed(left, right, left_on)
