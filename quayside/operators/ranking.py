"""Select the top N rows per group.

Spark applies the group limit within each input partition before shuffling, so a group of any
size sends only a few rows per partition to its final task. This holds for limits up to
``spark.sql.optimizer.windowGroupLimitThreshold`` rows per group (1,000 by default).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_cols``."""
    order_by = [F.desc(name) for name in version_cols]
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``n`` rows per group."""
    row_hash = F.xxhash64(F.lit(seed), *keys, id_col)
    return top_per_group(df, keys, [row_hash, id_col], n, "_place").drop("_place")
