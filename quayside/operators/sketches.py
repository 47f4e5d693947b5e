"""Approximate column profiling with fixed-size sketches. Only the sketches are shuffled.

Input is in long format with ``column_name`` and ``value``, as produced by ``DataFrame.unpivot``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch retains the 2**14 smallest hashes, for a standard error of 0.8%.
_LOG_SKETCH_SIZE = 14


def distinct_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null count and a ``sketch`` of distinct values for each key and column.

    A theta sketch depends only on the set of values, regardless of order or duplicates.
    """
    # Sketches ignore empty strings, so hash the values first.
    value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    return df.groupBy(*keys, "column_name").agg(
        F.count("value").alias("n_values"),
        F.theta_sketch_agg(value_hash, _LOG_SKETCH_SIZE).alias("sketch"),
    )


def estimate_distinct(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge any subset of ``distinct_sketches`` into ``approx_distinct`` per key and column."""
    merged_sketch = F.theta_union_agg("sketch", _LOG_SKETCH_SIZE)
    return sketches_df.groupBy(*keys, "column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
    )


def estimate_percentiles(
    df: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0001
) -> DataFrame:
    """Estimate each percentile (``pct``) per column, with a rank error within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        df.dropna(subset="value")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", fractions, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select(
            "column_name",
            "n_values",
            F.posexplode("estimates").alias("place", "estimate"),
        )
        .select(
            "column_name",
            F.get(F.lit(list(percentiles)), "place").alias("pct"),
            "n_values",
            "estimate",
        )
    )


def frequent_values(df: DataFrame, support: float) -> DataFrame:
    """Find each column's values with frequency at least ``support``, and none below half of it.

    With 20 / support counters, the frequency error is less than a fifth of ``support``, so
    the threshold is set to three quarters of ``support``.
    """
    n_counters = math.ceil(20 / support)
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(math.ceil(2 / support)), F.lit(n_counters)
    )
    return (
        df.dropna(subset="value")
        .groupBy("column_name")
        .agg(F.count("*").alias("n_values"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("hot_value", "approx_count"),
            "n_values",
        )
        .where(F.col("approx_count") >= F.col("n_values") * support * 0.75)
    )
