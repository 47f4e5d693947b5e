"""Imputation of a positive measure from another and a group, such as mass from height and species.

The model is a power law with a shared exponent and a per-group coefficient. It is fitted using
only medians, so it is robust to order-of-magnitude outliers. Logarithms are discretized into
one-percent bins, which bounds the memory a median needs regardless of group size and makes the
fit deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators.joins import join_skewed
from quayside.storage.scratch import materialize

_BINS_PER_LOG_UNIT = 100
# Minimum row count for a group to use its own medians instead of the global ones.
_MIN_GROUP_ROWS = 3
# Cap on a row's weight in the exponent fit, which is its distance in bins from the group's median.
_MAX_LEVERAGE = 25
# Sizes more than this many bins (about 7x) from the group's median are treated as data errors.
_MAX_PLAUSIBLE = 200
_MAX_EXPONENT = 10.0
_MAX_LOG = 700.0


@dataclass(frozen=True)
class PowerLaw:
    """A power-law model fitted on a DataFrame of ``group``, ``size`` and ``target``.

    Each curve passes through the median size and target of its group. Rare or unseen groups fall
    back to the global medians.
    """

    exponent: float
    overall: Row
    groups: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PowerLaw":
        """Fit on the rows with a positive target. Group and size may be null."""
        x, y, n = F.col("x"), F.col("y"), F.col("n")
        bin_counts = materialize(
            train_df.select(
                _group(),
                _to_log_bin("size").alias("x"),
                _to_log_bin("target").alias("y"),
            )
            .dropna(subset="y")
            .groupBy("_group", "x", "y")
            .agg(F.count("*").alias("n"))
        )
        median_exprs = [
            F.percentile(x, 0.5, n).alias("_x"),
            F.percentile(y, 0.5, n).alias("_y"),
        ]
        group_medians = materialize(
            bin_counts.groupBy("_group")
            .agg(*median_exprs, F.sum(n).alias("n"))
            .where(n >= _MIN_GROUP_ROWS)
            .drop("n")
        )
        dx, dy = x - F.col("_x"), y - F.col("_y")
        slope = F.round(_clip(dy / dx, _MAX_EXPONENT), 2)
        weight = n * F.ceil(F.least(F.abs(dx), F.lit(_MAX_LEVERAGE)))
        joined_df = join_skewed(bin_counts, group_medians, "_group", "inner").where(
            dx != 0
        )
        exponent = joined_df.agg(F.percentile(slope, 0.5, weight)).first()[0]
        return cls(
            exponent or 0.0, bin_counts.agg(*median_exprs).first(), group_medians
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a positive prediction from ``group`` and ``size``; null if no rows were fitted."""
        dx = F.ln("size") * _BINS_PER_LOG_UNIT - F.coalesce(
            "_x", F.lit(self.overall["_x"])
        )
        dy = F.when(F.abs(dx) <= _MAX_PLAUSIBLE, dx * self.exponent).otherwise(0)
        log_pred = (
            F.coalesce("_y", F.lit(self.overall["_y"])) + dy
        ) / _BINS_PER_LOG_UNIT
        joined_df = join_skewed(df.select("*", _group()), self.groups, "_group")
        return joined_df.select(
            *df.columns, F.exp(_clip(log_pred, _MAX_LOG)).alias(output_col)
        )


def _group() -> Column:
    """Wrap ``group`` in a struct to make a null-safe join key, so nulls form their own group."""
    return F.struct("group").alias("_group")


def _to_log_bin(name: str) -> Column:
    return F.rint(F.ln(name) * _BINS_PER_LOG_UNIT).cast("int")


def _clip(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
