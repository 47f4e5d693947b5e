"""Detection and handling of skewed groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import join_skewed
from quayside.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.quayside.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 1_000_000
# Expected number of rows sampled from a group at the size limit.
_TARGET_SAMPLE_ROWS = 500
_MAX_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class Grouping:
    """A skew-aware grouping. ``large`` lists the groups above the size limit, if there are any.

    ``n_slices`` is the total number of tasks needed to process the large groups.
    """

    keys: Sequence[str]
    large: DataFrame | None
    n_slices: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Grouping":
        """Detect large groups by estimating group sizes from a sample.

        The estimate only selects a group's execution strategy. Both strategies are exact and
        use all of its rows.
        """
        conf = df.sparkSession.conf
        max_rows = int(conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))
        sample_fraction = min(1.0, _TARGET_SAMPLE_ROWS / max_rows)
        size_estimates = (
            df.select(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(F.struct(*keys).alias("_group"))
            .agg((F.count("*") / sample_fraction / max_rows).alias("n_slices"))
            .where(F.col("n_slices") > 1)
            .persist()
        )
        try:
            if size_estimates.isEmpty():
                return cls(keys, None, 0)
            large_groups = materialize(size_estimates)
        finally:
            size_estimates.unpersist()
        n_slices = large_groups.agg(F.ceil(F.sum("n_slices"))).first()[0] or 1
        # The slice count is an upper bound on the number of large groups.
        can_broadcast = n_slices <= _MAX_BROADCAST_GROUPS
        return cls(
            keys, F.broadcast(large_groups) if can_broadcast else large_groups, n_slices
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those of regular and of large groups, adding their keys as ``_group``."""
        keyed_df = df.withColumn("_group", F.struct(*self.keys))
        return (
            join_skewed(keyed_df, self.large, "_group", "left_anti"),
            join_skewed(keyed_df, self.large, "_group", "left_semi"),
        )

    def with_aggregates(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row.

        Regular groups use a window, which takes one shuffle. Large groups are not repartitioned
        by key; their aggregates are computed separately and joined back.
        """
        window = Window.partitionBy(*self.keys)
        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if self.large is None:
            return df.withColumns(window_exprs)
        keyed_df = materialize(df).withColumn("_group", F.struct(*self.keys))
        regular_df, large_df = self.split(keyed_df)
        agg_df = large_df.groupBy("_group").agg(
            *(a.alias(name) for name, a in aggregates.items())
        )
        joined_df = join_skewed(
            keyed_df.drop(*aggregates), materialize(agg_df), "_group", "inner"
        )
        return (
            regular_df.withColumns(window_exprs).unionByName(joined_df).drop("_group")
        )

    def join_salted(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Left-join ``right_df`` on the grouping keys, salting the keys of large groups.

        Only the rows of ``right_df`` that match a large group are replicated, once per salt.
        """
        if self.large is None:
            return join_skewed(left_df, right_df, self.keys)

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            keyed_df = df.withColumn("_group", F.struct(*self.keys))
            sized_df = join_skewed(
                keyed_df, self.large.toDF("_group", "_n_slices"), "_group"
            )
            return sized_df.withColumn("_salt", salt).drop("_group", "_n_slices")

        n_salts = F.coalesce(F.ceil("_n_slices"), F.lit(1)).cast("int")
        # Derive the salt from the partition id so it is deterministic across task retries.
        salted_df = with_salt(left_df, F.spark_partition_id() % n_salts)
        replicated_df = with_salt(
            right_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return join_skewed(salted_df, replicated_df, [*self.keys, "_salt"]).drop(
            "_salt"
        )
