"""Score items from ratings while accounting for rater bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.grouping import Grouping
from quayside.operators.joins import join_skewed
from quayside.storage.scratch import iterate, materialize


def compute_rater_deviations(
    ratings_df: DataFrame, item_cols: Sequence[str], rater_col: str, rating_col: str
) -> DataFrame:
    """Compute each rater's mean absolute deviation (``mean_gap``) from other raters' item means.

    ``n_compared`` counts ratings of items that another rater also rated. The leave-one-out mean
    is derived by subtracting the rater's totals from the item's, which avoids pairing raters.
    """
    n, rating = F.col("n"), F.col(rating_col)
    df = materialize(
        ratings_df.groupBy(*item_cols, rater_col, rating_col).agg(
            F.count("*").alias("n")
        )
    )
    by_item = Grouping.of(df, item_cols)
    by_item_rater = Grouping.of(df, [*item_cols, rater_col])
    df = by_item.with_aggregates(df, all_n=F.sum(n), all_sum=F.sum(n * rating))
    df = by_item_rater.with_aggregates(df, own_n=F.sum(n), own_sum=F.sum(n * rating))
    others_mean = (F.col("all_sum") - F.col("own_sum")) / (
        F.col("all_n") - F.col("own_n")
    )
    return (
        df.where(F.col("all_n") > F.col("own_n"))
        .groupBy(rater_col)
        .agg(
            F.sum(n).alias("n_compared"),
            (F.sum(n * F.abs(rating - others_mean)) / F.sum(n)).alias("mean_gap"),
        )
    )


def debiased_scores(
    ratings_df: DataFrame,
    item_cols: Sequence[str],
    rater_col: str,
    rating_col: str,
    n_iter: int = 10,
    damping: float = 5.0,
) -> DataFrame:
    """Return ``n_ratings`` and a ``score`` corrected for rater bias for each item.

    Each iteration sets scores to the mean of (rating - offset), then rater offsets to the mean
    of (rating - score), shrunk toward 0 with ``damping`` as a pseudo-count. The ratings are
    materialized once; only the latest offsets are kept between iterations.
    """
    if n_iter < 1:
        raise ValueError("At least one sweep is needed")
    n, total = F.col("n"), F.col("total")
    item_rater_df = materialize(
        ratings_df.groupBy(F.struct(*item_cols).alias("key"), rater_col).agg(
            F.count("*").alias("n"), F.sum(rating_col).alias("total")
        )
    )
    # Assign each item a numeric surrogate key so that the iterations shuffle only numbers.
    items_df = materialize(
        item_rater_df.select("key")
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    edges_df = materialize(join_skewed(item_rater_df, items_df, "key").drop("key"))

    def compute_scores(offsets_df: DataFrame) -> DataFrame:
        score = F.sum(total - n * F.zeroifnull("offset")) / F.sum(n)
        by_item = join_skewed(edges_df, offsets_df, rater_col).groupBy("item")
        return by_item.agg(F.sum(n).alias("n_ratings"), score.alias("score"))

    def update_offsets(offsets_df: DataFrame) -> DataFrame:
        offset = F.sum(total - n * F.col("score")) / (F.sum(n) + damping)
        by_rater = join_skewed(edges_df, compute_scores(offsets_df), "item").groupBy(
            rater_col
        )
        return by_rater.agg(offset.alias("offset"))

    offsets_df = iterate(
        edges_df.select(rater_col, F.lit(0.0).alias("offset")).limit(0),
        update_offsets,
        n_iter - 1,
    )
    return items_df.join(compute_scores(offsets_df), "item").select(
        "key.*", "n_ratings", "score"
    )
