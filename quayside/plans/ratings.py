"""Jobs that aggregate film ratings across published submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import fold
from quayside.operators.joins import join_skewed
from quayside.operators.ranking import (
    get_latest_records,
    sample_per_group,
    top_per_group,
)
from quayside.operators.scoring import compute_rater_deviations, debiased_scores
from quayside.operators.spelling import spelling_groups
from quayside.plans.films import (
    FILM_KEY,
    get_published_submissions,
    get_published_rows,
    read_submissions,
)
from quayside.sources.inputs import read_input
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import materialize


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published ratings per film, ignoring case and surrounding whitespace in the key."""
    return (
        _read_normalized_rows(spark, data_dir)
        .groupBy(*FILM_KEY)
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("submission_id").alias("n_files"),
            F.avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def top_films_per_actor(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return each lead actor's top ``n`` films by mean rating across published submissions."""
    films = (
        _read_normalized_rows(spark, data_dir)
        .groupBy(*FILM_KEY)
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    sort_order = [F.desc("mean_rating"), F.desc("n_ratings"), "name"]
    return top_per_group(films, ["lead_actor"], sort_order, n, "place").select(
        "lead_actor", "place", "name", "n_ratings", "mean_rating"
    )


def suspect_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    min_compared: int = 10,
    max_deviation: float = 2.0
) -> DataFrame:
    """Flag published submissions with outlier ratings, such as those using a different scale."""
    submissions = read_submissions(spark, data_dir)
    published = get_published_submissions(submissions)
    deviations = compute_rater_deviations(
        submissions.typed_rows_of(published), FILM_KEY, "submission_id", "rating"
    )
    # Round so that floating-point summation order cannot push a value at the threshold over it.
    exceeds_threshold = F.round("mean_gap", 9) > max_deviation
    return (
        published.join(deviations, "submission_id", "left")
        .select(
            PARTITION_KEY, F.zeroifnull("n_compared").alias("n_compared"), "mean_gap"
        )
        .withColumn(
            "suspect",
            ((F.col("n_compared") >= min_compared) & exceeds_threshold).eqNullSafe(
                True
            ),
        )
    )


def debiased_film_scores(
    spark: SparkSession, data_dir: str, *, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Score films across published submissions, correcting for each submission's rating bias."""
    rows = get_published_rows(read_submissions(spark, data_dir))
    return debiased_scores(
        rows, FILM_KEY, "submission_id", "rating", n_iterations, damping
    )


def people_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean published score of the films that each fetched person appears in."""
    resources = (
        read_input(spark, data_dir, "linked_resources")
        .select(F.col("url").alias("link"), fold("name").alias("name"))
        .distinct()
    )
    resource_names = resources.select("name").distinct()
    linked_rows = join_skewed(
        _read_normalized_rows(spark, data_dir), resource_names, "name", "left_semi"
    )
    scores_by_name = linked_rows.groupBy("name").agg(F.avg("rating").alias("score"))
    scores = materialize(
        join_skewed(resources, scores_by_name, "name", "inner").drop("name")
    )
    links = get_latest_records(
        read_input(spark, data_dir, "raw_people"), ["url"], ["edited"]
    ).select("url", F.explode_outer(F.array_distinct("films")).alias("link"))
    return (
        join_skewed(links, scores, "link")
        .groupBy("url")
        .agg(
            F.count("link").alias("n_films"),
            F.count("score").alias("n_rated"),
            F.avg("score").alias("mean_score"),
        )
    )


def review_sample(
    spark: SparkSession, data_dir: str, *, n: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each published submission's rows for manual review."""
    rows = get_published_rows(read_submissions(spark, data_dir))
    return sample_per_group(rows, ["submission_id"], "row_no", n, seed)


def actor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lead actor spellings across all submissions and map each to the most frequent one."""
    return spelling_groups(
        read_input(spark, data_dir, "submission_rows"), "lead_actor", "name"
    )


def _read_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = get_published_rows(read_submissions(spark, data_dir))
    return rows.withColumns({name: fold(name) for name in FILM_KEY})
