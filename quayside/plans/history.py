"""Submission history jobs: retries, point-in-time snapshots, change feeds and duplicates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import join_skewed
from quayside.operators.ordered import OrderedGroups
from quayside.operators.publication import VERSION_ORDER, accepted_versions
from quayside.operators.ranking import top_per_group
from quayside.plans.films import FILM_CONTRACT, get_published_rows, read_submissions
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import materialize


def submission_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count and duration per round, where a round ends when a file is accepted."""
    validation_results = read_submissions(spark, data_dir).verdicts()
    attempts = materialize(
        validation_results.dropna(subset="filename").select(
            "filename", *VERSION_ORDER, "accepted"
        )
    )
    started_at = F.min("submitted_at")
    ended_at = F.max("submitted_at")
    return (
        OrderedGroups.of(attempts, ["filename"], VERSION_ORDER)
        .with_sum_before("accepted_before", F.col("accepted").cast("int"))
        .table()
        .groupBy("filename", (F.col("accepted_before") + 1).alias("round_no"))
        .agg(
            F.count("*").alias("attempts"),
            started_at.alias("started_at"),
            (ended_at - started_at).cast("bigint").alias("seconds"),
            F.max(F.when(F.col("accepted"), F.col("submission_id"))).alias(
                "accepted_id"
            ),
        )
    )


def films_as_of(
    spark: SparkSession, data_dir: str, *, moment: str = "2025-04-01"
) -> DataFrame:
    """Rebuild a snapshot of the film table from the submissions received before ``moment``."""
    submissions = read_submissions(spark, data_dir)
    received_notices = submissions.notices.where(F.col("received_at") < moment)
    return get_published_rows(replace(submissions, notices=received_notices)).drop(
        "row_no"
    )


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-file resubmissions into a change feed of inserted and deleted rows."""
    submissions = read_submissions(spark, data_dir)
    accepted = materialize(
        accepted_versions(submissions.verdicts()).select(PARTITION_KEY, *VERSION_ORDER)
    )
    versions = materialize(
        OrderedGroups.of(accepted, [PARTITION_KEY], VERSION_ORDER)
        .with_next("successor_id", F.col("submission_id"))
        .table()
        .select(PARTITION_KEY, "submission_id", "successor_id")
    )
    # Emit each row as +1 for its own submission and -1 for the next one to avoid a self-join.
    deltas = F.stack(F.lit(2), "submission_id", F.lit(1), "successor_id", F.lit(-1))
    return (
        submissions.typed_rows_of(versions)
        .select(
            PARTITION_KEY, *FILM_CONTRACT.names, deltas.alias("submission_id", "delta")
        )
        .dropna(subset="submission_id")
        .groupBy(PARTITION_KEY, "submission_id", *FILM_CONTRACT.names)
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted submissions that duplicate an earlier one under any key, ignoring row order.

    Each submission is fingerprinted by the sums of three 64-bit row hashes. Sums are
    order-independent, account for duplicate rows, and allow partial aggregation before the shuffle.
    """
    submissions = read_submissions(spark, data_dir)
    values = [
        field.parse(submissions.cell(field.name)) for field in FILM_CONTRACT.fields
    ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28)")) for seed in range(3)
    ]
    dedup_keys = ["content", "n_rows"]
    validation_results = submissions.verdicts(content=F.array(*hash_sums))
    fingerprints = materialize(
        validation_results.where(F.col("accepted") & (F.col("n_rows") > 0)).select(
            "filename", *VERSION_ORDER, *dedup_keys
        )
    )
    originals = top_per_group(
        fingerprints, dedup_keys, VERSION_ORDER, 1, "place"
    ).select(
        *dedup_keys,
        F.col("submission_id").alias("original_id"),
        F.col("filename").alias("original_key")
    )
    return (
        join_skewed(fingerprints, originals, dedup_keys)
        .where(F.col("submission_id") != F.col("original_id"))
        .select(
            "submission_id",
            "filename",
            "original_id",
            (F.col("filename") == F.col("original_key")).alias("same_key"),
            "n_rows",
        )
    )
