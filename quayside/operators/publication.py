"""Derive the version history of each partition key from validation results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ranking import get_latest_records

# Versions are ordered by submission time, not arrival time.
VERSION_ORDER = ("submitted_at", "submission_id")


def version() -> Column:
    """Return a sort key that is greater for later submissions."""
    return F.struct(*VERSION_ORDER)


def accepted_versions(results_df: DataFrame) -> DataFrame:
    """Return results for accepted submissions, with ``filename`` renamed to ``partition_key``."""
    return results_df.where("accepted").withColumnRenamed("filename", "partition_key")


def current_versions(results_df: DataFrame) -> DataFrame:
    """Return the latest accepted version of each partition key."""
    return get_latest_records(
        accepted_versions(results_df), ["partition_key"], VERSION_ORDER
    )


def key_catalog(results_df: DataFrame) -> DataFrame:
    """Return the registration time, version count and current version of each partition key."""
    return (
        accepted_versions(results_df)
        .groupBy("partition_key")
        .agg(
            F.min("submitted_at").alias("registered_at"),
            F.count("*").alias("n_versions"),
            F.max_by("submission_id", version()).alias("submission_id"),
            F.max("submitted_at").alias("updated_at"),
            F.max_by("n_rows", version()).alias("n_rows"),
        )
    )
