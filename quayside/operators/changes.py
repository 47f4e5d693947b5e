"""Upserts, snapshot diffs and change history for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column, is_distinct_from
from quayside.operators.ordered import OrderedGroups


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Upsert source rows into the target, updating only when the source version is greater.

    Both inputs must have one row per key. The ``action`` column records whether a row was
    ``inserted``, ``updated`` or ``kept``.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new[version_col] > old[version_col], "updated")
        .otherwise("kept")
    )
    return (
        _join_old_and_new(target_df, source_df, key, target_df.columns)
        .select(
            F.when(action == "kept", old).otherwise(new).alias("row"),
            action.alias("action"),
        )
        .select("row.*", "action")
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    version_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two snapshots.

    Both snapshots must have one row per key. The result includes ``changed_columns`` and each
    side's version as ``old_<version_col>`` and ``new_<version_col>``.
    """
    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    changed = [
        F.when(is_matched & is_distinct_from(old[name], new[name]), name)
        for name in columns
    ]
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.array_size("changed_columns") > 0, "changed")
    )
    return (
        _join_old_and_new(old_df, new_df, key, [version_col, *columns])
        .withColumn("changed_columns", F.array_compact(F.array(*changed)))
        .select(
            key,
            change_type.alias("change"),
            "changed_columns",
            old[version_col].alias(f"old_{version_col}"),
            new[version_col].alias(f"new_{version_col}"),
        )
        .where(F.col("change").isNotNull())
    )


def validity_periods(
    df: DataFrame, key: str, version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods, numbered from 1, in which each key's ``columns`` are unchanged.

    A period runs from ``valid_from`` to ``valid_to``, which is the start of the next period, or
    null for the latest one.
    """
    tracked_values = F.struct(*map(column, columns))
    return (
        OrderedGroups.of(
            df.select(key, version_col, *columns), [key], [version_col], copies=True
        )
        .with_previous("_previous", tracked_values)
        .where(is_distinct_from(tracked_values, F.col("_previous")))
        .with_sum_before("_earlier", F.lit(1))
        .with_next("valid_to", column(version_col))
        .table()
        .select(
            key,
            (F.col("_earlier") + 1).cast("int").alias("period_no"),
            *columns,
            column(version_col).alias("valid_from"),
            "valid_to",
        )
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    row = F.struct(*map(column, columns))
    return old.select(key, row.alias("old")).join(
        new.select(key, row.alias("new")), key, "full"
    )
