"""Cluster spelling variants of a name without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import fold, one_edit_patterns
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_skewed
from quayside.storage.scratch import materialize


def spelling_groups(df: DataFrame, spelling_col: str, context_col: str) -> DataFrame:
    """Return each distinct spelling with its ``n_rows``, ``canonical`` form and ``group_size``.

    Two spellings are linked if they share a ``context_col`` value and are within one edit after
    normalization. Each connected component is a group; its most frequent spelling is canonical.
    """
    counts_df = materialize(
        df.where(F.col(spelling_col).isNotNull())
        .groupBy(F.col(spelling_col).alias("node"), F.col(context_col).alias("context"))
        .agg(F.count("*").alias("n_rows"))
    )
    members_df = (
        counts_df.groupBy("node")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(
            connected_components(_build_spelling_edges(counts_df.dropna())),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(F.struct(-F.col("n_rows"), "node"))["node"].alias("canonical"),
        F.count("*").alias("group_size"),
    )
    return join_skewed(members_df, groups_df, "component").select(
        F.col("node").alias(spelling_col), "n_rows", "canonical", "group_size"
    )


def _build_spelling_edges(df: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect exactly the linked spellings.

    Spellings that share a context and wildcard pattern are all linked to each other, so one edge
    from each to the smallest of them is enough.
    """
    df = df.select("context", "node", fold("node").alias("form"))
    forms_df = df.select("form").distinct()
    patterns_df = forms_df.withColumn(
        "pattern", F.explode(one_edit_patterns(F.col("form")))
    )
    shared_patterns_df = (
        patterns_df.groupBy("pattern").count().where(F.col("count") > 1)
    )
    # Few patterns are shared. An extra pattern per normalized form links that form's spellings.
    blocking_keys_df = patterns_df.join(
        shared_patterns_df, "pattern", "left_semi"
    ).unionByName(forms_df.withColumn("pattern", F.xxhash64("form")))
    members_df = materialize(
        join_skewed(df, blocking_keys_df, "form", "inner").drop("form")
    )
    roots_df = members_df.groupBy("context", "pattern").agg(F.min("node").alias("b"))
    return join_skewed(members_df, roots_df, ["context", "pattern"]).select(
        F.col("node").alias("a"), "b"
    )
