"""Profiling and data quality checks for string columns, using one scan per table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.functions.numbers import to_double, to_integer
from quayside.functions.text import PLACEHOLDERS, fold, nullify_placeholder
from quayside.operators.cleaning import select_columns
from quayside.operators.frames import string_columns, create_literal_table, union_all
from quayside.operators.joins import join_skewed

_COLUMN_KEY = ["table_name", "column_name"]


def unpivot_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all string columns into rows of ``table_name``, ``column_name`` and ``value``."""
    return union_all(
        df.unpivot(
            [], [*map(column, string_columns(df))], "column_name", "value"
        ).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
        if string_columns(df)
    )


def count_placeholders(
    tables: Mapping[str, DataFrame],
    placeholders: Sequence[str] = PLACEHOLDERS,
    extra_placeholders: Sequence[str] = ("n/a",),
) -> DataFrame:
    """Count each null placeholder variant; ``listed`` flags those that cleaning would catch."""
    return (
        unpivot_text_columns(tables)
        .where(fold("value").isin(*placeholders, *extra_placeholders))
        .groupBy(*_COLUMN_KEY, F.col("value").alias("token"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("listed", F.col("token").isin(*placeholders))
    )


def profile_text_columns(
    tables: Mapping[str, DataFrame], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Profile string columns: missing, distinct and numeric counts, max length, numeric range."""
    value, number = F.col("value"), F.col("number")
    # Aggregate first so that each distinct value is measured and parsed only once.
    histogram_df = (
        unpivot_text_columns(tables)
        .groupBy(*_COLUMN_KEY, nullify_placeholder(value, placeholders).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return (
        _add_zero_counts(histogram_df, tables)
        .withColumn("number", to_double(value))
        .groupBy(*_COLUMN_KEY)
        .agg(
            _count_where(F.lit(True)).alias("n_rows"),
            _count_where(value.isNull()).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            _count_where(number.isNotNull()).alias("n_numeric"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def check_rules(
    tables: Mapping[str, DataFrame],
    rules_df: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Count the failures of each data quality rule in ``rules_df``.

    A rule has ``rule_id``, ``table_name``, ``column_name``, ``value_type``, ``required``,
    ``min_value`` and ``max_value``. Only columns with rules are read. Their values are
    pre-aggregated by the properties that rules check, so more rules do not multiply the work.
    """
    checked_cols = (
        _text_columns(tables).join(rules_df, _COLUMN_KEY, "left_semi").collect()
    )
    if checked_cols:
        tables = {
            name: select_columns(
                df, [col for table, col in checked_cols if table == name]
            )
            for name, df in tables.items()
        }
    value = F.col("value")
    number = F.col("number")
    missing = F.col("missing")
    histogram_df = (
        unpivot_text_columns(tables)
        .withColumn("value", nullify_placeholder(value, placeholders))
        .groupBy(
            *_COLUMN_KEY,
            value.isNull().alias("missing"),
            to_integer(value).isNotNull().alias("is_integer"),
            to_double(value).alias("number"),
        )
        .agg(F.count("*").alias("n"))
    )
    # Null for non-numeric types, which have neither type nor range failures.
    matches_type = F.when(F.col("value_type") == "int", F.col("is_integer")).when(
        F.col("value_type") == "double", number.isNotNull()
    )
    out_of_range = (number < F.col("min_value")) | (number > F.col("max_value"))
    failures = {
        "null_failures": missing & F.col("required"),
        "type_failures": ~missing & ~matches_type,
        "range_failures": matches_type & out_of_range,
    }
    present = F.count("n") > 0
    return (
        join_skewed(
            _add_zero_counts(histogram_df, tables), rules_df, _COLUMN_KEY, "inner"
        )
        .unionByName(rules_df, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            present.alias("present"),
            *(
                F.when(present, _count_where(cond)).alias(name)
                for name, cond in failures.items()
            ),
        )
        .withColumn("passed", F.greatest(*failures).eqNullSafe(0))
    )


def _text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    pairs = [(name, col) for name, df in tables.items() for col in string_columns(df)]
    table_names, column_names = zip(*pairs, strict=True)
    spark = next(iter(tables.values())).sparkSession
    return create_literal_table(spark, table_name=table_names, column_name=column_names)


def _add_zero_counts(
    histogram_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a zero-count row per column so that columns of empty tables are still reported."""
    zero_counts_df = _text_columns(tables).withColumn("n", F.lit(0))
    return histogram_df.unionByName(zero_counts_df, allowMissingColumns=True)


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
