"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def create_literal_table(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a small DataFrame of strings that Spark reads without starting Python workers."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Spark inlines a regular column's expression into every filter on it, but never a generator's.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before heavy parsing, unless it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )
