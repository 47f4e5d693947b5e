"""CSV validation and type inference. See ``csv_files`` for the input records table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import any_of
from quayside.functions.csv_text import unquote
from quayside.functions.numbers import to_double, to_integer
from quayside.operators.contracts import Contract
from quayside.sources.csv_files import (
    cell_value,
    empty_to_null,
    is_data_row,
    trim_if_numeric,
)

# One bit flag per value type, so that a column's types can be aggregated into a bitmask.
_INTEGER, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8


def validate_files(records: DataFrame, contract: Contract) -> DataFrame:
    """Count each file's missing columns, ragged rows and rows with missing or invalid values.

    ``passed`` is true if there are none. Otherwise ``reason`` names the first failed check.
    """

    def count_records(condition: Column) -> Column:
        return F.count_if(is_data_row() & condition)

    missing_column_flags = []
    null_violations = []
    value_violations = []
    for index, field in enumerate(contract.fields):
        in_header = F.array_contains("header", field.name)
        value = F.col(f"_{index}")
        records = records.withColumn(f"_{index}", empty_to_null(cell_value(field.name)))
        missing_column_flags.append((~in_header).cast("int"))
        for rule in field.cell_rules:
            violation = in_header & field.breaks(rule, trim_if_numeric(field, value))
            (null_violations if rule == "not_null" else value_violations).append(
                violation
            )
    reason = (
        F.when(F.col("n_absent") > 0, "absent_column")
        .when(F.col("n_ragged") > 0, "ragged_record")
        .when(F.col("n_incomplete") > 0, "missing_value")
        .when(F.col("n_bad_values") > 0, "bad_value")
    )
    return (
        records.groupBy("filename")
        .agg(
            F.max(sum(missing_column_flags)).alias("n_absent"),
            F.count_if(is_data_row()).alias("n_rows"),
            count_records(F.array_size("cells") != F.array_size("header")).alias(
                "n_ragged"
            ),
            count_records(any_of(null_violations)).alias("n_incomplete"),
            count_records(any_of(value_violations)).alias("n_bad_values"),
        )
        .withColumns({"passed": reason.isNull(), "reason": reason})
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, skipping any row index."""
    value, type_flag = F.col("value"), F.col("kind")
    type_flag_expr = (
        F.when(to_integer(value).isNotNull(), _INTEGER)
        .when(to_double(value).isNotNull(), _DECIMAL)
        .when(value.rlike(r"(?i)\A *(true|false) *\z"), _BOOLEAN)
        .when(value != "", _TEXT)
    )
    type_mask = F.bit_or(type_flag)
    inferred_type = (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _DECIMAL | _INTEGER), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    return (
        records.select("*", F.posexplode("header").alias("place", "column_name"))
        .where((F.col("place") > 0) | (F.col("column_name") != ""))
        .withColumn("value", F.when(is_data_row(), unquote(F.get("cells", "place"))))
        .withColumn("kind", type_flag_expr)
        .groupBy("filename", (F.col("place") + 1).alias("column_no"), "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count(type_flag).alias("n_values"),
            F.count_if(is_data_row() & type_flag.isNull()).alias("n_missing"),
        )
    )
