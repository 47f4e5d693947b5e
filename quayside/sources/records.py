"""Parsing and schema inference for JSON records with no declared schema."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quayside.errors import QuaysideError
from quayside.functions.columns import column
from quayside.session import settings
from quayside.sources.responses import NUMBER_MARKER, quote_fractional_numbers

_JSON_NAME_KEY = "json_name"


def extract_json_records(
    parsed_responses: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract each JSON ``record`` from valid responses, with ``response_id`` and ``record_no``."""
    records = F.from_json(
        quote_fractional_numbers(F.col("body"), NUMBER_MARKER), "results array<string>"
    )["results"]
    exploded_df = parsed_responses.where("good").select(
        *passthrough_cols, "response_id", F.posexplode(records)
    )
    record_json = F.regexp_replace("col", f'"{NUMBER_MARKER}([^"]*+)"', "$1").alias(
        "record"
    )
    return exploded_df.select(
        *passthrough_cols,
        record_json,
        "response_id",
        (F.col("pos") + 1).alias("record_no"),
    )


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from JSON Lines files, with null ``response_id`` and ``record_no``."""
    json_records = spark.read.text(path).toDF("record").where(F.trim("record") != "")
    return json_records.selectExpr(
        "record", "bigint(NULL) AS response_id", "int(NULL) AS record_no"
    )


def parse_records(
    json_records: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Parse ``record`` into one column per field, followed by the other input columns.

    A malformed record fails the job. Without a schema, one is inferred from all the records, so
    rare and nested fields are kept. For duplicate keys, the last value is used. Spark column names
    are case-insensitive, so colliding names get trailing underscores; ``get_json_field_names``
    returns the original names.
    """
    schema = schema or _infer_schema(json_records)
    record = quote_fractional_numbers(F.col("record"))
    parsed = F.from_json(
        record, _fractional_types_to_string(schema), {"mode": "FAILFAST"}
    )
    passthrough_schema = json_records.drop("record").schema
    names = _deduplicate_field_names(StructType([*schema, *passthrough_schema])).names
    fields = F.inline(F.array(parsed.cast(_deduplicate_field_names(schema))))
    parsed_df = json_records.select(fields, *passthrough_schema.names).toDF(*names)
    column_metadata = [{_JSON_NAME_KEY: name} for name in schema.names] + [{}] * len(
        passthrough_schema
    )
    return parsed_df.select(
        [
            column(name).alias(name, metadata=meta)
            for name, meta in zip(names, column_metadata, strict=True)
        ]
    )


def get_json_field_names(df: DataFrame) -> dict[str, str]:
    """Map each column created by ``parse_records`` to its original JSON field name."""
    return {
        f.name: f.metadata[_JSON_NAME_KEY]
        for f in df.schema
        if _JSON_NAME_KEY in f.metadata
    }


def extract_record_fields(
    parsed_responses: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return the ``field_name`` and JSON type (``kind``) of every top-level record field.

    The responses must be parsed with ``ANY_FIELDS``. The types are ``null``, ``boolean``,
    ``integer``, ``number``, ``string``, ``array`` and ``object``. A record without fields produces
    one row with a null name.
    """
    records = parsed_responses.select(
        *passthrough_cols, F.explode("records").alias("_record")
    )
    passthrough_names = records.columns[:-1]
    entries = F.map_entries("_record")
    keys = F.map_keys("_record")
    deduplicated_entries = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry.key) > index,
    )
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    entries = F.when(has_duplicate_keys, deduplicated_entries).otherwise(entries)
    fields = records.select(
        *passthrough_names, F.inline_outer(entries).alias("field_name", "_value")
    )
    dtype = F.col("_dtype")
    json_type = (
        F.when(dtype == "STRING", "string")
        .when(dtype.startswith("ARRAY"), "array")
        .when(dtype.startswith("OBJECT"), "object")
        .when(dtype == "BIGINT", "integer")
        .when(dtype == "BOOLEAN", "boolean")
        .when(dtype != "VOID", "number")
        .otherwise("null")
    )
    typed_fields = fields.withColumn("_dtype", F.schema_of_variant("_value"))
    return typed_fields.select(
        *passthrough_names, "field_name", json_type.alias("kind")
    )


def inferred_type(json_types: Column) -> Column:
    """Infer a column type from a set of JSON types, using string if incompatible or all null."""
    observed_types = F.array_join(F.sort_array(F.array_remove(json_types, "null")), " ")
    return (
        F.when(observed_types.isin("boolean", "array"), observed_types)
        .when(observed_types == "integer", "bigint")
        .when(observed_types.isin("number", "integer number"), "double")
        .when(observed_types == "object", "struct")
        .otherwise("string")
    )


def _infer_schema(json_records: DataFrame) -> StructType:
    with settings(
        json_records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": True}
    ):
        variant_schema = json_records.agg(
            F.schema_of_variant_agg(F.parse_json("record"))
        ).first()[0]
    # Variant schemas use OBJECT where DDL uses STRUCT. Replace it except inside quoted names.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _to_storable_type(DataType.fromDDL(ddl))
    if not isinstance(schema, StructType):
        raise QuaysideError(
            "No fields to infer a schema from: there must be records, all objects"
        )
    return schema


def _to_storable_type(dtype: DataType) -> DataType:
    """Convert decimals to doubles, mixed and null types to strings, and empty structs to maps."""
    match dtype:
        case StructType() if dtype.fields:
            return StructType(
                [StructField(f.name, _to_storable_type(f.dataType)) for f in dtype]
            )
        case StructType():
            return MapType(StringType(), StringType())
        case ArrayType():
            return ArrayType(_to_storable_type(dtype.elementType))
        case DecimalType() | DoubleType():
            return DoubleType()
        case LongType() | BooleanType():
            return dtype
    return StringType()


def _fractional_types_to_string(dtype: DataType) -> DataType:
    match dtype:
        case StructType():
            fields = [
                StructField(f.name, _fractional_types_to_string(f.dataType))
                for f in dtype
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(_fractional_types_to_string(dtype.elementType))
    return StringType() if isinstance(dtype, FractionalType) else dtype


def _deduplicate_field_names(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_deduplicate_field_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    fields = {}
    for field in dtype:
        name = field.name
        while name.lower() in fields:
            name += "_"
        fields[name.lower()] = StructField(
            name, _deduplicate_field_names(field.dataType)
        )
    return StructType(list(fields.values()))
