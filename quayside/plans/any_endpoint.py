"""Jobs that ingest and clean API endpoints with no declared schema."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from quayside.functions.columns import column
from quayside.functions.numbers import NumberFormat
from quayside.functions.text import PLACEHOLDERS
from quayside.operators.cleaning import CleaningRules
from quayside.operators.frames import union_all
from quayside.plans.people_and_planets import PEOPLE_RULES, PLANET_RULES
from quayside.sources.inputs import read_responses
from quayside.sources.records import (
    get_json_field_names,
    parse_records,
    read_record_files,
    extract_json_records,
)
from quayside.sources.responses import select_best_response_per_page, get_endpoint_pages
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore

KNOWN_NUMBER_FORMATS = {"people": PEOPLE_RULES.numbers, "planets": PLANET_RULES.numbers}

_CELLS_SCHEMA = (
    "endpoint string, response_id bigint, record_no int, field_name string, column_type string, "
    "cell string, double_value double, n_items int"
)


def ingest_any_endpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    endpoint: str = "people",
    record_files: str | None = None,
) -> DataFrame:
    """Ingest an endpoint with an inferred schema, preserving sparse and nested fields.

    Records are read from the JSON Lines folder ``record_files`` if given, otherwise from the
    logged API responses. The stored table also holds each record's response ID and position.
    """
    if record_files:
        json_records = read_record_files(spark, record_files)
    else:
        json_records = materialize(
            extract_json_records(
                get_endpoint_pages(read_responses(spark, data_dir), endpoint)
            )
        )
    raw_df = TableStore(spark, root).write(
        _get_table_name("inferred", endpoint), parse_records(json_records)
    )
    return raw_df.select([column(name) for name in get_json_field_names(raw_df)])


def clean_any_endpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    placeholders: Sequence[str] = PLACEHOLDERS,
    exclude: Sequence[str] = (),
    numbers: Mapping[str, Mapping[str, NumberFormat]] = KNOWN_NUMBER_FORMATS,
    landed: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Ingest and clean every endpoint with an inferred schema, and return one row per cell.

    Placeholders are replaced with null in all top-level string fields not in ``exclude``, and
    the fields in ``numbers`` are parsed where present. Pass endpoint names in ``landed`` to skip
    ingestion and reprocess only those endpoints from their stored raw tables.
    """
    store = TableStore(spark, root)
    cell_dfs = [spark.read.schema(_CELLS_SCHEMA).parquet().limit(0)]
    for endpoint in landed or _land_all(store, read_responses(spark, data_dir)):
        rules = CleaningRules(numbers.get(endpoint, {}), placeholders, exclude)
        cell_dfs.append(
            _unpivot_cells(
                endpoint, clean_landed(store, endpoint, rules, strict=strict)
            )
        )
    return union_all(cell_dfs)


def clean_landed(
    store: TableStore, endpoint: str, rules: CleaningRules, *, strict: bool
) -> DataFrame:
    """Rebuild an endpoint's clean table from its raw table, ignoring rules for missing fields."""
    raw_df = store.read(_get_table_name("inferred", endpoint))
    fields = get_json_field_names(raw_df).items()
    resolved_rules = CleaningRules(
        {
            name: rules.numbers[field]
            for name, field in fields
            if field in rules.numbers
        },
        rules.placeholders,
        [name for name, field in fields if field in rules.exclude],
    )
    output_cols = [
        column(field.name).alias(field.name, metadata=field.metadata)
        for field in raw_df.schema
    ]
    clean_df = resolved_rules.apply(raw_df, strict=strict).select(output_cols)
    return store.write(_get_table_name("inferred_clean", endpoint), clean_df)


def _land_all(store: TableStore, responses: DataFrame) -> list[str]:
    """Write a raw table for each endpoint with a non-empty record, and return those endpoints."""
    json_records = materialize(
        extract_json_records(select_best_response_per_page(responses), "endpoint")
    )
    endpoints_df = (
        json_records.where(F.col("record") != "{}").select("endpoint").distinct()
    )
    endpoints = sorted(row.endpoint for row in endpoints_df.collect())
    for endpoint in endpoints:
        endpoint_records = json_records.where(F.col("endpoint") == endpoint).drop(
            "endpoint"
        )
        store.write(
            _get_table_name("inferred", endpoint), parse_records(endpoint_records)
        )
    return endpoints


def _get_table_name(layer: str, endpoint: str) -> tuple[str, str]:
    """Return an endpoint's table name. Names come from the API, so unsafe ones are hashed."""
    is_safe_name = endpoint.isascii() and endpoint.isidentifier() and endpoint[0] != "_"
    digest = hashlib.sha256(endpoint.encode()).hexdigest()
    return layer, endpoint if is_safe_name and len(endpoint) < len(digest) else digest


def _unpivot_cells(endpoint: str, clean_df: DataFrame) -> DataFrame:
    fields = get_json_field_names(clean_df)
    response_id, record_no = (
        column(name) for name in clean_df.columns if name not in fields
    )
    cells = [
        _build_cell_struct(fields[name], column(name), clean_df.schema[name].dataType)
        for name in fields
    ]
    return clean_df.select(
        F.lit(endpoint).alias("endpoint"),
        response_id.alias("response_id"),
        record_no.alias("record_no"),
        F.inline(F.array(cells)),
    )


def _build_cell_struct(field_name: str, value: Column, dtype: DataType) -> Column:
    type_name = dtype.simpleString()
    text = F.lit(None)
    number = F.lit(None)
    n_items = F.lit(None)
    match dtype:
        case DoubleType():
            number = value
        case ArrayType():
            type_name, n_items = "array", F.array_size(value)
        case StructType() | MapType():
            subfields = dtype.names if isinstance(dtype, StructType) else []
            n_non_null = sum(
                (value[name].isNotNull().cast("int") for name in subfields), F.lit(0)
            )
            type_name = "struct"
            n_items = F.when(value.isNotNull(), n_non_null)
        case _:
            text = value
    return F.struct(
        F.lit(field_name).alias("field_name"),
        F.lit(type_name).alias("column_type"),
        text.cast("string").alias("cell"),
        number.cast("double").alias("double_value"),
        n_items.cast("int").alias("n_items"),
    )
