"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.frames import ensure_min_partitions

PERSON_SCHEMA = (
    "url string, name string, height string, mass string, hair_color string, skin_color string, "
    "eye_color string, birth_year string, gender string, homeworld string, films array<string>, "
    "species array<string>, vehicles array<string>, starships array<string>, created string, "
    "edited string"
)
PLANET_SCHEMA = (
    "url string, name string, rotation_period string, orbital_period string, diameter string, "
    "climate string, gravity string, terrain string, surface_water string, population string, "
    "residents array<string>, films array<string>, created string, edited string"
)
SCHEMAS = {
    "api_responses": (
        "response_id bigint, listing_id bigint, endpoint string, page_no int, request_url string, "
        "requested_at timestamp_ntz, http_status int, body string"
    ),
    "raw_people": PERSON_SCHEMA,
    "raw_planets": PLANET_SCHEMA,
    "linked_resources": "url string, endpoint string, name string",
    "submissions": (
        "submission_id bigint, filename string, submitter string, submitted_at timestamp_ntz, "
        "received_at timestamp_ntz, frame_columns array<struct<column_name string, dtype string>>"
    ),
    "submission_rows": (
        "submission_id bigint, row_no bigint, name string, lead_actor string, rating string, "
        "other_cells array<struct<column_name string, cell string>>"
    ),
    "film_files": "filename string, modified_at timestamp_ntz, csv_text string",
    "field_rules": (
        "rule_id bigint, table_name string, column_name string, value_type string, "
        "required boolean, min_value double, max_value double"
    ),
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API response log with enough partitions to parse it on all cores."""
    return ensure_min_partitions(read_input(spark, data_dir, "api_responses"))


def read_archive(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read ``filename``, ``csv_text`` and any extra columns from the film file archive."""
    return read_input(spark, data_dir, "film_files").select(
        "filename", "csv_text", *extra_cols
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw people and planets tables, keyed by table name."""
    return {
        name: read_input(spark, data_dir, name)
        for name in ("raw_people", "raw_planets")
    }
