"""Jobs that transform, store and export whole tables."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import column, get_value_by_name
from quayside.functions.text import fold
from quayside.operators.cleaning import rename_columns, replace_columns, select_columns
from quayside.plans.people_and_planets import get_latest_versions
from quayside.sources.inputs import read_input
from quayside.storage.tables import CsvStore, TableStore


def scan_table(
    spark: SparkSession, data_dir: str, *, table: Sequence[str] = ("raw_planets",)
) -> DataFrame:
    """Read a table by its multipart name, using its stored schema."""
    return TableStore(spark, data_dir).read(table)


def project_select(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("name", "homeworld", "mass"),
) -> DataFrame:
    """Select the named columns from ``raw_people``, in the given order."""
    return select_columns(read_input(spark, data_dir, "raw_people"), columns)


def project_rename(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Mapping[str, str] = MappingProxyType({"name": "homeworld_name"}),
) -> DataFrame:
    """Rename ``raw_planets`` columns to avoid name collisions when joining with people."""
    return rename_columns(read_input(spark, data_dir, "raw_planets"), names)


def project_replace_column(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("climate", "terrain"),
) -> DataFrame:
    """Trim and lowercase the given ``raw_planets`` columns, leaving the others unchanged."""
    normalized_columns = {name: fold(column(name)) for name in columns}
    return replace_columns(
        read_input(spark, data_dir, "raw_planets"), normalized_columns
    )


def sink_table_overwrite(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write ``raw_people`` to a landing table, then overwrite it with each person's latest row."""
    store = TableStore(spark, root)
    table_name = ("landing", "people")
    landing_df = store.write(table_name, read_input(spark, data_dir, "raw_people"))
    store.write(table_name, get_latest_versions(landing_df))
    return store.read(table_name)


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    key: str = "rows_export.csv",
) -> DataFrame:
    """Export all submitted rows with their notes as CSV under a key, and read them back."""
    notes = get_value_by_name(
        F.col("other_cells.column_name"), F.col("other_cells.cell"), "notes"
    )
    rows = read_input(spark, data_dir, "submission_rows")
    export_df = rows.withColumn("notes", notes).drop("other_cells")
    store = CsvStore(spark, root)
    store.write(key, export_df)
    return store.read(key, export_df.schema)
