"""Jobs that load and inspect the stored CSV files, each with its own header."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import NotStoredError
from quayside.functions.csv_text import unquote
from quayside.functions.keys import require_safe_key
from quayside.plans.films import FILM_CONTRACT, FilmTable
from quayside.sources.csv_checks import validate_files, infer_column_types
from quayside.sources.csv_files import (
    empty_to_null,
    is_data_row,
    parse_csv_archive,
    cast_to_contract,
)
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.inputs import read_archive
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import get_checkpoint_folder

logger = logging.getLogger(__name__)


def load_film_files(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    folder: str | None = None,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Load a folder of CSV files into the film table, using file names as partition keys.

    Without a ``folder``, the archived files are restored to a temporary folder and read from there.
    A partition is not overwritten if its submission is newer than the file's modification time.
    """
    table = FilmTable(spark, root)
    if folder is None:
        temp_dir = get_checkpoint_folder(spark).new_child("quayside-files-")
        archive = read_archive(spark, data_dir, "modified_at")
        csv_folder = CsvFolder(spark, temp_dir.path)
        csv_folder.restore(archive)
        temp_dir.remove_at_exit()
        table.load_files(archive, csv_folder.records(), placeholders)
    else:
        csv_folder = CsvFolder(spark, folder)
        listing = csv_folder.listing()
        table.load_files(listing, csv_folder.records(listing), placeholders)
    return table.read().drop("submission_id")


def scan_csv_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "weekly_picks.csv",
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read one partition's CSV file, with row numbers, from a folder or the archive.

    If the key is not in the archive, log a warning and return no rows, or raise
    ``NotStoredError`` when ``strict`` is set.
    """
    require_safe_key(key)
    if folder:
        records = CsvFolder(spark, folder).records_of_key(key)
    else:
        file_df = read_archive(spark, data_dir).where(F.col("filename") == key)
        if file_df.isEmpty():
            message = f"There is no file under the key {key!r}"
            if strict:
                raise NotStoredError(message)
            logger.warning(message)
        records = parse_csv_archive(file_df)
    return cast_to_contract(records, FILM_CONTRACT).withColumnRenamed(
        "filename", PARTITION_KEY
    )


def load_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the CSV columns that are not in the contract into one row per non-empty cell."""

    def is_extra(name: Column) -> Column:
        return ~name.isin("", *FILM_CONTRACT.names)

    return (
        parse_csv_archive(read_archive(spark, data_dir))
        .where(F.exists("header", is_extra) & is_data_row())
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .where(is_extra(F.col("column_name")))
        .select(
            F.col("filename").alias(PARTITION_KEY),
            "row_no",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            empty_to_null(unquote(F.get("cells", "place"))).alias("cell"),
        )
        .dropna(subset="cell")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect schema drift between files."""
    return infer_column_types(parse_csv_archive(read_archive(spark, data_dir)))


def check_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored files against the contract to find any that are unvalidated or corrupted."""
    results = validate_files(
        parse_csv_archive(read_archive(spark, data_dir)), FILM_CONTRACT
    )
    return results.withColumnRenamed("n_bad_values", "n_bad_ratings").drop("reason")
