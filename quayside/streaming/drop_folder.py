"""Streaming validation and ingestion of CSV files from a drop folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import join_skewed, filter_new_keys
from quayside.plans.films import FilmTable
from quayside.session import settings
from quayside.sources.csv_checks import validate_files
from quayside.sources.csv_folder import CsvFolder, get_empty_file_records
from quayside.sources.inputs import read_archive
from quayside.storage.journal import UpsertTable
from quayside.storage.scratch import materialize, resolve_storage_root, scratch_scope
from quayside.streaming.runner import DEFAULT_BATCHES, start

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_verdicts(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of per-file validation results, with ``passed`` and a failure ``reason``."""
    schema = (
        "filename string, passed boolean, reason string, n_rows bigint, n_absent int, "
        "n_ragged bigint, n_incomplete bigint, n_bad_values bigint"
    )
    return UpsertTable(spark, f"{root}/file_verdicts", schema, ["filename"])


def start_film_files_stream(
    folder: CsvFolder,
    root: str,
    files_per_batch: int = 10_000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each new file in full if it meets the contract, and record all validation results.

    Each file is read only once, so write it under a hidden name and rename it when complete.
    Spark's file source skips empty files, so they are checked separately at startup, and also
    after each micro-batch when ``trigger_interval`` is set.
    """
    film_table = FilmTable(folder.spark, root)
    results_table = file_verdicts(folder.spark, root)

    def reject_empty_files() -> None:
        results_df = validate_files(
            get_empty_file_records(folder.listing()), film_table.contract
        )
        new_results_df = filter_new_keys(results_df, results_table.read(), ["filename"])
        if not new_results_df.isEmpty():
            results_table.merge(new_results_df)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        records_df = materialize(folder.records_of(batch_df))
        results_df = materialize(validate_files(records_df, film_table.contract))
        valid_df = results_df.where("passed").select("filename")
        film_table.load_files(
            valid_df, join_skewed(records_df, valid_df, "filename", "left_semi")
        )
        results_table.merge(results_df)
        film_table.tidy()
        if trigger_interval:
            reject_empty_files()

    with scratch_scope():
        reject_empty_files()
    return start(
        folder.watch(files_per_batch),
        process_batch,
        f"{root}/file_verdicts/checkpoint",
        trigger_interval,
    )


def stream_film_files(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    folder: str | None = None,
) -> DataFrame:
    """Validate the CSV files in a drop folder and load each valid file in full.

    If ``folder`` is omitted, the archived files are restored to a drop folder under ``root``.
    """
    root = resolve_storage_root(spark, root)
    source = CsvFolder(spark, folder or f"{root}/inbox/film_files")
    if folder is None:
        source.restore(read_archive(spark, data_dir))
    files_per_batch = max(1, math.ceil(source.listing().count() / batches))
    # Cap file listing parallelism: by default Spark launches one task per file in the batch.
    with settings(
        spark, {_LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    ):
        start_film_files_stream(source, root, files_per_batch).awaitTermination()
    return FilmTable(spark, root).read().drop("submission_id")
