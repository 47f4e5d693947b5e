"""Jobs that sync the film table with the stored CSV files and compact it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import NotStoredError
from quayside.functions.keys import require_safe_key
from quayside.operators.joins import join_skewed
from quayside.operators.publication import current_versions
from quayside.operators.validation import Submissions
from quayside.plans.films import FilmTable, read_submissions
from quayside.sources.csv_files import cast_to_contract
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.inputs import read_archive
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import materialize, resolve_storage_root
from quayside.storage.submissions import build_csv_parts

logger = logging.getLogger(__name__)


def reload_film_key(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    keys: Sequence[str] = ("weekly_picks.csv", "archive_full.csv"),
    strict: bool = False,
) -> DataFrame:
    """Reload the given partition keys sequentially from their files, leaving other keys unchanged.

    Each key's file is first overwritten with its latest accepted submission, if any. A key with
    no file is logged and skipped, or raises ``NotStoredError`` if ``strict`` is set.
    """
    keys = [require_safe_key(key) for key in keys]
    folder, table = _open_film_storage(spark, data_dir, root)
    submissions = read_submissions(spark, data_dir)
    current_submissions = _get_current_submissions(submissions)
    for key in keys:
        _write_submission_files(
            folder, submissions, current_submissions.where(F.col("filename") == key)
        )
        try:
            table.reload_key(folder, key)
        except NotStoredError as exc:
            if strict:
                raise
            logger.warning("%s", exc)
    return table.read().drop("submission_id")


def backfill_film_keys(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write each key's latest accepted submission to its file, then load missing and stale keys."""
    folder, table = _open_film_storage(spark, data_dir, root)
    submissions = read_submissions(spark, data_dir)
    _write_submission_files(folder, submissions, _get_current_submissions(submissions))
    return load_missing_and_stale_keys(table, folder)


def load_missing_and_stale_keys(table: FilmTable, folder: CsvFolder) -> DataFrame:
    """Load ``missing`` and ``stale`` keys in one batch, and return a status report for all files.

    A key is ``fresh`` if its rows match its file's, counting duplicates and ignoring order.
    """
    listing = folder.listing()
    file_rows = cast_to_contract(
        folder.records(listing), table.contract
    ).withColumnRenamed("filename", PARTITION_KEY)
    columns = [PARTITION_KEY, *table.contract.names]
    count_diff = F.col("surplus")
    file_rows = materialize(file_rows.select(columns))
    changes = (
        file_rows.withColumn("surplus", F.lit(1))
        .unionByName(table.read().select(*columns, F.lit(-1).alias("surplus")))
        .groupBy(columns)
        .agg(F.sum(count_diff).alias("surplus"))
        .groupBy(PARTITION_KEY)
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_removed"),
        )
    )
    state = (
        F.when(F.isnull("registered"), "missing")
        .when(F.col("n_added") + F.col("n_removed") > 0, "stale")
        .otherwise("fresh")
    )
    report = materialize(
        listing.select(F.col("filename").alias(PARTITION_KEY))
        .join(
            table.catalog().select(PARTITION_KEY, F.lit(True).alias("registered")),
            PARTITION_KEY,
            "left",
        )
        .join(changes, PARTITION_KEY, "left")
        .fillna(0)
        .select(PARTITION_KEY, state.alias("state"), "n_added", "n_removed")
    )
    keys_to_load = report.where(F.col("state") != "fresh").select(PARTITION_KEY)
    if not keys_to_load.isEmpty():
        table.replace(
            keys_to_load,
            join_skewed(file_rows, keys_to_load, PARTITION_KEY, "left_semi"),
        )
    return report.join(
        table.row_counts().select(PARTITION_KEY, "n_rows"), PARTITION_KEY
    )


def compact_film_table(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load accepted submissions in monthly batches, then compact them, dropping superseded rows.

    A key whose current submission is empty is returned as one row with null data columns.
    """
    table = FilmTable(spark, root)
    submissions = read_submissions(spark, data_dir)
    month = F.trunc(F.to_date("received_at"), "month")
    accepted = materialize(
        submissions.verdicts().where("accepted").withColumn("month", month)
    )
    for (month_start,) in sorted(accepted.select("month").distinct().collect()):
        table.load_judged(submissions, accepted.where(F.col("month") == month_start))
    table.compact()
    rows = table.read()
    empty_keys = table.catalog().join(
        rows.select(PARTITION_KEY).distinct(), PARTITION_KEY, "left_anti"
    )
    return rows.unionByName(
        empty_keys.select(PARTITION_KEY, "submission_id"), allowMissingColumns=True
    )


def _open_film_storage(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[CsvFolder, FilmTable]:
    """Open the CSV folder and film table, initializing both from the archive on the first run."""
    root = resolve_storage_root(spark, root)
    folder = CsvFolder(spark, f"{root}/film_files")
    table = FilmTable(spark, root)
    init_marker = folder.location / "_started"
    if not init_marker.exists():
        archive = read_archive(spark, data_dir, "modified_at")
        folder.restore(archive)
        table.load_files(archive, folder.records())
        init_marker.make_marker()
    return folder, table


def _get_current_submissions(submissions: Submissions) -> DataFrame:
    return materialize(
        current_versions(submissions.verdicts()).withColumnRenamed(
            PARTITION_KEY, "filename"
        )
    )


def _write_submission_files(
    folder: CsvFolder, submissions: Submissions, selected_df: DataFrame
) -> None:
    parts = build_csv_parts(submissions, selected_df)
    folder.store_parts(
        parts.select("filename", "part", "header", F.col("body").alias("text"))
    )
