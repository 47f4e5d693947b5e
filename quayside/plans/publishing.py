"""Jobs that publish accepted submissions, load them into the film table and expire old ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import create_literal_table
from quayside.operators.joins import join_skewed, filter_new_keys
from quayside.operators.publication import VERSION_ORDER, key_catalog, version
from quayside.plans.films import FILM_CONTRACT, FilmTable, read_submissions
from quayside.sources.csv_files import cell_value, parse_csv_archive
from quayside.sources.inputs import SCHEMAS, read_archive
from quayside.storage.journal import Journal, UpsertTable
from quayside.storage.keyed import PARTITION_KEY
from quayside.storage.scratch import materialize, resolve_storage_root
from quayside.storage.submissions import SubmissionStore
from quayside.storage.tables import TableStore


def submit_validated(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate each submission as a whole, store the accepted ones, and return all results."""
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    store.admit(read_submissions(spark, data_dir))
    return store.verdicts().drop("submitter", "submitted_at")


def submit_and_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and store submissions, then load the latest accepted one for each partition key.

    Both steps skip completed work, so an interrupted run can be resumed by rerunning it.
    """
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    store.admit(read_submissions(spark, data_dir))
    table = FilmTable(spark, store.root)
    table.load_published(store)
    return table.read()


def read_published_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Publish submissions and read each key's current version back from storage with all columns.

    Extra columns vary by submission, so they are returned as parallel arrays of names and values.
    If ``key`` is given, return only that key's current submission, with its own schema.
    """
    store = SubmissionStore(spark, root, FILM_CONTRACT)
    store.admit(read_submissions(spark, data_dir))
    if key is not None:
        return store.read_list(key)
    extra_cols = F.array_except("header", F.lit(["", *FILM_CONTRACT.names]))
    return store.read_records(
        store.catalog().select(PARTITION_KEY, "submission_id")
    ).select(
        PARTITION_KEY,
        "row_no",
        *(
            field.parse(cell_value(field.name)).alias(field.name)
            for field in FILM_CONTRACT.fields
        ),
        extra_cols.alias("extra_columns"),
        F.transform(extra_cols, cell_value).alias("extra_cells"),
    )


def partition_catalog(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the current version and row count of each key that has an accepted submission."""
    entries = key_catalog(read_submissions(spark, data_dir).verdicts())
    catalog = UpsertTable(
        spark,
        f"{resolve_storage_root(spark, root)}/key_catalog",
        entries.schema.toNullable().toDDL(),
        keys=[PARTITION_KEY],
        version=["updated_at", "submission_id"],
    )
    catalog.merge(entries)
    return catalog.read()


def partition_reload(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Overwrite only the film table partitions that have an accepted submission.

    The first run bootstraps the table from the archived files.
    """
    table = FilmTable(spark, root)
    if not table.exists():
        files = read_archive(spark, data_dir)
        table.load_files(files, parse_csv_archive(files))
    table.load_submissions(read_submissions(spark, data_dir))
    return table.read()


def get_retention_states(
    validation_results: DataFrame, replaced_before: str
) -> DataFrame:
    """Return each submission's ``state``: ``rejected``, ``current``, ``expired`` or ``retained``.

    A submission was superseded before the cutoff if and only if it is older than its key's latest
    version before the cutoff, so two max aggregates per key are enough to determine all states.
    """
    is_before_cutoff = F.col("submitted_at") < replaced_before
    latest_versions = (
        validation_results.where("accepted")
        .groupBy("filename")
        .agg(
            F.max(version()).alias("last"),
            F.max(F.when(is_before_cutoff, version())).alias("last_early"),
        )
    )
    state = (
        F.when(~F.col("accepted"), "rejected")
        .when(version() == F.col("last"), "current")
        .when(version() < F.col("last_early"), "expired")
        .otherwise("retained")
    )
    return join_skewed(validation_results, latest_versions, "filename").select(
        "submission_id", state.alias("state")
    )


def prune_staged_rows(staged: Journal, states: DataFrame) -> None:
    """Rewrite the staging journal, keeping only the rows of current and retained submissions."""
    retained = states.where(_is_current_or_retained())
    staged.rewrite(join_skewed(staged.read(), retained, "submission_id", "left_semi"))


def expire_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    replaced_before: str = "2025-06-01",
) -> DataFrame:
    """Stage new rows, purge orphaned, rejected and expired submissions, and report row counts.

    Purged submissions are tombstoned and only restaged if they later become current or retained, so
    a run with no changes writes nothing. A run deletes only files that it wrote itself; superseded
    directories from earlier runs are listed in ``leftover_folders`` for their owner to clean up.
    """
    store = TableStore(spark, root)
    submissions = read_submissions(spark, data_dir)
    staged = Journal(
        spark, f"{store.root.path}/staged_rows", SCHEMAS["submission_rows"]
    )
    tombstones = Journal(
        spark, f"{store.root.path}/dropped_lists", "submission_id bigint"
    )
    validation_results = submissions.verdicts().select(
        "filename", *VERSION_ORDER, "accepted"
    )
    states = materialize(
        get_retention_states(materialize(validation_results), replaced_before)
        .join(
            _count_rows_per_submission(submissions.rows, "n_rows"),
            "submission_id",
            "full",
        )
        .fillna({"state": "orphan", "n_rows": 0})
    )

    def build_report() -> DataFrame:
        staged_counts = _count_rows_per_submission(staged.read(), "n_rows_left")
        return states.join(staged_counts, "submission_id", "left").fillna(
            {"n_rows_left": 0}
        )

    purged = states.where(~_is_current_or_retained()).join(
        tombstones.read(), "submission_id", "left_semi"
    )
    to_stage = (
        build_report()
        .where("n_rows_left < n_rows")
        .join(purged, "submission_id", "left_anti")
    )
    if not (to_stage := materialize(to_stage)).isEmpty():
        rows = join_skewed(submissions.rows, to_stage, "submission_id", "left_semi")
        staged.append(filter_new_keys(rows, staged.read(), ["submission_id", "row_no"]))
    to_purge = materialize(
        build_report().where(~_is_current_or_retained() & (F.col("n_rows_left") > 0))
    )
    if not to_purge.isEmpty():
        tombstones.add_batch(to_purge)
        prune_staged_rows(staged, states)
    _report_orphaned_files(store, staged.vacuum())
    return build_report()


def _is_current_or_retained() -> Column:
    return F.col("state").isin("current", "retained")


def _count_rows_per_submission(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.groupBy("submission_id").agg(F.count("*").alias(count_col))


def _report_orphaned_files(store: TableStore, paths: list[str]) -> None:
    table_name = "leftover_folders"
    reported_paths = (
        [row.path for row in store.read(table_name).collect()]
        if store.exists(table_name)
        else []
    )
    if sorted(reported_paths) != sorted(paths):
        store.write(table_name, create_literal_table(store.spark, path=paths))
