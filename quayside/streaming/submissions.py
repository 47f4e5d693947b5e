"""Streaming jobs for submission notices. A submission's rows are stored before its notice arrives."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import is_distinct_from
from quayside.operators.contracts import Contract
from quayside.operators.joins import join_skewed
from quayside.operators.validation import Submissions
from quayside.plans.films import FILM_CONTRACT, FilmTable
from quayside.sources.inputs import read_input
from quayside.storage.journal import Journal, UpsertTable
from quayside.storage.scratch import materialize, resolve_storage_root
from quayside.storage.submissions import SubmissionStore
from quayside.streaming.runner import DEFAULT_BATCHES, read_input_stream, start

_CORRECTION_WINDOW = timedelta(days=1)
_MAX_BROADCAST_IDS = 1_000_000
_SPARSE_RANGE = 4


@dataclass(frozen=True)
class SubmissionStream:
    """A stream of submission notices and a function that reads the currently stored rows.

    Rows are re-read for each micro-batch. A DataFrame created earlier would miss newer files, so
    their submissions would be treated as empty.
    """

    notices: DataFrame
    read_rows: Callable[[], DataFrame]
    contract: Contract = FILM_CONTRACT

    def lists_of(self, batch_df: DataFrame) -> Submissions:
        """Return a micro-batch's submissions, pruning the row scan to their ID range.

        If a late notice makes the range sparse, a semi join drops unrelated rows before validation.
        """
        id_col = F.col("submission_id")
        min_id, max_id, n_submissions = batch_df.agg(
            F.min(id_col), F.max(id_col), F.count("*")
        ).first()
        rows_df = self.read_rows().where(id_col.between(min_id, max_id))
        if (
            0 < n_submissions <= _MAX_BROADCAST_IDS
            and max_id - min_id > _SPARSE_RANGE * n_submissions
        ):
            rows_df = rows_df.join(
                F.broadcast(batch_df.select(id_col)), "submission_id", "left_semi"
            )
        return Submissions(batch_df, rows_df, self.contract)


def verdict_counts(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of submission and row counts by day and outcome."""
    schema = "submitted_day date, outcome string, n_submissions bigint, n_rows bigint"
    return UpsertTable(
        spark, f"{root}/verdict_counts", schema, ["submitted_day", "outcome"]
    )


def rejections(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of rejections with ``deadline`` and ``status`` (waiting, overdue, mended)."""
    schema = (
        "submission_id bigint, filename string, submitter string, deadline timestamp_ntz, "
        "status string"
    )
    return UpsertTable(spark, f"{root}/rejections", schema, ["submission_id"])


def start_film_loader(
    arriving: SubmissionStream, root: str, every: str | None = None
) -> StreamingQuery:
    """Load each accepted list into the film table, unless its key already holds a later one."""
    film_table = FilmTable(arriving.notices.sparkSession, root, arriving.contract)

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        film_table.load_submissions(arriving.lists_of(batch_df))
        film_table.tidy()

    return start(arriving.notices, load_batch, f"{root}/films/checkpoint", every)


def start_store_sync_stream(
    store: SubmissionStore, every: str | None = None
) -> StreamingQuery:
    """Sync the film table whenever a new entry appears in the submission store's commit log."""
    film_table = FilmTable(store.spark, store.root, store.contract)
    store.ledger.log.make_folder()
    commits_df = store.spark.readStream.text(store.ledger.log.path)
    checkpoint_path = f"{store.root}/films/follower_checkpoint"
    return start(
        commits_df, lambda *_: film_table.load_published(store), checkpoint_path, every
    )


def start_verdict_counts_stream(
    arriving: SubmissionStream, root: str, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch's validation outcomes to ``verdict_counts`` exactly once."""
    counts_table = verdict_counts(arriving.notices.sparkSession, root)

    def update_counts(batch_df: DataFrame, batch_label: str) -> None:
        verdicts_df = arriving.lists_of(batch_df).verdicts()
        increments_df = verdicts_df.select(
            F.to_date("submitted_at").alias("submitted_day"),
            F.coalesce("failed_rule", F.lit("accepted")).alias("outcome"),
            F.lit(1).alias("n_submissions"),
            "n_rows",
            F.lit(True).alias("is_new"),
        )
        totals_df = (
            increments_df.unionByName(counts_table.read(), allowMissingColumns=True)
            .groupBy("submitted_day", "outcome")
            .agg(
                F.sum("n_submissions").alias("n_submissions"),
                F.sum("n_rows").alias("n_rows"),
                F.max("is_new").alias("is_new"),
            )
        )
        counts_table.merge(totals_df.where("is_new"), batch_label)

    return start(
        arriving.notices, update_counts, f"{root}/verdict_counts/checkpoint", every
    )


def start_rejection_watch(
    arriving: SubmissionStream, root: str, every: str | None = None
) -> StreamingQuery:
    """Keep the statuses in ``rejections`` up to date, upserting only rows that change.

    A rejection becomes ``mended`` if a submission with the same filename is accepted within a day,
    and ``overdue`` once any submission's event time passes the deadline.
    """
    spark = arriving.notices.sparkSession
    rejections_table = rejections(spark, root)
    attempts_table = Journal(
        spark,
        f"{root}/rejections/attempts",
        "submission_id bigint, filename string, submitter string, submitted_at timestamp_ntz, "
        "accepted boolean",
    )
    submitted_at = F.col("submitted_at")
    deadline = F.col("deadline")

    def update_statuses(batch_df: DataFrame, batch_label: str) -> None:
        new_df = materialize(
            arriving.lists_of(batch_df).verdicts().to(attempts_table.schema)
        )
        if new_df.isEmpty():
            return
        attempts_table.add_batch(new_df, batch_label)
        # Attempts submitted before the earliest one in this batch cannot change a status.
        recent_df = attempts_table.read().where(
            submitted_at >= new_df.agg(F.min(submitted_at)).scalar()
        )
        # Only waiting rejections can become overdue; only newly accepted filenames can be corrected.
        existing_df = rejections_table.unresolved()
        accepted_filenames_df = new_df.where("accepted").select("filename").distinct()
        affected_df = existing_df.where("status = 'waiting'").unionByName(
            join_skewed(existing_df, accepted_filenames_df, "filename", "left_semi")
        )
        uncorrected_df = rejections_table.read(among=affected_df).where(
            F.col("status") != "mended"
        )
        candidates_df = (
            new_df.where(~F.col("accepted"))
            .withColumn("deadline", submitted_at + _CORRECTION_WINDOW)
            .unionByName(
                uncorrected_df.withColumnRenamed("status", "was"),
                allowMissingColumns=True,
            )
        )
        status = (
            F.when(F.col("is_mended"), "mended")
            .when(deadline < recent_df.agg(F.max(submitted_at)).scalar(), "overdue")
            .otherwise("waiting")
        )
        statuses_df = _flag_corrected_rejections(
            candidates_df, recent_df.where("accepted")
        ).withColumn("status", status)
        rejections_table.merge(
            statuses_df.where(is_distinct_from(F.col("status"), F.col("was"))),
            batch_label,
        )

    return start(
        arriving.notices, update_statuses, f"{root}/rejections/checkpoint", every
    )


def _flag_corrected_rejections(
    rejected_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Add ``is_mended``: whether the filename was accepted in the 24 hours up to the deadline.

    That window spans two calendar days. Only the filename's last acceptance on the first day and
    first acceptance on the second matter, which avoids a many-to-many join with acceptances.
    """
    submitted_at = F.col("submitted_at")
    submitted_day = F.to_date("submitted_at")
    bounds_df = (
        accepted_df.withColumn(
            "due_day", F.explode(F.array(submitted_day, F.date_add(submitted_day, 1)))
        )
        .groupBy("filename", "due_day")
        .agg(
            F.max(F.when(submitted_day < F.col("due_day"), submitted_at)).alias(
                "last_before"
            ),
            F.min(F.when(submitted_day == F.col("due_day"), submitted_at)).alias(
                "first_on"
            ),
        )
    )
    deadline = F.col("deadline")
    is_corrected = (F.col("last_before") >= deadline - _CORRECTION_WINDOW) | (
        F.col("first_on") <= deadline
    )
    keyed_df = rejected_df.withColumn("due_day", F.to_date(deadline))
    return join_skewed(keyed_df, bounds_df, ["filename", "due_day"]).withColumn(
        "is_mended", is_corrected
    )


def stream_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Load accepted submissions as they arrive, handling resubmissions, late notices and restarts."""
    root = resolve_storage_root(spark, root)
    submission_stream = _read_submission_stream(spark, data_dir, root, batches, watch)
    start_film_loader(submission_stream, root).awaitTermination()
    return FilmTable(spark, root).read()


def stream_verdict_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Maintain daily counts of accepted submissions and rejections by reason as notices arrive."""
    root = resolve_storage_root(spark, root)
    submission_stream = _read_submission_stream(spark, data_dir, root, batches, watch)
    start_verdict_counts_stream(submission_stream, root).awaitTermination()
    return verdict_counts(spark, root).read()


def stream_unfixed_rejections(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Maintain alerts for rejected files that were not corrected within a day."""
    root = resolve_storage_root(spark, root)
    submission_stream = _read_submission_stream(spark, data_dir, root, batches, watch)
    start_rejection_watch(submission_stream, root).awaitTermination()
    return (
        rejections(spark, root)
        .read()
        .where(F.col("status") == "overdue")
        .drop("status")
    )


def _read_submission_stream(
    spark: SparkSession, data_dir: str, root: str, batches: int, watch: bool
) -> SubmissionStream:
    notices = read_input_stream(spark, data_dir, "submissions", root, batches, watch)
    return SubmissionStream(
        notices, lambda: read_input(spark, data_dir, "submission_rows")
    )
