"""The data contract and table shared by the film submission jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.contracts import Contract, Field
from quayside.operators.frames import create_literal_table
from quayside.operators.joins import join_skewed
from quayside.operators.publication import current_versions, version
from quayside.operators.validation import Submissions
from quayside.sources.csv_files import cast_to_contract
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.inputs import read_input
from quayside.storage.keyed import PARTITION_KEY, KeyedTable
from quayside.storage.scratch import materialize, resolve_storage_root
from quayside.storage.submissions import SubmissionStore

# Required columns: two strings and an integer rating from 0 to 10, all non-nullable.
FILM_CONTRACT = Contract(
    (Field("name"), Field("lead_actor"), Field("rating", "bigint", ge=0, le=10))
)
FILM_KEY = ("name", "lead_actor")


def read_submissions(
    spark: SparkSession, data_dir: str, contract: Contract = FILM_CONTRACT
) -> Submissions:
    """Read the metadata and rows of all submissions."""
    metadata_df = read_input(spark, data_dir, "submissions")
    return Submissions(
        metadata_df, read_input(spark, data_dir, "submission_rows"), contract
    )


def get_published_submissions(submissions: Submissions) -> DataFrame:
    """Return each ``partition_key`` with its latest accepted ``submission_id``.

    The result is materialized so that Spark knows its size when choosing a join strategy.
    """
    return materialize(
        current_versions(submissions.verdicts()).select(PARTITION_KEY, "submission_id")
    )


def get_published_rows(submissions: Submissions) -> DataFrame:
    """Return the typed rows of each partition's latest accepted submission."""
    return submissions.typed_rows_of(get_published_submissions(submissions))


class FilmTable(KeyedTable):
    """The current film rows per partition. Rows loaded from a file have no ``submission_id``."""

    def __init__(
        self, spark: SparkSession, root: str | None, contract: Contract = FILM_CONTRACT
    ):
        key_schema = f"{PARTITION_KEY} string, submission_id bigint"
        super().__init__(
            spark,
            f"{resolve_storage_root(spark, root)}/films",
            row_schema=f"{key_schema}, {contract.schema}",
            catalog_schema=f"{key_schema}, submitted_at timestamp_ntz",
        )
        self.contract = contract

    def load_files(
        self, files: DataFrame, records: DataFrame, placeholders: Sequence[str] = ()
    ) -> None:
        """Overwrite the partition of each ``filename`` in ``files`` with that file's CSV records.

        If ``files`` has a ``modified_at`` column, partitions with a newer submission are skipped.
        """
        files = files.withColumnRenamed("filename", PARTITION_KEY)
        rows = cast_to_contract(records, self.contract, placeholders).withColumnRenamed(
            "filename", PARTITION_KEY
        )
        if "modified_at" in files.columns and self.exists():
            is_stale = F.coalesce(
                F.col("submitted_at") > F.col("modified_at"), F.lit(False)
            )
            files = files.join(self.catalog(), PARTITION_KEY, "left").where(~is_stale)
            files = materialize(files.select(PARTITION_KEY))
            rows = join_skewed(rows, files, PARTITION_KEY, "left_semi")
        self.replace(files, rows)

    def reload_key(self, folder: CsvFolder, key: str) -> None:
        """Overwrite one partition from its CSV file, creating the partition if needed."""
        self.load_files(
            create_literal_table(self.spark, filename=[key]), folder.records_of_key(key)
        )

    def load_submissions(self, submissions: Submissions) -> None:
        """Validate submissions and load the accepted ones newer than their partition's version."""
        self.load_judged(submissions, submissions.verdicts())

    def load_judged(
        self, submissions: Submissions, validation_results: DataFrame
    ) -> None:
        """Like ``load_submissions``, but only for the submissions in ``validation_results``."""
        updates = self._newer(validation_results)
        if not updates.isEmpty():
            self.replace(updates, submissions.typed_rows_of(updates))

    def load_published(self, store: SubmissionStore) -> None:
        """Load incrementally from a store, reading only the CSV files of changed partitions."""
        updates = self._newer(store.verdicts())
        if not updates.isEmpty():
            self.replace(updates, store.read_rows(updates))

    def _newer(self, validation_results: DataFrame) -> DataFrame:
        keys = validation_results.select(
            F.col("filename").alias(PARTITION_KEY)
        ).distinct()
        loaded_versions = self.catalog(among=keys).select(
            PARTITION_KEY, version().alias("loaded")
        )
        return materialize(
            current_versions(validation_results)
            .join(loaded_versions, PARTITION_KEY, "left")
            .where(F.isnull("loaded") | (version() > F.col("loaded")))
            .select(PARTITION_KEY, "submission_id", "submitted_at")
        )
