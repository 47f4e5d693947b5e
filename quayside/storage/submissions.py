"""Ingestion of manually curated submissions: validate, write, and only then publish.

Accepted submissions are stored as ``files/<key>/<submission_id>-<part>.csv``, each with a header.
A ledger holds one row per validation result and one per file. A submission is published only once
it is committed to the ledger, so rejections and interrupted writes do not affect readers.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import NotStoredError
from quayside.functions.csv_text import join_cells, quote
from quayside.functions.keys import require_safe_key
from quayside.operators.contracts import Contract
from quayside.operators.joins import join_skewed, filter_new_keys
from quayside.operators.ordered import OrderedGroups
from quayside.operators.publication import key_catalog
from quayside.operators.validation import Submissions, build_contract_error
from quayside.sources.csv_files import cell_value, is_data_row, parse_csv_files
from quayside.storage.journal import Journal
from quayside.storage.locations import MAX_NAME_BYTES, Location
from quayside.storage.scratch import materialize, resolve_storage_root, scratch_scope
from quayside.storage.text_files import read_text_files, write_text_files

_LEDGER_SCHEMA = (
    "submission_id bigint, filename string, submitter string, submitted_at timestamp_ntz, "
    "n_rows bigint, accepted boolean, failed_rule string, failed_column string, path string"
)
_FILES_PER_TASK = 500
_ROWS_PER_PART = 20_000


class SubmissionStore:
    """Stores published submissions and their ledger under one storage root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        contract: Contract,
        rows_per_file: int = _ROWS_PER_PART,
    ):
        """Submissions are split into files of ``rows_per_file`` rows to bound task memory."""
        self.spark = spark
        self.root = resolve_storage_root(spark, root)
        self.contract = contract
        self.rows_per_file = rows_per_file
        self.ledger = Journal(spark, f"{self.root}/ledger", _LEDGER_SCHEMA)
        self.files = Location(spark, f"{self.root}/files")

    def submit(self, df: DataFrame, key: str, submitter: str | None = None) -> int:
        """Validate and publish a DataFrame under ``key``, and return its submission ID.

        Raises ``UnsafeKeyError`` or ``ContractError`` with the reason if validation fails. The
        rejection is recorded in the ledger and nothing is published.
        """
        with scratch_scope():
            submission = Submissions.of_table(
                df, self.contract, key, submitter
            ).pinned()
            results_df = materialize(submission.verdicts())
            result = results_df.first()
            if not result.accepted:
                self.ledger.append(results_df)
                require_safe_key(key)
                raise build_contract_error(submission)
            self._publish(submission, results_df)
        return result.submission_id

    def admit(self, submissions: Submissions) -> None:
        """Validate submissions that are not yet in the ledger and publish the accepted ones."""
        new_df = filter_new_keys(
            submissions.notices, self.verdicts(), ["submission_id"]
        )
        submissions = replace(submissions, notices=new_df, contract=self.contract)
        with scratch_scope():
            self._publish(submissions, materialize(submissions.verdicts()))

    def verdicts(self) -> DataFrame:
        """Return the validation result of every submission in the ledger."""
        return self.ledger.read().where(F.isnull("path")).drop("path")

    def catalog(self) -> DataFrame:
        """Return the registered keys with their current versions."""
        return key_catalog(self.verdicts())

    def read_rows(self, metadata_df: DataFrame) -> DataFrame:
        """Read published submissions as ``metadata_df`` columns followed by contract columns."""
        columns = [
            f.parse(cell_value(f.name)).alias(f.name) for f in self.contract.fields
        ]
        return (
            self._records(metadata_df)
            .where(is_data_row())
            .select(*metadata_df.columns, *columns)
        )

    def read_records(self, metadata_df: DataFrame) -> DataFrame:
        """Return the ``metadata_df`` columns with each submission's ``header`` and raw ``cells``.

        ``row_no`` is a zero-based row index across all of a submission's files.
        """
        records_df = materialize(self._records(metadata_df).where(is_data_row()))
        part = F.regexp_extract("path", r"/-?\d+-(-?\d+)\.csv\z", 1).cast("bigint")
        counts_df = (
            records_df.groupBy("submission_id", "path").count().withColumn("part", part)
        )
        offsets_df = (
            OrderedGroups.of(materialize(counts_df), ["submission_id"], ["part"])
            .with_sum_before("n_before", F.col("count"))
            .table()
        )
        return (
            join_skewed(records_df, offsets_df.select("path", "n_before"), "path")
            .withColumn("row_no", F.col("row_no") + F.col("n_before"))
            .drop("path", "n_before")
        )

    def read_list(self, key: str) -> DataFrame:
        """Read a key's current submission by header name. Non-contract columns are strings."""
        current_df = self.catalog().where(
            F.col("partition_key") == require_safe_key(key)
        )
        records_df = self._records(materialize(current_df.select("submission_id")))
        first_row = records_df.select("header").first()
        if first_row is None:
            raise NotStoredError(f"No list is published under the key {key!r}")
        columns = {name: cell_value(name) for name in first_row.header if name}
        columns |= {
            field.name: field.parse(columns[field.name])
            for field in self.contract.fields
        }
        return records_df.where(is_data_row()).select(
            [c.alias(name) for name, c in columns.items()]
        )

    def compact(self) -> None:
        """Compact the ledger into a single commit. Must not run concurrently with submissions."""
        self.ledger.rewrite(self.ledger.read().hint("rebalance"))

    def _records(self, metadata_df: DataFrame) -> DataFrame:
        files_df = self.ledger.read().select("submission_id", "path").dropna()
        # Set parallelism explicitly: Spark cannot estimate the read cost from the paths alone.
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            files_df.count() // _FILES_PER_TASK,
        )
        paths_df = join_skewed(
            files_df, metadata_df, "submission_id", "inner"
        ).repartition(n_tasks, "path")
        return parse_csv_files(read_text_files(paths_df, self.files), "text")

    def _publish(self, submissions: Submissions, results_df: DataFrame) -> None:
        parts_df = build_csv_parts(
            submissions, results_df.where("accepted"), self.rows_per_file
        )
        folder = _to_folder_name(F.col("filename"))
        files_df = parts_df.select(
            "submission_id",
            F.format_string("%s/%d-%05d.csv", folder, "submission_id", "part").alias(
                "path"
            ),
            F.concat("header", "body").alias("text"),
        )
        written_df = write_text_files(files_df, self.files)
        self.ledger.append(results_df.unionByName(written_df, allowMissingColumns=True))


def build_csv_parts(
    submissions: Submissions,
    accepted_df: DataFrame,
    rows_per_part: int = _ROWS_PER_PART,
) -> DataFrame:
    """Serialize accepted submissions to CSV, with a ``header`` line and ``body`` per ``part``."""
    header = F.array_distinct("frame_columns.column_name")
    custom_header = F.nullif(header, F.lit(submissions.contract.names)).alias("_header")
    row_no = F.col("row_no")
    line = F.when(row_no.isNotNull(), _line(submissions, F.col("_header")))
    indexed_line = F.when(F.isnotnull("_line"), F.struct(row_no, "_line"))
    lines = F.sort_array(F.collect_list(indexed_line))["_line"]
    # An empty submission still produces one header-only part.
    empty_df = accepted_df.where(F.col("n_rows") == 0).select("submission_id")
    bodies_df = (
        submissions.rows_of(accepted_df.select("submission_id", custom_header))
        .unionByName(empty_df, allowMissingColumns=True)
        .withColumn("_part", F.floor(F.zeroifnull(row_no) / rows_per_part))
        .repartition("submission_id", "_part")
        .withColumn("_line", line)
        .groupBy("submission_id", "_part")
        .agg(F.array_join(lines, "").alias("body"))
    )
    return join_skewed(bodies_df, accepted_df, "submission_id").select(
        "submission_id",
        "filename",
        F.col("_part").alias("part"),
        F.concat(join_cells(header), F.lit("\n")).alias("header"),
        "body",
    )


def _line(submissions: Submissions, header: Column) -> Column:
    """Format a row as a CSV line using the ``header`` columns, or the contract's if it is null."""
    contract_columns = submissions.contract.names
    cell_columns = submissions.cell_columns
    required_cells = [submissions.cell(name) for name in contract_columns]

    def lookup_cell(name: Column) -> Column:
        matches = F.filter(
            "other_cells", lambda entry: entry.column_name.eqNullSafe(name)
        )
        value = F.get(matches, 0).cell
        for candidate in cell_columns:
            value = F.when(name == candidate, submissions.cell(candidate)).otherwise(
                value
            )
        return value

    # Fast path: most submissions have only the contract columns and need no per-cell lookup.
    default_line = F.concat_ws(",", *map(quote, required_cells))
    line = F.when(header.isNull(), default_line).otherwise(
        join_cells(F.transform(header, lookup_cell))
    )
    # A single null would produce a blank line, which readers skip, so append a comma.
    is_single_null = (
        F.lit(len(contract_columns) == 1) & header.isNull() & required_cells[0].isNull()
    )
    return F.concat(line, F.when(is_single_null, ",\n").otherwise("\n"))


def _to_folder_name(key: Column) -> Column:
    """Return the key, or its SHA-256 hash if it is too long for a file name or contains NUL."""
    needs_hash = (F.octet_length(key) > MAX_NAME_BYTES) | key.contains("\0")
    return F.when(needs_hash, F.sha2(key, 256)).otherwise(key)
