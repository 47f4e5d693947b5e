"""Named Parquet and CSV tables that are fully overwritten on each write.

Spark's overwrite mode deletes the existing table first, so data is lost if the write fails or reads
from that table. These stores write to a staging directory and rename it into place. Previous
versions are retained under ``_replaced`` for rollback. Each table supports one writer at a time.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.errors import NotStoredError
from quayside.functions.columns import column
from quayside.functions.keys import require_safe_key
from quayside.session import run_concurrently
from quayside.storage.locations import Location
from quayside.storage.scratch import resolve_storage_root

TableName = str | Sequence[str]


class TableStore:
    """Parquet tables under a root: ``("landing", "people")`` is ``landing/people.parquet``."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        """Each written table is tagged with ``run_id`` so that an interrupted run can resume."""
        self.spark = spark
        self.root = Location(spark, resolve_storage_root(spark, root))
        self._stamp = run_id and f"_run-{hashlib.sha256(run_id.encode()).hexdigest()}"

    def location(self, name: TableName) -> Location:
        """Return the table's directory, which is readable by any Parquet reader."""
        parts = [name] if isinstance(name, str) else list(name)
        return self.root / ("/".join(map(require_safe_key, parts or [""])) + ".parquet")

    def write(self, name: TableName, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. ``df`` may be derived from the same table."""
        target = self.location(name)
        with _replace_on_success(target) as staging:
            df.write.parquet(staging.path)
            if self._stamp:
                (staging / self._stamp).make_marker()
        return self.spark.read.schema(df.schema).parquet(target.path)

    def write_all(self, tables: Mapping[TableName, DataFrame]) -> list[DataFrame]:
        """Overwrite tables concurrently and read them back. Each is committed independently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )

    def read(self, name: TableName) -> DataFrame:
        """Read a table using its stored schema."""
        return self.spark.read.parquet(
            _resolve_current_version(self.location(name)).path
        )

    def exists(self, name: TableName) -> bool:
        """Return whether a readable table with this name exists."""
        target = self.location(name)
        return target.exists() or _get_backup_location(target).exists()

    def finished(self, name: TableName) -> bool:
        """Return whether the stored table was written with this store's ``run_id``."""
        return bool(self._stamp) and (self.location(name) / self._stamp).exists()


class CsvStore:
    """Stores tables by key as directories of CSV files with headers, which round-trip losslessly.

    Nulls are written as empty fields and empty strings are quoted, so no null sentinel is stored.
    """

    _DIALECT = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }

    def __init__(
        self, spark: SparkSession, root: str | None = None, rows_per_file: int = 10**6
    ):
        """Multiline CSV files are not splittable, so ``rows_per_file`` limits the task size."""
        self.spark = spark
        self.root = Location(spark, resolve_storage_root(spark, root))
        self.rows_per_file = rows_per_file

    def write(self, key: str, df: DataFrame) -> None:
        """Overwrite the table stored under ``key``."""
        with _replace_on_success(self.root / require_safe_key(key)) as staging:
            _fail_on_empty_lines(df).write.options(
                **self._DIALECT,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                maxRecordsPerFile=self.rows_per_file,
            ).csv(staging.path)

    def read(self, key: str, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns from the table under ``key``, matching by header name."""
        path = _resolve_current_version(self.root / require_safe_key(key)).path
        # Spark parses nullValue as null even when quoted, so use a value that never occurs.
        reader = self.spark.read.options(
            **self._DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        header = reader.csv(path).columns
        missing_columns = [name for name in schema.names if name not in header]
        if missing_columns:
            raise NotStoredError(
                f"The table under {key!r} has no columns {missing_columns}"
            )
        fields = [
            schema[n] if n in schema.names else StructField(n, StringType())
            for n in header
        ]
        return reader.csv(path, schema=StructType(fields)).select(
            *map(column, schema.names)
        )


def _fail_on_empty_lines(df: DataFrame) -> DataFrame:
    """Fail on nulls in a single-column DataFrame: they become blank lines, which readers skip."""
    if len(df.columns) > 1:
        return df
    (name,) = df.columns
    null_error = F.raise_error("CSV cannot hold a null in a table of one column")
    return df.select(F.coalesce(column(name), null_error).alias(name))


def _get_backup_location(target: Location) -> Location:
    """Return the location that holds the previous version while the new one is swapped in."""
    return target.parent / "_replaced" / target.name / "outgoing"


def _resolve_current_version(target: Location) -> Location:
    for candidate in (target, _get_backup_location(target)):
        if candidate.exists():
            return candidate
    raise NotStoredError(f"Nothing is stored at {target.path}")


@contextmanager
def _replace_on_success(target: Location) -> Iterator[Location]:
    """Yield a staging directory and rename it to ``target`` if the write succeeds."""
    backup = _get_backup_location(target)
    with target.parent.new_child("_staging-") as staging:
        yield staging
        if target.exists():
            _archive_previous_version(backup)
            target.move_to(backup)
        staging.move_to(target)
    _archive_previous_version(backup)


def _archive_previous_version(backup: Location) -> None:
    if backup.exists():
        backup.move_to(backup.parent / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
