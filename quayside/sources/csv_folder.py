"""Read a folder of CSV files as a batch or a stream."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import NotStoredError, QuaysideError
from quayside.functions.keys import get_unsafe_key_reason, require_safe_key
from quayside.operators.frames import (
    ensure_min_partitions,
    create_literal_table,
    union_all,
)
from quayside.sources.csv_files import (
    LARGE_FILE_BYTES,
    parse_csv_lines,
    parse_csv_files,
    parse_large_csv_files,
)
from quayside.storage.locations import MAX_NAME_BYTES, Location
from quayside.storage.scratch import materialize
from quayside.storage.text_files import list_files, write_file_parts, write_text_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Marks a file stored under a hash of its name. Safe keys never contain "..", so cannot collide.
_DIGEST_PREFIX = "digest.."
# Spark gives a task at most 32 files however small they are; these limits apply instead.
_BYTES_PER_TASK = 32 * 2**20
_FILES_PER_TASK = 2000


class CsvFolder:
    """A folder of UTF-8 CSV files. Files whose names start with ``_`` or ``.`` are ignored.

    A file of up to ``split_above`` bytes is read whole, and parsed without a shuffle unless it
    exceeds one core's share of the data. A larger file is read in splits by multiple tasks. The
    records are the same either way.

    A file whose name the file system does not support is stored under a hash of that name. A
    mapping table under ``_names`` holds the original name.
    """

    def __init__(self, spark: SparkSession, path: str, split_above: int = 64 * 2**20):
        self.spark = spark
        self.location = Location(spark, path)
        self.split_above = split_above
        self._names = self.location / "_names" / "table"

    def restore(self, archive: DataFrame) -> None:
        """Write each row of ``filename`` and ``csv_text`` as a file in this folder."""
        files = ensure_min_partitions(archive).select(
            "filename", F.col("csv_text").alias("text")
        )
        self._note_names(write_text_files(self._with_path(files), self.location))

    def store_parts(self, parts: DataFrame) -> None:
        """Overwrite each ``filename`` with its ``header`` and its ``text`` in ``part`` order."""
        self._note_names(write_file_parts(self._with_path(parts), self.location))

    def listing(self) -> DataFrame:
        """List the ``filename``, ``path``, ``length`` and ``modified_at`` of every file."""
        files = materialize(self._with_filename(list_files(self.location)))
        if (
            self.location.ascii_names_only
            and files.where(F.col("path").rlike(r"\P{ASCII}")).head()
        ):
            raise QuaysideError(
                f"Spark needs a UTF-8 locale to read all of {self.location.path}"
            )
        return files

    def records(self, listing: DataFrame | None = None) -> DataFrame:
        """Read the records of all files. Pass ``listing`` to avoid listing the folder again."""
        listing = listing or self.listing()
        records = self._records(self._scan(self.location.path), listing)
        return records.unionByName(get_empty_file_records(listing))

    def records_of_key(self, key: str) -> DataFrame:
        """Read the records of one file without listing or opening any other."""
        names = [
            require_safe_key(key),
            _DIGEST_PREFIX + hashlib.sha256(key.encode()).hexdigest(),
        ]
        file = next(
            filter(Location.is_file, (self.location / name for name in names)), None
        )
        if file is None:
            raise NotStoredError(
                f"There is no file under the key {key!r} in {self.location.path}"
            )
        if not file.size():
            return parse_csv_files(
                create_literal_table(self.spark, filename=[key], csv_text=[""])
            )
        return self.records_of(self._scan(file.path))

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream new files, skipping empty ones. Parse each micro-batch with ``records_of``."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # By default Spark skips files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        return self._texts(reader.options(**options).load(self.location.path))

    def records_of(self, batch: DataFrame) -> DataFrame:
        """Parse the records of only the files in one micro-batch from ``watch``."""
        return self._records(batch, batch)

    def _records(self, contents: DataFrame, file_sizes: DataFrame) -> DataFrame:
        length = F.col("length")
        n_cores = self.spark.sparkContext.defaultParallelism
        is_large = length > self.split_above
        n_files, n_bytes, max_whole_file_bytes, large_paths = file_sizes.agg(
            F.count("*"),
            F.zeroifnull(F.sum(length)),
            F.zeroifnull(F.max(F.when(~is_large, length))),
            F.collect_list(F.when(is_large, F.col("path"))),
        ).first()
        skew_threshold = max(LARGE_FILE_BYTES, n_bytes // n_cores)
        n_tasks = max(n_cores, n_bytes // _BYTES_PER_TASK, n_files // _FILES_PER_TASK)
        whole_files = self._with_filename(contents.where(~is_large)).select(
            "filename", "length", "csv_text"
        )
        record_dfs = [
            parse_csv_files(
                whole_files.where(length <= skew_threshold)
                .drop("length")
                .coalesce(n_tasks)
            )
        ]
        if max_whole_file_bytes > skew_threshold:
            record_dfs.append(
                parse_large_csv_files(
                    whole_files.where(length > skew_threshold).drop("length")
                )
            )
        if large_paths:
            record_dfs.append(parse_csv_lines(self._lines(large_paths)))
        return union_all(record_dfs)

    def _scan(self, path: str) -> DataFrame:
        return self._texts(
            self.spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
        )

    def _texts(self, files: DataFrame) -> DataFrame:
        """Return each non-empty file's ``path``, ``length`` and ``csv_text`` (null if large)."""
        files = files.withColumn("path", F.substring_index("path", "/", -1))
        text = F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text")
        whole_files = files.where(F.col("length") <= self.split_above).select(
            "path", "length", text
        )
        large_files = files.where(F.col("length") > self.split_above).select(
            "path", "length"
        )
        return whole_files.unionByName(large_files, allowMissingColumns=True).where(
            F.col("length") > 0
        )

    def _lines(self, names: list[str]) -> DataFrame:
        # Escape glob characters so that Spark treats each name literally.
        paths = [
            (self.location / re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)).path
            for name in names
        ]
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        lines = self.spark.read.text(paths, lineSep="\n").select(
            F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias(
                "path"
            ),
            position.alias("position"),
            F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("line"),
        )
        return self._with_filename(lines).drop("path")

    def _with_path(self, files: DataFrame) -> DataFrame:
        name = F.col("filename")
        needs_digest = get_unsafe_key_reason(name).isNotNull() | (
            F.octet_length(name) > MAX_NAME_BYTES
        )
        needs_digest |= name.rlike(r"[:\x00]|\._COPYING_\z")
        if self.location.ascii_names_only:
            needs_digest |= name.rlike(r"\P{ASCII}")
        digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(name, 256))
        return files.withColumn("path", F.when(needs_digest, digest).otherwise(name))

    def _note_names(self, written_files: DataFrame) -> None:
        name_mapping = written_files.where(F.col("path") != F.col("filename")).select(
            "path", "filename"
        )
        name_mapping.write.mode("append").parquet(self._names.path)

    def _with_filename(self, files: DataFrame) -> DataFrame:
        if not self._names.exists():
            return files.withColumn("filename", F.col("path"))
        reader = self.spark.read.schema("path string, filename string")
        name_mapping = reader.parquet(self._names.path).distinct()
        joined_df = files.join(name_mapping, "path", "left")
        return joined_df.withColumn("filename", F.coalesce("filename", "path"))


def get_empty_file_records(listing: DataFrame) -> DataFrame:
    """Return a header row for each empty file in a listing, since Spark's readers skip them."""
    empty_files = listing.where(F.col("length") == 0)
    return parse_csv_files(empty_files.select("filename", F.lit("").alias("csv_text")))
