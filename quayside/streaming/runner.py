"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.operators.joins import join_skewed
from quayside.sources.inputs import get_input_path, read_input
from quayside.storage.locations import Location
from quayside.storage.scratch import materialize, scratch_scope

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES_SETTING = "spark.quayside.maxBatchBytes"

_BATCH_BYTES_PER_CORE = 128 * 2**20
_MAX_FILE_ROWS = 1_000_000
# Key columns for each table, and the columns that define arrival order where it is known.
_TABLE_KEYS = {
    "api_responses": ["response_id"],
    "raw_people": ["url", "edited"],
    "submissions": ["submission_id"],
}
_ARRIVAL_ORDER = {"submissions": ["received_at", "submission_id"]}


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` with each micro-batch and a replay-stable label.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``1 minute``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handle_batch(batch_df, f"batch_{batch_id}_of_{query_id}".replace("-", ""))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    root: str,
    batches: int,
    watch: bool,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the selected columns of an input table as a stream.

    Each run ingests only data added since the previous run. With ``watch``, the table must be an
    append-only directory, and its files are streamed in place. Otherwise the table may have been
    rewritten arbitrarily, and its new rows are streamed through ``replay_as_stream``.
    """
    df = read_input(spark, data_dir, table_name).select(*columns)
    if watch:
        return _stream_files(
            Location(spark, get_input_path(data_dir, table_name)), df.schema, batches
        )
    return replay_as_stream(
        df,
        _TABLE_KEYS[table_name],
        root,
        table_name,
        batches,
        _ARRIVAL_ORDER.get(table_name, ()),
    )


def replay_as_stream(
    df: DataFrame,
    keys: list[str],
    root: str,
    table_name: str,
    batches: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream a DataFrame in about ``batches`` micro-batches, or more if they would be too large.

    Each call copies rows with previously unseen ``keys`` to ``inbox/<table_name>`` under ``root``.
    Rows are repartitioned only when ``order`` specifies an arrival order.
    """
    inbox = Location(df.sparkSession, f"{root}/inbox/{table_name}")
    inbox.make_folder()
    with scratch_scope():
        if inbox.names():
            reader = inbox.spark.read.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            new_keys_df = (
                df.select(keys)
                .distinct()
                .join(reader.parquet(inbox.path), keys, "left_anti")
            )
            df = join_skewed(df, materialize(new_keys_df), keys, "left_semi")
        if n_rows := df.count():
            n_files = max(batches, math.ceil(n_rows / _MAX_FILE_ROWS))
            with inbox.new_child("_staging-") as staging:
                if order:
                    df.repartitionByRange(n_files, *order).write.parquet(staging.path)
                    # Spark names files in range order, but streams them by modification time.
                    staging.date_files_by_name()
                else:
                    writer = df.write.option(
                        "maxRecordsPerFile", math.ceil(n_rows / n_files)
                    )
                    writer.parquet(staging.path)
                staging.move_to(inbox.new_child("delivery-"))
    return _stream_files(inbox, df.schema, batches)


def _stream_files(source_dir: Location, schema: StructType, batches: int) -> DataFrame:
    spark = source_dir.spark
    default_max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = int(spark.conf.get(MAX_BATCH_BYTES_SETTING, str(default_max_bytes)))
    options = {
        "maxBytesPerTrigger": min(max_bytes, source_dir.size() // batches + 1),
        # By default Spark skips files more than a week older than the newest one.
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(source_dir.path)
