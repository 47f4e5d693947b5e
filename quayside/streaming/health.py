"""Streaming job that monitors API health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.session import settings
from quayside.sources.responses import parse_envelopes
from quayside.storage.journal import UpsertTable
from quayside.storage.scratch import resolve_storage_root
from quayside.streaming.runner import DEFAULT_BATCHES, read_input_stream, start

_TOO_MANY_REQUESTS = 429
_STATE_PARTITIONS = 4


def fetch_errors(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of total, failed and throttled request counts per endpoint.

    Counts cover one-hour windows that slide every 15 minutes.
    """
    schema = (
        "endpoint string, window_start timestamp_ntz, n_requests bigint, n_failed bigint, "
        "n_throttled bigint"
    )
    return UpsertTable(
        spark, f"{root}/fetch_errors", schema, ["endpoint", "window_start"]
    )


def start_fetch_errors_stream(
    responses_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts windowed response counts into ``fetch_errors``.

    State grows with time rather than traffic, at 96 rows per endpoint per day, so it uses a small
    fixed number of partitions regardless of the session's shuffle partition setting.
    """
    counts_df = (
        parse_envelopes(responses_df)
        .groupBy("endpoint", F.window("requested_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~F.col("good")).alias("n_failed"),
            F.count_if(F.col("http_status") == _TOO_MANY_REQUESTS).alias("n_throttled"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    table = fetch_errors(responses_df.sparkSession, root)
    checkpoint = f"{root}/fetch_errors/checkpoint"
    with settings(
        responses_df.sparkSession, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    ):
        return start(
            counts_df,
            lambda batch_df, _: table.merge(batch_df),
            checkpoint,
            trigger_interval,
        )


def stream_fetch_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watch: bool = False,
) -> DataFrame:
    """Stream counts of failed and throttled requests per endpoint over sliding one-hour windows."""
    root = resolve_storage_root(spark, root)
    responses_df = read_input_stream(
        spark, data_dir, "api_responses", root, batches, watch
    )
    start_fetch_errors_stream(responses_df, root).awaitTermination()
    return fetch_errors(spark, root).read()
