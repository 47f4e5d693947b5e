"""Jobs that fetch from the API and check its responses for completeness and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.errors import MissingPagesError
from quayside.functions.columns import is_distinct_from
from quayside.operators.frames import create_literal_table
from quayside.operators.graphs import walk_chains
from quayside.operators.joins import join_skewed
from quayside.operators.ranking import get_latest_records
from quayside.sources.fetchers import Fetcher, FetchPolicy, replay
from quayside.sources.inputs import read_input, read_responses
from quayside.sources.paged_api import (
    fetch_listings,
    fetch_pages,
    build_replay_requests,
    build_replay_fetcher,
)
from quayside.sources.records import inferred_type, extract_record_fields
from quayside.sources.responses import (
    ANY_FIELDS,
    select_best_response_per_page,
    parse_envelopes,
)
from quayside.storage.scratch import materialize
from quayside.storage.tables import TableStore


def source_paged_api(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    strict: bool = False,
    fetcher: Fetcher = replay,
    policy: FetchPolicy | None = None,
) -> DataFrame:
    """Fetch every logged URL with bounded retries, store the pages and return each page's status.

    By default responses are replayed from the log. Pass ``http_get`` to call the live API.
    A ``strict`` run fails if any page is missing, leaving previously stored pages unchanged.
    """
    policy = policy or _build_replay_policy(spark)
    requests = build_replay_requests(
        read_input(spark, data_dir, "api_responses"), policy.attempts
    )
    pages = _store_pages(
        fetch_pages(requests, fetcher, policy), root, "fetched_pages", strict
    )
    return pages.select(
        "request_url", "attempts", "fetched", "response_id", "http_status", "n_records"
    )


def fetch_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    strict: bool = False,
    start_urls: Sequence[str] = (),
    fetcher: Fetcher | None = None,
    policy: FetchPolicy | None = None,
) -> DataFrame:
    """Paginate listings from their start URLs, store the pages and return each page's status.

    By default the start URLs are the logged first pages, and responses are replayed from the log.
    A ``strict`` run fails if any page is missing, leaving previously stored pages unchanged.
    """
    policy = policy or _build_replay_policy(spark)
    if start_urls:
        start_pages = create_literal_table(spark, request_url=start_urls)
    else:
        start_pages = read_input(spark, data_dir, "api_responses").where(
            F.col("page_no") == 1
        )
    if fetcher is None:
        fetcher = build_replay_fetcher(
            read_input(spark, data_dir, "api_responses"), policy.attempts
        )
    pages, listing_urls = fetch_listings(start_pages, fetcher, policy)
    pages = _store_pages(pages, root, "collection_pages", strict)
    return join_skewed(listing_urls, pages, "request_url").select(
        "start_url",
        F.col("request_url").alias("page_url"),
        "fetched",
        F.when(F.col("fetched"), F.col("response_id")).alias("response_id"),
        "n_records",
    )


def _build_replay_policy(spark: SparkSession) -> FetchPolicy:
    return FetchPolicy(max_in_flight=spark.sparkContext.defaultParallelism, backoff=0)


def _store_pages(
    pages: DataFrame, root: str | None, table_name: str, strict: bool
) -> DataFrame:
    if strict:
        pages = materialize(pages)
        missing_pages = pages.where(~F.col("fetched"))
        n_missing, example_url = missing_pages.agg(
            F.count("*"), F.min("request_url")
        ).first()
        if n_missing:
            raise MissingPagesError(
                f"{n_missing} page(s) could not be fetched, such as {example_url}"
            )
    return TableStore(pages.sparkSession, root).write(table_name, pages)


def source_json_envelope(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Explode responses into records. A response with no records gets one row with its outcome."""
    parsed_responses = parse_envelopes(
        read_responses(spark, data_dir),
        "struct<url string, name string>",
        strict=strict,
    )
    return parsed_responses.select(
        "*", F.posexplode_outer("records").alias("place", "record")
    ).select(
        "response_id",
        F.zeroifnull(F.col("place") + 1).alias("record_no"),
        "endpoint",
        "outcome",
        "record.*",
    )


def source_records_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each collection's schema from all of its records."""
    pages = select_best_response_per_page(read_responses(spark, data_dir), ANY_FIELDS)
    return (
        extract_record_fields(pages, "endpoint")
        .dropna(subset="field_name")
        .groupBy("endpoint", "field_name", "kind")
        .count()
        .groupBy("endpoint", "field_name")
        .agg(
            inferred_type(F.collect_list("kind")).alias("inferred_type"),
            F.sum("count").alias("n_present"),
            F.sum(F.when(F.col("kind") == "null", F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
        )
    )


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the (field, type) pairs added to or removed from a collection between fetch days."""
    day = F.col("fetch_day")
    parsed_responses = parse_envelopes(read_responses(spark, data_dir), ANY_FIELDS)
    daily_schemas = materialize(
        extract_record_fields(
            parsed_responses, "endpoint", F.to_date("requested_at").alias("fetch_day")
        )
        .replace("integer", "number", "kind")
        .groupBy("endpoint", "fetch_day", "field_name", "kind")
        .agg(F.count("*").alias("n_records"))
    )
    # In both windows, each partition has at most one row per calendar day.
    endpoint_window = Window.partitionBy("endpoint").orderBy(day)
    field_window = Window.partitionBy("endpoint", "field_name", "kind").orderBy(day)
    fetch_days = (
        daily_schemas.select("endpoint", day)
        .distinct()
        .withColumns(
            {
                "before": F.lag(day).over(endpoint_window),
                "after": F.lead(day).over(endpoint_window),
            }
        )
    )
    is_added = F.col("before").isNotNull() & is_distinct_from(
        F.col("before"), F.lag(day).over(field_window)
    )
    is_removed = is_distinct_from(F.col("after"), F.lead(day).over(field_window))
    return (
        join_skewed(
            daily_schemas.where(F.col("kind") != "null"),
            fetch_days,
            ["endpoint", "fetch_day"],
        )
        .withColumns(
            {
                "appeared": F.when(is_added, day),
                "vanished": F.when(is_removed, F.col("after")),
            }
        )
        .unpivot(
            ids=["endpoint", "field_name", "kind", "n_records"],
            values=["appeared", "vanished"],
            variableColumnName="change",
            valueColumnName="on",
        )
        .dropna(subset="on")
        .select(
            "endpoint",
            F.col("on").alias("fetch_day"),
            "field_name",
            "kind",
            "change",
            "n_records",
        )
    )


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listing has all requested pages and the declared count of unique records."""
    listing_keys = ["endpoint", "listing_id"]
    request_counts = (
        read_input(spark, data_dir, "api_responses")
        .groupBy(*listing_keys)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("request_url").alias("n_pages"),
        )
    )
    received_counts = (
        select_best_response_per_page(
            read_responses(spark, data_dir), "struct<url string>"
        )
        .where("good")
        .select(
            *listing_keys,
            "declared_count",
            F.posexplode_outer("records.url").alias("place", "url"),
        )
        .groupBy(*listing_keys)
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("n_good_pages"),
            F.count("place").alias("n_records"),
            F.count_distinct("url").alias("n_urls"),
            F.max("declared_count").alias("declared_count"),
        )
    )
    has_all_pages = F.col("n_good_pages") == F.col("n_pages")
    return (
        request_counts.join(received_counts, listing_keys, "left")
        .fillna(0, ["n_good_pages", "n_records", "n_urls"])
        .withColumn(
            "complete",
            has_all_pages & F.col("n_urls").eqNullSafe(F.col("declared_count")),
        )
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination links until its last page, a missing page or a cycle."""
    valid_responses = parse_envelopes(read_responses(spark, data_dir)).where("good")
    edges = materialize(
        get_latest_records(
            valid_responses, ["request_url"], ["requested_at", "response_id"]
        ).select(
            F.col("request_url").alias("node"),
            F.col("next_url").alias("target"),
            "good",
        )
    )
    start_pages = (
        read_input(spark, data_dir, "api_responses")
        .where(F.col("page_no") == 1)
        .select(F.col("request_url").alias("start"))
    )
    paths = walk_chains(start_pages, edges)
    path_lengths = paths.groupBy("start").agg(F.max("hops").alias("length"))
    state = (
        F.when(F.isnull("good"), "unanswered")
        .when(F.isnull("target"), "last")
        .when(F.col("hops") == F.col("length"), "loop")
        .otherwise("linked")
    )
    return (
        join_skewed(join_skewed(paths, path_lengths, "start"), edges, "node")
        .select("start", "node", "hops", state)
        .toDF("start_url", "page_url", "hops", "state")
    )
