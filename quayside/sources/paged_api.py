"""Fetch pages from a paginated JSON API on the executors."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.frames import create_literal_table
from quayside.operators.graphs import walk_chains
from quayside.operators.joins import join_skewed
from quayside.operators.ranking import get_latest_records, top_per_group
from quayside.sources.fetchers import (
    Fetcher,
    FetchPolicy,
    fetch_with_retries,
    follow_links,
    http_get,
    replay_stored,
)
from quayside.sources.responses import parse_envelopes
from quayside.storage.scratch import materialize, get_checkpoint_folder
from quayside.storage.text_files import write_text_files

_RESULT_SCHEMA = (
    "attempts int, fetched boolean, response_id bigint, requested_at timestamp_ntz, "
    "http_status int, n_records bigint, next_url string, body string"
)
_PAGES_PER_BATCH = 64
_PAGES_PER_RANGE = 2**16
_HOP_GROWTH_FACTOR = 8
_DEFAULT_POLICY = FetchPolicy()


def fetch_pages(
    requests: DataFrame, fetcher: Fetcher, policy: FetchPolicy
) -> DataFrame:
    """Fetch each row's ``request_url`` and add the outcome of its last attempt.

    A ``context`` column is passed to the fetcher and then dropped. Every action on the result
    repeats the requests, so materialize it first.
    """
    return _fetch_in_partitions(
        requests, policy, lambda row: [fetch_with_retries(row, fetcher, policy)]
    )


def build_replay_requests(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Build one request per logged URL, with its earliest responses as context for ``replay``."""
    earliest_responses = top_per_group(
        responses,
        ["request_url"],
        ["requested_at", "response_id"],
        max_attempts,
        "attempt",
    )
    logged_responses = F.collect_list(
        F.struct("attempt", "response_id", "http_status", "body")
    )
    return earliest_responses.groupBy("request_url").agg(
        F.sort_array(logged_responses).alias("context")
    )


def build_replay_fetcher(responses: DataFrame, max_attempts: int) -> Fetcher:
    """Build a fetcher that replays logged responses and fails for URLs missing from the log."""
    folder = get_checkpoint_folder(responses.sparkSession).new_child(
        "quayside-service-"
    )
    files = build_replay_requests(responses, max_attempts).select(
        F.sha2("request_url", 256).alias("path"),
        F.to_json("context", {"ignoreNullFields": "false"}).alias("text"),
    )
    write_text_files(files, folder).write.format("noop").mode("append").save()
    folder.remove_at_exit()
    return partial(replay_stored, folder.uri)


def numbered_like_start(page_no: Column) -> Column:
    """Build a page's URL from the start URL. Return null unless that ends in ``page=1``."""
    return _replace_page_number(F.col("request_url"), r"(?<=page=)1\z", page_no)


def numbered_like_next(page_no: Column) -> Column:
    """Build a page's URL from the first next link. Return null unless that has ``page=2``."""
    return _replace_page_number(F.col("next_url"), r"(?<=[?&]page=)2(?=&|\z)", page_no)


def fetch_listings(
    start_requests: DataFrame,
    fetcher: Fetcher,
    policy: FetchPolicy,
    build_page_url: Callable[[Column], Column] = numbered_like_start,
) -> tuple[DataFrame, DataFrame]:
    """Fetch whole listings, given only the ``request_url`` of their first pages.

    The page count is derived from the first page's declared count and size, and those pages are
    fetched in parallel using URLs from ``build_page_url``. Next links to any other URL are followed
    to the end. Returns the pages, with one outcome per URL, and a listing-to-page mapping with
    ``start_url``, ``request_url`` and ``page_no``.
    """
    first_pages = materialize(
        fetch_pages(start_requests.select("request_url").distinct(), fetcher, policy)
    )
    first_page_seeds = first_pages.select(
        F.col("request_url").alias("start_url"), "request_url", F.lit(1)
    )
    seeds = materialize(
        _build_expected_pages(first_pages, build_page_url).union(first_page_seeds)
    )
    pages, max_hops = first_pages, 1
    while True:
        next_urls = pages.select(F.col("next_url").alias("request_url")).dropna()
        pending_urls = seeds.select("request_url").union(next_urls).distinct()
        pending_urls = materialize(pending_urls.join(pages, "request_url", "left_anti"))
        if pending_urls.isEmpty():
            return pages, _find_reachable_pages(seeds, pages)
        crawled_pages = _fetch_in_partitions(
            pending_urls, policy, _make_link_follower(fetcher, policy, max_hops)
        )
        if max_hops > 1:
            new_pages = materialize(crawled_pages).join(
                pages, "request_url", "left_anti"
            )
            crawled_pages = get_latest_records(
                new_pages, ["request_url"], ["fetched", "requested_at"]
            )
        pages = pages.unionByName(materialize(crawled_pages))
        # Tasks cannot see each other's fetches, so raise the hop limit only as chains prove long.
        max_hops *= _HOP_GROWTH_FACTOR


def fetch_collections(
    spark: SparkSession,
    start_urls: Mapping[str, str],
    fetcher: Fetcher = http_get,
    policy: FetchPolicy = _DEFAULT_POLICY,
) -> DataFrame:
    """Fetch whole collections, given each endpoint's start URL, and return the response log."""
    endpoints = create_literal_table(
        spark, endpoint=list(start_urls), start_url=list(start_urls.values())
    )
    requests = endpoints.select(F.col("start_url").alias("request_url"))
    pages, listing_pages = fetch_listings(requests, fetcher, policy, numbered_like_next)
    response_log = join_skewed(
        join_skewed(listing_pages, endpoints, "start_url"), pages, "request_url"
    )
    page_no = F.col("page_no")
    is_final = F.col("fetched") & F.isnull("next_url")
    final_pages = response_log.groupBy("endpoint").agg(
        F.min(F.when(is_final, page_no)).alias("final_page_no")
    )
    response_id = F.coalesce(
        "response_id", F.xxhash64("endpoint", "request_url", "requested_at")
    )
    # An overstated count causes requests past the final page; those failures are not missing pages.
    return (
        join_skewed(response_log, final_pages, "endpoint")
        .where(
            F.col("fetched")
            | F.isnull("final_page_no")
            | (page_no < F.col("final_page_no"))
        )
        .withColumn("response_id", response_id)
        .withColumns(
            {"listing_id": F.xxhash64("start_url"), "page_no": page_no.cast("int")}
        )
        .drop("final_page_no", "start_url")
    )


def _make_link_follower(
    fetcher: Fetcher, policy: FetchPolicy, max_hops: int
) -> Callable[[dict], Iterable[dict]]:
    return lambda request: islice(follow_links(request, fetcher, policy), max_hops)


def _fetch_in_partitions(
    requests: DataFrame,
    policy: FetchPolicy,
    get_pages: Callable[[dict], Iterable[dict]],
) -> DataFrame:
    """Process requests in ``max_in_flight`` partitions, each sending one request at a time."""
    schema = StructType(
        [*requests.drop("context").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for row in batch.to_pylist()
            for page in get_pages(row)
        )
        for page_batch in batched(pages, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(page_batch), arrow_schema)

    return requests.repartition(policy.max_in_flight, "request_url").mapInArrow(
        fetch_partition, schema
    )


def _replace_page_number(url: Column, number_pattern: str, page_no: Column) -> Column:
    page_url = F.regexp_replace(url, F.lit(number_pattern), page_no.cast("string"))
    return F.when(url.rlike(number_pattern), page_url)


def _build_expected_pages(
    first_pages: DataFrame, build_page_url: Callable[[Column], Column]
) -> DataFrame:
    """Return ``start_url``, ``request_url`` and ``page_no`` for expected pages after the first."""
    n_pages = F.col("n_pages")
    range_start = F.col("low")
    # The API's count is untrusted, so generate the page numbers in bounded ranges.
    return (
        parse_envelopes(first_pages)
        .where(F.isnotnull("next_url") & build_page_url(F.lit(2)).isNotNull())
        .where(
            (F.col("n_records") > 0) & (F.col("declared_count") > F.col("n_records"))
        )
        .selectExpr(
            "request_url",
            "next_url",
            "(declared_count - 1) div n_records + 1 AS n_pages",
        )
        .withColumn(
            "low", F.explode(F.sequence(F.lit(2), n_pages, F.lit(_PAGES_PER_RANGE)))
        )
        .withColumn("high", F.least(range_start + _PAGES_PER_RANGE - 1, n_pages))
        .withColumn("page_no", F.explode(F.sequence(range_start, "high")))
        .select("request_url", build_page_url(F.col("page_no")), "page_no")
        .toDF("start_url", "request_url", "page_no")
    )


def _find_reachable_pages(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each listing's first and expected pages, plus all pages reachable by next links."""
    links = pages.select("request_url", "next_url").dropna()
    outbound_links = materialize(
        join_skewed(seeds, links, "request_url", "inner")
        .select("start_url", F.col("next_url").alias("request_url"), "page_no")
        .join(seeds, ["start_url", "request_url"], "left_anti")
        .withColumnRenamed("request_url", "start")
    )
    chains = walk_chains(
        outbound_links.select("start").distinct(), links.toDF("node", "target")
    )
    reachable_pages = join_skewed(chains, outbound_links, "start", "inner")
    return (
        seeds.union(
            reachable_pages.select(
                "start_url", "node", F.col("page_no") + F.col("hops") + 1
            )
        )
        .groupBy("start_url", "request_url")
        .agg(F.min("page_no").alias("page_no"))
    )
