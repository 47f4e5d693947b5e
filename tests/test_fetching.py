"""Tests for page fetching and response parsing. No test uses the network."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from quayside.errors import MissingPagesError
from quayside.operators.frames import create_literal_table
from quayside.plans import service
from quayside.plans.any_endpoint import ingest_any_endpoint
from quayside.plans.refresh import ingest_people, refresh_all
from quayside.plans.service import source_json_envelope, source_paged_api
from quayside.plans.updates import upsert_people
from quayside.sources.fetchers import (
    FetchPolicy,
    Response,
    fetch_with_retries,
    http_get,
)
from quayside.sources.inputs import read_responses
from quayside.sources.paged_api import fetch_collections, fetch_pages
from quayside.sources.responses import get_endpoint_pages, records_of
from quayside.storage.tables import TableStore
from tests.builders import page, make_response
from tests.comparison import assert_rows

NO_BACKOFF_POLICY = FetchPolicy(backoff=0, max_in_flight=2)
REQUEST = {"request_url": "https://example.org/people/"}


def make_throttled_fetcher(pages: dict[str, str]):
    """Return a stub fetcher that responds with HTTP 429 on attempt 1, then serves from `pages`."""

    def fetch(request, attempt, timeout):
        body = pages.get(request["request_url"])
        return Response(429) if attempt == 1 else Response(200 if body else 404, body)

    return fetch


def listing(
    n_pages: int, count: int | None, link: str = "people/?page={}"
) -> dict[str, str]:
    return {
        link.format(n): page(
            [{"name": f"{n}a"}, {"name": f"{n}b"}],
            count=count,
            next=link.format(n + 1) if n < n_pages else None,
        )
        for n in range(1, n_pages + 1)
    }


@pytest.mark.parametrize(
    ("pages", "n_expected"),
    [
        (listing(12, count=24), 12),
        (listing(3, count=4), 3),
        (listing(2, count=9), 2),
        (listing(150, count=None, link="people/?after={}"), 150),
    ],
    ids=["counted", "count too low", "count too high", "links"],
)
def test_fetches_all_pages_of_collection(spark, pages, n_expected):
    start_urls = {"people": next(iter(pages))}
    responses_df = fetch_collections(
        spark, start_urls, make_throttled_fetcher(pages), NO_BACKOFF_POLICY
    )
    names_df = records_of(
        get_endpoint_pages(responses_df, "people", "name string")
    ).select("name")
    assert_rows(
        names_df, [(f"{n + 1}{suffix}",) for n in range(n_expected) for suffix in "ab"]
    )
    assert responses_df.count() == n_expected


def test_fetch_and_refresh_handle_cyclic_next_links(spark, root):
    pages = {
        "people/": page(
            [{"name": "Ada", "homeworld": "w", "mass": 60}], next="people/"
        ),
        "planets/": page([{"name": "Reef", "url": "w"}]),
    }
    start_urls = {"people": "people/", "planets": "planets/"}
    responses_df = fetch_collections(
        spark, start_urls, make_throttled_fetcher(pages), NO_BACKOFF_POLICY
    )
    assert_rows(refresh_all(responses_df, root), [("Ada", "w", 60.0, "Reef", "w")])


def test_request_concurrency_is_limited_by_partition_count(spark):
    requests_df = create_literal_table(spark, request_url=[str(n) for n in range(20)])
    assert (
        fetch_pages(
            requests_df, make_throttled_fetcher({}), NO_BACKOFF_POLICY
        ).rdd.getNumPartitions()
        == 2
    )


def test_repeated_actions_do_not_refetch(spark, make_data, tmp_path):
    call_log_path = str(tmp_path / "calls")
    body = page([{}])

    def fetch_and_log(request, attempt, timeout):
        with open(call_log_path, "a") as file:
            file.write(f"{timeout}\n")
        return Response(200, body)

    input_dir = make_data(api_responses=[make_response(1, "people/1", None)])
    result_df = source_paged_api(
        spark, input_dir, fetcher=fetch_and_log, policy=FetchPolicy(timeout=2.5)
    )
    assert result_df.collect() == result_df.collect()
    assert Path(call_log_path).read_text() == "2.5\n"


def test_strict_jobs_fail_on_persistent_page_errors(spark, make_data, root):
    ok_responses = [make_response(1, "people/1", page([]))]
    retried_responses = [
        make_response(n, "people/2", page([{}]), 200 if n == 5 else 500)
        for n in range(2, 6)
    ]
    valid_dir = make_data(api_responses=ok_responses)
    failing_dir = make_data(api_responses=ok_responses + retried_responses)
    assert source_paged_api(spark, valid_dir, root=root, strict=True).first().fetched
    assert (
        source_json_envelope(spark, valid_dir, strict=True).first().outcome == "empty"
    )
    with pytest.raises(MissingPagesError):
        source_paged_api(spark, failing_dir, root=root, strict=True)
    assert_rows(
        TableStore(spark, root).read("fetched_pages").select("fetched"), [(True,)]
    )
    with pytest.raises(Exception, match="has no records: http_error"):
        source_json_envelope(spark, failing_dir, strict=True).count()


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("1.50", ("ok", "1.50")),
        ("-12345678.9e0", ("ok", "-12345678.9e0")),
        ("123456789012345678901234567890", ("ok", "123456789012345678901234567890")),
        (r'"a\": 1.50"', ("ok", 'a": 1.50')),
        ('": 1.50"', ("ok", ": 1.50")),
        ("01.5", ("bad_json", None)),
        ("1.", ("bad_json", None)),
    ],
)
def test_json_number_literals_are_preserved_verbatim(spark, make_data, value, expected):
    body = f'{{"results": [{{"mass" : {value}}}]}}'
    responses_df = read_responses(
        spark, make_data(api_responses=[make_response(1, "people/1", body)])
    )
    parsed_df = get_endpoint_pages(responses_df, "people", "mass string")
    assert parsed_df.selectExpr("outcome", "records[0].mass").first() == expected


def test_all_jobs_parse_edge_case_json_consistently(spark, make_data):
    # The malformed response bodies are synthetic test data.
    record = '{"url": "u", "edited": "1", "name": "x", "name": 12345678.50, "films": [1e3, -0]}'
    bodies = [
        f'{{"results": [{record}]}}',
        '{"results":[{"url":"c"}]},{}]} trailing',
        '{"results":[{"url":"c"}]}],"values":[{"results":[]}',
        '{"results":[{1.5: "c"}]}',
        '{"results":' + "[" * 100_000,
    ]
    input_dir = make_data(
        api_responses=[
            make_response(n, f"people/{n}", body) for n, body in enumerate(bodies)
        ]
    )
    outcomes_df = source_json_envelope(spark, input_dir).select("outcome", "name")
    assert_rows(outcomes_df, [("ok", "12345678.50")] + [("bad_json", None)] * 4)
    assert_rows(
        source_paged_api(spark, input_dir).where("fetched").select("response_id"),
        [(0,)],
    )
    assert_rows(upsert_people(spark, input_dir).select("name"), [("12345678.50",)])
    ingested_df = ingest_people(spark, input_dir).select("name", "films")
    assert_rows(ingested_df, [("12345678.50", ["1e3", "-0"])])
    assert_rows(ingest_any_endpoint(spark, input_dir).select("name"), [(12345678.5,)])
    inferred_df = service.source_records_infer(spark, input_dir).where(
        "field_name = 'name'"
    )
    assert_rows(inferred_df, [("people", "name", "double", 1, 0)])


def test_pagination_uses_total_count_and_next_links(spark, make_data, root):
    single_record = [{}]
    responses = [
        make_response(1, "a/?page=1", page(single_record * 2, count=7, next="detour")),
        make_response(2, "detour", page(single_record, next="b/?page=1"), page_no=9),
        make_response(3, "a/?page=2", None, 500, page_no=2),
        make_response(4, "a/?page=4", None, None, page_no=4),
        make_response(5, "a/?page=4", page(single_record, next="a/?page=1"), page_no=4),
        make_response(6, "b/?page=1", page([], count=5, next="detour")),
        make_response(7, "c/?page=1", page(single_record, count=2)),
        make_response(8, "c/?page=2", page(single_record), page_no=2),
    ]
    expected = [
        ("a/?page=1", "a/?page=1", True, 1, 2),
        ("a/?page=1", "a/?page=2", False, None, None),
        ("a/?page=1", "a/?page=3", False, None, None),
        ("a/?page=1", "a/?page=4", True, 5, 1),
        ("a/?page=1", "detour", True, 2, 1),
        ("a/?page=1", "b/?page=1", True, 6, 0),
        ("b/?page=1", "b/?page=1", True, 6, 0),
        ("b/?page=1", "detour", True, 2, 1),
        ("c/?page=1", "c/?page=1", True, 7, 1),
    ]
    input_dir = make_data(api_responses=responses)
    assert_rows(service.fetch_collections(spark, input_dir, root=root), expected)
    with pytest.raises(MissingPagesError, match="gone"):
        service.fetch_collections(
            spark, input_dir, root=root, strict=True, start_urls=["gone"]
        )
    assert TableStore(spark, root).read("collection_pages").count() == 7


def test_retries_are_bounded_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)

    def raise_timeout(request, attempt, timeout):
        raise TimeoutError

    outcome = fetch_with_retries(
        REQUEST, raise_timeout, FetchPolicy(attempts=4, backoff=1)
    )
    assert (outcome["attempts"], outcome["fetched"], outcome["http_status"]) == (
        4,
        False,
        None,
    )
    assert delays == [1, 2, 4]
    not_found = fetch_with_retries(
        REQUEST, lambda *_: Response(404, final=True), NO_BACKOFF_POLICY
    )
    assert not_found["attempts"] == 1


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (urllib.error.HTTPError("", 404, "", {}, None), Response(404, final=True)),
        (urllib.error.HTTPError("", 429, "", {}, None), Response(429)),
        (urllib.error.HTTPError("", 503, "", {}, None), Response(503)),
        (urllib.error.URLError("no route"), Response(None)),
    ],
)
def test_http_errors_are_mapped_to_responses(monkeypatch, error, expected):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert http_get(REQUEST, 1, 1.0) == expected


def test_http_body_must_arrive_within_the_timeout(monkeypatch):
    class FakeHttpResponse(io.BytesIO):
        status = 200

    body = json.dumps({"results": [{"name": "å"}]}, ensure_ascii=False)
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: FakeHttpResponse(body.encode())
    )
    assert http_get(REQUEST, 1, 5.0) == Response(200, body)
    assert http_get(REQUEST, 1, 1e-9) == Response(None)
    assert http_get({"request_url": "file:///etc/hosts"}, 1, 5.0) == Response(
        None, final=True
    )
