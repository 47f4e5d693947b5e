"""What happens to a single request inside a task: the fetchers and the retry rule."""

import hashlib
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any, NamedTuple

from pyspark import cloudpickle

from quayside.storage.text_files import resolve_file_system

# The task code travels with each job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Response(NamedTuple):
    """An answer. ``status`` is None for a timeout; ``final`` says that asking again is futile."""

    status: int | None
    body: str | None = None
    response_id: int | None = None
    final: bool = False


# Called with the request's row, the attempt's number from 1, and the seconds that it may take.
Fetcher = Callable[[Mapping[str, Any], int, float], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """How hard to press the service. ``backoff`` is the first pause in seconds; it doubles."""

    attempts: int = 3
    timeout: float = 30.0
    max_in_flight: int = 8
    backoff: float = 0.5

    def __post_init__(self) -> None:
        if (
            min(self.attempts, self.max_in_flight) < 1
            or self.timeout <= 0
            or self.backoff < 0
        ):
            raise ValueError(f"Limits must be positive: {self}")


def http_get(request: Mapping[str, Any], attempt: int, timeout: float) -> Response:
    """Fetch over HTTP. The timeout also ends a body that merely trickles in."""
    url = request["request_url"]
    # Addresses come from the service's own links, which must not reach local files.
    if not url.lower().startswith(("http://", "https://")):
        return Response(None, final=True)
    deadline = time.monotonic() + timeout
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            body = bytearray()
            while chunk := answer.read1(2**16):
                if time.monotonic() > deadline:
                    return Response(None)
                body += chunk
            return Response(answer.status, body.decode("utf-8-sig", errors="replace"))
    except urllib.error.HTTPError as error:
        return Response(
            error.code, final=error.code < 500 and error.code not in (408, 429)
        )
    except (OSError, HTTPException):
        return Response(None)


def replay(request: Mapping[str, Any], attempt: int, timeout: float) -> Response:
    """Answer from a log: the request's ``context`` lists its logged responses in order."""
    logged = request["context"]
    answer = logged[attempt - 1]
    return Response(
        answer["http_status"],
        answer["body"],
        answer["response_id"],
        attempt == len(logged),
    )


def replay_stored(
    uri: str, request: Mapping[str, Any], attempt: int, timeout: float
) -> Response:
    """Answer from a folder that holds each address's logged responses under its SHA-256."""
    file_system, base = resolve_file_system(uri)
    name = hashlib.sha256(request["request_url"].encode()).hexdigest()
    try:
        with file_system.open_input_file(f"{base}/{name}") as stream:
            return replay({"context": json.loads(stream.read())}, attempt, timeout)
    except FileNotFoundError:
        return Response(None, final=True)


def fetch_with_retries(
    request: Mapping[str, Any], fetcher: Fetcher, policy: FetchPolicy
) -> dict[str, Any]:
    """Ask until a page of records arrives or the attempts are used up.

    Returns the request together with the outcome of the last attempt.
    """
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.backoff * 2 ** (attempt - 2))
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            response = fetcher(request, attempt, policy.timeout)
        except OSError:
            response = Response(None)
        envelope = _parse_valid_envelope(response)
        if envelope or response.final:
            break
    return {
        **request,
        "attempts": attempt,
        "fetched": bool(envelope),
        "response_id": response.response_id,
        "requested_at": requested_at,
        "http_status": response.status,
        "n_records": len(envelope["results"]) if envelope else None,
        "next_url": envelope["next"] if isinstance(envelope.get("next"), str) else None,
        "body": response.body,
    }


def follow_links(
    request: Mapping[str, Any], fetcher: Fetcher, policy: FetchPolicy
) -> Iterator[dict[str, Any]]:
    """Fetch a page and those that its next links lead to, until they end or come full circle."""
    url, visited = request["request_url"], set()
    while url is not None and url not in visited:
        visited.add(url)
        page = fetch_with_retries({**request, "request_url": url}, fetcher, policy)
        yield page
        url = page["next_url"]


def _parse_valid_envelope(response: Response) -> dict[str, Any]:
    """The parsed body if it is a page of records, and otherwise nothing."""
    if response.status is None or response.status >= 400:
        return {}
    try:
        # NaN and Infinity are not JSON; reading them as integers refuses them.
        envelope = json.loads(response.body, parse_constant=int)
        records = envelope["results"]
    except (KeyError, RecursionError, TypeError, ValueError):
        return {}
    sound = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return envelope if sound else {}
