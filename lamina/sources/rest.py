"""Fetching JSON from REST endpoints on the executors.

Requests are rows of a DataFrame (``request_id, endpoint, page`` plus any
parameters), so Spark spreads them over its tasks; each task sends its
requests through a *transport* with retries and exponential back-off. Only
the reply bodies come back as rows; tokens stay inside the transport and never
appear in a column. Requests must be idempotent, because a lost executor makes
Spark retry a task and send its requests again.
"""

from __future__ import annotations

import heapq
import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field
from typing import Callable, Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame

REPLY_SCHEMA = "request_id bigint, endpoint string, page int, attempts int, body string"
REPLY_COLUMNS = ["request_id", "endpoint", "page", "attempts", "body"]
#: Failed requests that a task keeps for their next attempt while it sends others.
MOST_WAITING = 1000
#: Status of an attempt that brought no complete reply.
NO_REPLY = 0


class Transport(Protocol):
    def send(self, request: dict, attempt: int) -> tuple[int, str]:
        """Send one attempt of a request; return (HTTP status, body text)."""


@dataclass(frozen=True)
class Backoff:
    """Exponential back-off between attempts, clamped to [minimum, maximum] seconds."""

    minimum: float = 2.0
    maximum: float = 10.0
    base: float = 2.0

    def delay(self, attempt: int) -> float:
        return min(self.maximum, max(self.minimum, self.base ** attempt))


@dataclass
class HttpTransport:
    """Plain HTTP(S) with a bearer token; the token is only ever put in a header.

    A timeout or a lost connection counts as a failed attempt with status ``NO_REPLY``.
    """

    base_url: str
    paths: dict[str, str]
    token: str | None = None
    timeout: float = 30.0
    method: str = "GET"
    params: dict[str, dict] = field(default_factory=dict)

    def send(self, request: dict, attempt: int) -> tuple[int, str]:
        endpoint = request["endpoint"]
        query = dict(self.params.get(endpoint, {}))
        if request.get("page") is not None:
            query["page"] = request["page"]
        url = self.base_url.rstrip("/") + self.paths[endpoint] + "?" + urllib.parse.urlencode(query)
        req = urllib.request.Request(url, method=self.method)
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        try:
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:
            return NO_REPLY, str(err)


@dataclass(frozen=True)
class ReplayTransport:
    """Replays recorded attempts carried on each request row.

    The request row holds ``recorded``: a list of ``(attempt, status_code,
    body)``. Attempt k returns the recorded reply of attempt k, so a captured
    reply log can be re-ingested without a network.
    """

    def send(self, request: dict, attempt: int) -> tuple[int, str]:
        for rec in request["recorded"]:
            if int(rec["attempt"]) == attempt:
                return int(rec["status_code"]), rec["body"]
        return 599, json.dumps({"error": "no recorded reply"})


def fetch(requests: DataFrame, transport: Transport, max_attempts: int = 3,
          backoff: Backoff = Backoff(), sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One reply per request: the first attempt with status 200, within ``max_attempts``.

    A failed attempt (any other status) is followed by the next one after ``backoff.delay(attempt)``
    seconds at the earliest. Other requests are sent meanwhile, so a task waits for many failed
    requests at once. A request without success fails its task and the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[float, int, dict, int]] = []  # when it is due, order of failing, request, attempt
        failures = itertools.count()

        def send(req: dict, attempt: int) -> list[tuple]:
            status, body = transport.send(req, attempt)
            if status == 200:
                return [(req["request_id"], req["endpoint"], req["page"], attempt, body)]
            if attempt >= max_attempts:
                raise RuntimeError(
                    f"request {req['request_id']} failed after {max_attempts} attempts, last with status {status}")
            heapq.heappush(waiting, (time.monotonic() + backoff.delay(attempt), next(failures), req, attempt + 1))
            return []

        def send_again(most: int) -> Iterator[tuple]:
            """Next attempts that are due; waits for more until at most ``most`` requests are left."""
            while waiting and (len(waiting) > most or waiting[0][0] <= time.monotonic()):
                due, _, req, attempt = heapq.heappop(waiting)
                pause = due - time.monotonic()
                if pause > 0:
                    sleep(pause)
                yield from send(req, attempt)

        for batch in batches:
            out = []
            for req in batch.to_dict("records"):
                out += send(req, 1)
                out += send_again(MOST_WAITING)
            yield pd.DataFrame(out, columns=REPLY_COLUMNS)
        yield pd.DataFrame(send_again(0), columns=REPLY_COLUMNS)

    return requests.mapInPandas(run, REPLY_SCHEMA)
