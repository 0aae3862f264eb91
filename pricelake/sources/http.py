"""Rate-limited HTTP fetching of planned requests on the executors.

Time since the start of a run is divided into *slots* of one request interval (the source's
``pause_seconds``), and each request's first attempt gets its own slot. A source's requests and
slots are assigned round-robin to *lanes*. Lanes in different tasks therefore respect the source's
rate limit without coordination, and a lagging lane waits for its next slot instead of bursting.

A lane occupies a thread only while sending. The waits of all sources therefore overlap, and a run
takes about as long as its slowest source.
"""

import copy
import json
import math
import ssl
import time
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from heapq import heappop, heappush
from http import client as http
from itertools import islice
from operator import itemgetter
from queue import Empty, SimpleQueue
from threading import Semaphore
from typing import Self
from urllib import parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.days import utc_now
from pricelake.operators.responses import (
    DEFAULT_POLICY,
    FIRST_ERROR_STATUS,
    RetryPolicy,
)
from pricelake.runtime import materialize
from pricelake.schemas import ATTEMPT_COLUMNS, REQUEST_KEY, ddl

REQUESTS_PER_LANE = 100
MAX_REDIRECTS = 10

# Per-task concurrency limits. Additional lanes start as earlier ones finish.
LANES_PER_TASK = 50_000
THREADS_PER_TASK = 128
CONNECTED_LANES_PER_TASK = 512

# Each step of a lane yields its attempts and the scheduled time of the next step.
_Step = tuple[list[dict], float | None]

_ATTEMPTS_PER_BATCH = 200
# Allow for thread scheduling jitter before treating a slot as missed.
_SLOT_GRACE_SECONDS = 0.1
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
# Reserved URL characters, which are not percent-encoded.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class HttpClient:
    """HTTP transport and clock. Subclass it to add authentication or to stub it in tests."""

    headers = {"Accept": "application/json", "User-Agent": "pricelake"}
    _tls: ssl.SSLContext | None = None

    @contextmanager
    def session(self) -> Iterator[Self]:
        """Yield a client copy for sequential requests, with one keep-alive connection per host.

        CA certificates are slow to load, so nested sessions share their parent's TLS context.
        """
        session = copy.copy(self)
        session._connections = {}
        if not session._tls:
            session._tls = ssl.create_default_context()
            session._tls.set_alpn_protocols(["http/1.1"])
        try:
            yield session
        finally:
            session.disconnect()

    def disconnect(self) -> None:
        """Close the session's connections. The next request reconnects."""
        while self._connections:
            self._connections.popitem()[1].close()

    def get(self, url: str, timeout_seconds: float) -> tuple[int, str]:
        """Return the response status and body, or raise if none arrives. Requires a session."""
        for _ in range(MAX_REDIRECTS + 1):
            response, body = self._exchange(parse.urlsplit(url), timeout_seconds)
            if (
                response.status not in _REDIRECT_STATUSES
                or "Location" not in response.headers
            ):
                charset = response.headers.get_content_charset("utf-8")
                return response.status, body.decode(charset, errors="replace")
            url = parse.urljoin(url, response.headers["Location"])
        raise http.HTTPException(f"more than {MAX_REDIRECTS} redirects")

    def connect(
        self, url_parts: parse.SplitResult, timeout_seconds: float
    ) -> http.HTTPConnection:
        """Create a connection to a URL's host, tunnelled through the environment's proxy if set."""
        connection_cls = {
            "http": http.HTTPConnection,
            "https": http.HTTPSConnection,
        }.get(url_parts.scheme)
        if not connection_cls:
            raise ValueError(f"not an HTTP address: {url_parts.geturl()}")
        options = {"timeout": timeout_seconds}
        if url_parts.scheme == "https":
            options["context"] = self._tls
        proxy = request.getproxies().get(url_parts.scheme)
        if not proxy or request.proxy_bypass(url_parts.netloc):
            return connection_cls(url_parts.netloc, **options)
        connection = connection_cls(parse.urlsplit(proxy).netloc or proxy, **options)
        connection.set_tunnel(url_parts.netloc)
        return connection

    def now(self) -> float:
        """Return wall-clock time in seconds, which is comparable across machines."""
        return time.time()

    def wait(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""
        time.sleep(seconds)

    def _exchange(
        self, url_parts: parse.SplitResult, timeout_seconds: float
    ) -> tuple[http.HTTPResponse, bytes]:
        origin = url_parts.scheme, url_parts.netloc
        cached_connection = self._connections.pop(origin, None)
        connection = cached_connection or self.connect(url_parts, timeout_seconds)
        target = (url_parts.path or "/") + (
            f"?{url_parts.query}" if url_parts.query else ""
        )
        try:
            connection.request("GET", target, headers=self.headers)
            response = connection.getresponse()
            body = response.read()
        except Exception as exc:
            connection.close()
            # The server may have closed an idle connection. Reconnect instead of failing.
            if (
                cached_connection
                and isinstance(exc, OSError)
                and not isinstance(exc, TimeoutError)
            ):
                return self._exchange(url_parts, timeout_seconds)
            raise
        self._connections[origin] = connection
        return response, body


def fetch_attempts(
    requests_df: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
    client: HttpClient | None = None,
    requests_per_lane: int = REQUESTS_PER_LANE,
) -> DataFrame:
    """Send all planned requests for one date and return one log row per attempt.

    First attempts to a source are at least ``pause_seconds`` apart. Failed attempts are retried
    after the policy's delay without blocking other requests. The log is materialized so that
    reusing it does not resend the requests.
    """
    lanes_df = (
        requests_df.withColumn(
            "lanes", F.ceil(F.col("request_count") / requests_per_lane)
        )
        .withColumn("lane", F.col("ordinal") % F.col("lanes"))
        .repartition(
            requests_df.sparkSession.sparkContext.defaultParallelism,
            "source_name",
            "lane",
        )
        .groupBy("source_name", "lane")
        .agg(F.collect_list(F.struct("*")).alias("requests"))
        .select(
            F.array_sort("requests", lambda a, b: a.ordinal - b.ordinal).alias(
                "requests"
            )
        )
    )
    schema = StructType.fromDDL(ddl(ATTEMPT_COLUMNS))
    arrow_schema = to_arrow_schema(schema)
    client = client or HttpClient()
    run_start = client.now()

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_lanes = (
            lane.values for batch in batches for lane in batch["requests"]
        )
        attempt_iter = _run_lanes(partition_lanes, run_start, policy, client)
        while attempts := list(islice(attempt_iter, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

    return materialize(lanes_df.mapInArrow(fetch_partition, schema))


def _run_lanes(
    lanes: Iterable[pa.StructArray],
    run_start: float,
    policy: RetryPolicy,
    client: HttpClient,
) -> Iterator[dict]:
    """Run lane steps on a thread pool as they become due, and yield attempts as they complete.

    When the pool is saturated, the longest lanes take priority, as they determine total run time.
    """
    pending_lanes = enumerate(lanes)
    waiting = []
    ready = []
    running = {}
    completed = SimpleQueue()
    keep_alive_permits = Semaphore(CONNECTED_LANES_PER_TASK)
    with client.session() as session, ThreadPoolExecutor(THREADS_PER_TASK) as pool:
        while True:
            free_capacity = LANES_PER_TASK - len(waiting) - len(ready) - len(running)
            for index, requests in islice(pending_lanes, free_capacity):
                first_request = requests[0].as_py()
                priority = (
                    -first_request["pause_seconds"] * first_request["request_count"],
                    index,
                )
                heappush(
                    ready,
                    (
                        priority,
                        _run_lane(
                            requests, run_start, policy, session, keep_alive_permits
                        ),
                    ),
                )
            now = session.now()
            while waiting and waiting[0][0] <= now:
                heappush(ready, heappop(waiting)[1])
            while ready and len(running) < THREADS_PER_TASK:
                priority, steps = heappop(ready)
                future = pool.submit(next, steps)
                running[future] = priority, steps
                future.add_done_callback(completed.put)

            idle_seconds = waiting[0][0] - now if waiting else None
            if running:
                try:
                    future = completed.get(timeout=idle_seconds)
                except Empty:
                    continue
                lane, (attempts, due_at) = running.pop(future), future.result()
                if due_at is not None:
                    heappush(waiting, (due_at, lane))
                yield from attempts
            elif waiting:
                session.wait(idle_seconds)
                heappush(ready, heappop(waiting)[1])
            else:
                return


def _run_lane(
    requests: pa.StructArray,
    run_start: float,
    policy: RetryPolicy,
    client: HttpClient,
    keep_alive_permits: Semaphore,
) -> Iterator[_Step]:
    """Yield one lane's steps, keeping connections open between them if a permit is available."""
    interval, lane_index, num_lanes = itemgetter("pause_seconds", "lane", "lanes")(
        requests[0].as_py()
    )
    slot = lane_index + 1
    num_sent = 0
    retries = deque()
    attempts = []
    keep_alive = False
    with client.session() as session:
        while num_sent < len(requests) or retries:
            now = session.now()
            if interval > 0:
                slot += (
                    max(math.ceil(((now - run_start) / interval - slot) / num_lanes), 0)
                    * num_lanes
                )
            due_at = run_start + slot * interval if interval > 0 else now
            if is_retry := bool(retries) and (
                num_sent == len(requests) or retries[0][0] < due_at
            ):
                due_at = retries[0][0]
            yield attempts, due_at

            attempts = []
            if (wait_seconds := due_at - session.now()) > 0:
                session.wait(wait_seconds)
            if is_retry:
                _, attempt_number, planned_request = retries.popleft()
            else:
                # A late send must not shorten the next interval. A source's only lane delays its
                # schedule; with multiple lanes, the missed slot is skipped instead.
                lag_seconds = session.now() - due_at
                if num_lanes == 1:
                    run_start += lag_seconds
                elif interval > 0 and lag_seconds > _SLOT_GRACE_SECONDS:
                    continue
                attempt_number, planned_request = 1, requests[num_sent].as_py()
                slot, num_sent = slot + num_lanes, num_sent + 1
            attempts = [_send_request(planned_request, attempt_number, policy, session)]
            if attempt_number < policy.attempts and not _is_successful(attempts[0]):
                retries.append(
                    (
                        session.now() + policy.delay_seconds,
                        attempt_number + 1,
                        planned_request,
                    )
                )
            keep_alive = keep_alive or keep_alive_permits.acquire(blocking=False)
            if not keep_alive:
                session.disconnect()
    if keep_alive:
        keep_alive_permits.release()
    yield attempts, None


def _send_request(
    planned_request: dict, attempt_number: int, policy: RetryPolicy, session: HttpClient
) -> dict:
    url = parse.quote(planned_request["url"], safe=_URL_SAFE_CHARS)
    if planned_request["params"]:
        url += ("&" if "?" in url else "?") + parse.urlencode(planned_request["params"])
    status = body = error_text = None
    start_time = time.monotonic()
    try:
        status, body = session.get(url, policy.timeout_seconds)
    except (OSError, http.HTTPException, LookupError, ValueError) as exc:
        error_text = f"{type(exc).__name__}: {exc}"
    return {
        **{name: planned_request[name] for name in (*REQUEST_KEY, "asset_id")},
        "attempt": attempt_number,
        "received_at": utc_now(),
        "elapsed_ms": int((time.monotonic() - start_time) * 1000),
        "http_status": status,
        "body": body,
        "error_text": error_text,
    }


def _is_successful(attempt: dict) -> bool:
    """Return whether an attempt succeeded, by the rule in ``responses.is_successful_attempt``."""
    if attempt["http_status"] is None or attempt["http_status"] >= FIRST_ERROR_STATUS:
        return False
    try:
        # int rejects NaN and Infinity, which are invalid JSON. str avoids int's digit limit.
        json.loads(attempt["body"], parse_constant=int, parse_int=str)
    except (ValueError, RecursionError):
        return False
    return True
