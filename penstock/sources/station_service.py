"""Send HTTP requests to the river-station service from the executors."""

from __future__ import annotations

import http.client
import math
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.sources.tables import materialise

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum stations per request, the query parameter that sets it, and the request timeout.
STATION_LIMIT = 500
LIMIT_PARAMETER = "_limit"
TIMEOUT_SECONDS = 30

# Takes a request row and a timeout. Returns (HTTP status, body), or (None, None) for no response.
Transport = Callable[[Mapping, float], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = "response_id bigint, url string, http_status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
# Response bodies are large, so tasks emit them in small batches.
_RESPONSES_PER_BATCH = 64
# Keep tasks small because a task retry resends all of its requests.
_REQUESTS_PER_TASK = 256


def over_http(request: Mapping, timeout: float) -> tuple[int | None, str | None]:
    """Send one GET request without retries. Non-HTTP(S) URLs return ``(None, None)``."""
    if not request["url"].lower().startswith(("http://", "https://")):
        return None, None
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


def from_recording(request: Mapping, timeout: float) -> tuple[int | None, str | None]:
    """Replay the ``http_status`` and ``body`` recorded in the request row."""
    return request["http_status"], request["body"]


def set_limit_parameter(url: str, limit: int) -> str:
    """Return the URL with the station limit set, preserving other query parameters."""
    base_url, _, query = url.partition("#")[0].partition("?")
    other_params = [
        param
        for param in query.split("&")
        if param.split("=")[0] not in ("", LIMIT_PARAMETER)
    ]
    return f"{base_url}?{'&'.join([*other_params, f'{LIMIT_PARAMETER}={limit}'])}"


def fetch_responses(
    requests_df: DataFrame,
    transport: Transport = over_http,
    *,
    limit: int = STATION_LIMIT,
    timeout: float = TIMEOUT_SECONDS,
    connections: int | None = None,
) -> DataFrame:
    """Send one request per ``(response_id, url)`` row and return a DataFrame of responses.

    At most ``connections`` requests run concurrently, one per core by default. The responses
    are materialised before returning, so reusing the result does not resend the requests.
    """

    def fetch_response(request: dict) -> dict:
        status, body = transport(
            request | {"url": set_limit_parameter(request["url"], limit)}, timeout
        )
        return request | {"http_status": status, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(fetch_response, requests)), _RESPONSE_ARROW_SCHEMA
                )

    parallelism = requests_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = connections or max(
        parallelism, math.ceil(requests_df.count() / _REQUESTS_PER_TASK)
    )
    responses_df = requests_df.repartition(num_partitions, "response_id").mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )
    return materialise(
        responses_df.withColumn("fetched_at", F.current_timestamp()), "station-answers"
    )
