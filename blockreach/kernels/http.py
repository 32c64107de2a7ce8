"""Executor-side HTTP page fetching."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa


def get(
    url: str, parameters: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, or ``(None, None)`` if no complete response arrives."""
    try:
        with urllib.request.urlopen(
            f"{url}?{urllib.parse.urlencode(parameters)}", timeout=timeout
        ) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, http.client.HTTPException):
        return None, None


def fetch(
    batches: Iterator[pa.RecordBatch], transport: Callable, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Append the HTTP response to each request row, yielding one row at a time because bodies are large."""
    for request in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        status, body = transport(
            request["url"][0].as_py(), dict(request["parameters"][0].as_py()), timeout
        )
        result = request.append_column("http_status", pa.array([status], pa.int32()))
        yield result.append_column("page_body", pa.array([body], pa.string()))
