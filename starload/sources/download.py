"""Executor-side download logic. This module imports nothing else from this package."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs

# Takes a URI and returns a status and a body, or raises if there is no response.
Request = Callable[[str], tuple[int | None, bytes | None]]

RESPONSE_FIELDS = pa.schema(
    {"http_status": pa.int32(), "file_bytes": pa.binary(), "fetch_problem": pa.string()}
)

_TIMEOUT_SECONDS = 60
_MAX_CONCURRENT_REQUESTS = 8
# No response, rate limiting, and transient server errors.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


def get(uri: str) -> tuple[int, bytes | None]:
    """Request an ``http``, ``https`` or ``file`` URI without retrying."""
    try:
        with urlopen(uri, timeout=_TIMEOUT_SECONDS) as response:
            return response.status or 200, response.read()
    except HTTPError as error:
        return error.code, None


class FolderRequest:
    """A ``Request`` that opens only the named file in a folder and returns an HTTP-style status and body."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._opened: tuple[fs.FileSystem, str] | None = None

    def __call__(self, name: str) -> tuple[int, bytes | None]:
        self._opened = file_system, root = self._opened or _resolve_file_system(
            self._folder
        )
        try:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return 200, stream.read()
        except FileNotFoundError:
            return 404, None


def download_batches(
    batches: Iterator[pa.RecordBatch], request: Request, attempts: int, pause: float
) -> Iterator[pa.RecordBatch]:
    """Download manifest entries and append ``RESPONSE_FIELDS``, in small chunks to limit memory use."""
    fetch = partial(
        _request_with_retries, request=request, attempts=attempts, pause=pause
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_CONCURRENT_REQUESTS):
                entries = batch.slice(start, _MAX_CONCURRENT_REQUESTS)
                responses = pool.map(fetch, entries["source_uri"].to_pylist())
                for field, values in zip(RESPONSE_FIELDS, zip(*responses)):
                    entries = entries.append_column(field, pa.array(values, field.type))
                yield entries


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and a path within it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _request_with_retries(
    uri: str, request: Request, attempts: int, pause: float
) -> tuple:
    try:
        (status, body), error_message = request(uri), None
    except (OSError, HTTPException, ValueError) as error:
        status, body, error_message = None, None, f"{type(error).__name__}: {error}"
    if status in _RETRYABLE_STATUSES and attempts > 1:
        time.sleep(pause)
        return _request_with_retries(uri, request, attempts - 1, 2 * pause)
    return status, body, error_message
