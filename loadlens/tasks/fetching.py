"""HTTP requests to time-series servers."""

import socket
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa

# Takes a URL and a timeout in seconds, and returns the response body. Raises ``OSError`` for a
# retryable failure and ``ValueError`` if the server rejects the request.
Transport = Callable[[str, float], str]

# (delay, timeout) in seconds per attempt, for healthy and unavailable endpoints respectively.
_RETRY_SCHEDULE = ((0, 60), (0.2, 60), (1, 60), (5, 60))
_FAIL_FAST_SCHEDULE = ((0, 5),)

_RESPONSE_BATCH_SIZE = 256


def http_get(url: str, timeout: float) -> str:
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.read().decode(errors="replace")
    except HTTPError as error:
        if error.code < 500 and error.code != 429:
            raise ValueError(f"refused with status {error.code}") from error
        raise
    except URLError as error:
        raise error.reason if isinstance(error.reason, OSError) else error from None
    except HTTPException as error:
        raise OSError(f"broken answer: {error!r}") from error


def fetch_all(
    transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` and replace it with the response ``body`` or an ``error``.

    While an ``endpoint`` is down, its requests fail fast: one attempt with a short timeout. A DNS
    failure is cached for the endpoint's remaining requests in the batch, except the last, which
    retries the lookup. If the endpoint recovers, its failed requests in the batch are retried.
    """
    down_endpoints: set[str] = set()

    def fetch(endpoint: str, url: str) -> str | Exception:
        result = _fetch_with_retries(
            transport,
            url,
            _FAIL_FAST_SCHEDULE if endpoint in down_endpoints else _RETRY_SCHEDULE,
        )
        if isinstance(result, OSError):
            down_endpoints.add(endpoint)
        else:
            down_endpoints.discard(endpoint)
        return result

    def fetch_batch(requests: list[tuple[str, str]]) -> list[str | Exception]:
        last_url = dict(requests)
        dns_errors = {}
        results = []
        for endpoint, url in requests:
            use_cached_error = endpoint in dns_errors and url != last_url[endpoint]
            results.append(
                dns_errors[endpoint] if use_cached_error else fetch(endpoint, url)
            )
            if isinstance(results[-1], socket.gaierror):
                dns_errors[endpoint] = results[-1]
        for i, (endpoint, url) in enumerate(requests):
            if isinstance(results[i], OSError) and endpoint not in down_endpoints:
                results[i] = fetch(endpoint, url)
        return results

    for batch in batches:
        for start in range(0, batch.num_rows, _RESPONSE_BATCH_SIZE):
            request_batch = batch.slice(start, _RESPONSE_BATCH_SIZE)
            columns = (
                request_batch[col].to_numpy(zero_copy_only=False)
                for col in ("endpoint", "url")
            )
            results = fetch_batch(list(zip(*columns, strict=True)))
            bodies = pa.array(
                [result if isinstance(result, str) else None for result in results],
                pa.string(),
            )
            errors = [
                None if isinstance(result, str) else str(result) for result in results
            ]
            response_batch = request_batch.drop_columns("url").append_column(
                "body", bodies
            )
            yield response_batch.append_column("error", pa.array(errors, pa.string()))


def _fetch_with_retries(
    transport: Transport, url: str, schedule: tuple
) -> str | Exception:
    for delay, timeout in schedule:
        time.sleep(delay)
        try:
            return transport(url, timeout)
        except (ValueError, socket.gaierror) as error:
            return error
        except OSError as error:
            last_error = error
    return last_error
