"""Elasticsearch-compatible bulk API client, used as a sink by `logloom.jobs.delivery`."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any

from logloom.operators.retries import DeliveryFailure, DestinationUnavailableError

# HTTP statuses that indicate a transient failure rather than a permanent rejection.
RETRYABLE_STATUSES = {
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}


@dataclass(frozen=True)
class SearchService:
    """Upserts documents by ID. The service automatically creates an index on the first write to it."""

    url: str
    timeout_s: float = 10

    def __call__(self, documents: list[dict[str, Any]]) -> list[DeliveryFailure | None]:
        """Bulk-index rows of ``index_name``, ``doc_id`` and ``doc_body``, returning a failure or None for each."""
        try:
            response = self.post(build_bulk_body(documents))
        except urllib.error.HTTPError as error:
            if error.code in RETRYABLE_STATUSES:
                raise DestinationUnavailableError(
                    f"{self.url} answered {error.code}"
                ) from error
            raise
        except OSError as error:
            raise DestinationUnavailableError(
                f"{self.url} cannot be reached: {error}"
            ) from error
        return [_parse_failure(item["index"]) for item in response["items"]]

    def post(self, body: bytes) -> dict[str, Any]:
        """Send one bulk request and return the parsed JSON response."""
        request = urllib.request.Request(
            f"{self.url}/_bulk", body, {"Content-Type": "application/x-ndjson"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
            return json.load(response)


def build_bulk_body(documents: list[dict[str, Any]]) -> bytes:
    """Build NDJSON with two lines per document. Raw newlines in valid JSON are only whitespace, so safe to replace."""
    lines = []
    for document in documents:
        lines.append(
            json.dumps(
                {"index": {"_index": document["index_name"], "_id": document["doc_id"]}}
            )
        )
        lines.append(document["doc_body"].replace("\r", " ").replace("\n", " "))
    return "".join(f"{line}\n" for line in lines).encode()


def _parse_failure(item: dict[str, Any]) -> DeliveryFailure | None:
    if item["status"] in (HTTPStatus.OK, HTTPStatus.CREATED):
        return None
    return DeliveryFailure(
        f"{item['status']} {json.dumps(item.get('error'))}",
        passing=item["status"] in RETRYABLE_STATUSES,
    )
