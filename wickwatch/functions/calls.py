"""Column expressions for classifying HTTP calls logged by the gateway."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower

from wickwatch.functions.columns import (
    any_of,
    ascii_lower,
    first_match,
    null_if_empty,
    translate,
)
from wickwatch.settings import BATCH_ROUTE, SINGLE_ROUTE

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_PAYLOAD_TOO_LARGE = 413
HTTP_TOO_MANY_REQUESTS = 429
ERROR = 500
TIMEOUT = 504

# Status codes of calls that reached the model. All other calls were rejected before inference.
PREDICTION_STATUSES = {HTTP_OK: "success", ERROR: "error", TIMEOUT: "timeout"}

# Path prefixes that the proxy always routes to the CPU backend.
PROBE_PREFIXES = ("/v1/healthz", "/v1/readyz", "/v1/metrics")

UNKNOWN = "unknown"


def is_prediction() -> Column:
    """Return whether a call reached the model. The request counters include only these calls."""
    return col("path").isin(SINGLE_ROUTE, BATCH_ROUTE) & col("status_code").isin(
        *PREDICTION_STATUSES
    )


def prediction_status() -> Column:
    """Map the status code to `success`, `error` or `timeout`."""
    return translate("status_code", PREDICTION_STATUSES)


def answered(status_code: int) -> Column:
    """Return whether a call has the given status code, or null if the client disconnected before the response."""
    return col("status_code") == status_code


def rate_limit_key() -> Column:
    """Return the rate limit key: the client-supplied container name, falling back to its host, then `unknown`."""
    return coalesce(
        null_if_empty("container"), null_if_empty("client_host"), lit(UNKNOWN)
    )


def routing_reason() -> Column:
    """Return the name of the first matching proxy routing rule."""
    return first_match(
        {
            "probe": any_of(
                col("path").startswith(prefix) for prefix in PROBE_PREFIXES
            ),
            "header": ascii_lower("device_header").isin("cpu", "gpu"),
            "batch_path": ascii_lower("path").contains(BATCH_ROUTE),
        },
        otherwise="default",
    )


def lane(reason: Column) -> Column:
    """Return the backend (`cpu` or `gpu`) selected by a `routing_reason` value."""
    return translate(
        reason, {"header": lower("device_header"), "batch_path": "gpu"}, "cpu"
    )
