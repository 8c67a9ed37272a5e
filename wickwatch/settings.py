"""Job settings, with the defaults of the forecasting service."""

from __future__ import annotations

from dataclasses import dataclass

SINGLE_ROUTE = "/v1/predict/single"
BATCH_ROUTE = "/v1/predict/batch"

# Size limits per request item.
MAX_CANDLES = 2048
MAX_HORIZON = 512

# Minimum number of candles required to fit a model.
MIN_HISTORY = 10

PARAMETER_NAMES = ("pred_len", "temperature", "top_k", "top_p", "sample_count")
INTEGER_PARAMETERS = ("pred_len", "top_k", "sample_count")


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration. The five fields in `PARAMETER_NAMES` are defaults that a request can override.

    Attributes:
        method: name of a forecaster in `wickwatch.operators.forecasting.METHODS`.
        max_context: maximum number of candles passed to the model.
        lookback: number of candles read from stored history when not specified by a request.
        clip: scaled values are clipped to this many standard deviations.
        seed: random seed; the same seed reproduces a forecast exactly.
        pred_len: number of steps to forecast.
        temperature: above 1 flattens the distribution of the next step, below 1 sharpens it.
        top_k: sample only from the k most likely outcomes; 0 disables the limit.
        top_p: cumulative probability threshold for nucleus sampling.
        sample_count: number of sampled paths averaged into one forecast.
    """

    method: str = "sampled"
    max_context: int = 512
    lookback: int = 400
    clip: float = 5.0
    seed: int = 0
    pred_len: int = 120
    temperature: float = 1.0
    top_k: int = 0
    top_p: float = 0.9
    sample_count: int = 1

    def __post_init__(self) -> None:
        for name, max_value in (
            ("max_context", MAX_CANDLES),
            ("lookback", MAX_CANDLES),
            ("pred_len", MAX_HORIZON),
        ):
            if not 1 <= getattr(self, name) <= max_value:
                raise ValueError(
                    f"{name} must lie between 1 and {max_value}, not {getattr(self, name)}"
                )
        if self.clip <= 0 or self.sample_count < 1:
            raise ValueError("clip and sample_count must be positive")


@dataclass(frozen=True)
class ServicePolicy:
    """Deployment defaults for values missing from the `services` table. Field names match its columns."""

    security_enabled: bool = True
    container_whitelist: str = "localhost,frontend-app,worker-service,scheduler"
    rate_limit_enabled: bool = True
    rate_limit_per_minute: int = 100
    max_request_size_mb: int = 10
    inference_timeout_s: int = 240


DEFAULT_FORECAST = ForecastSettings()
DEFAULT_POLICY = ServicePolicy()
