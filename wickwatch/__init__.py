"""Spark jobs for candle forecasting and forecast-service telemetry."""

__version__ = "0.1.0"
