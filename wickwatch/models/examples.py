"""A minimal example implementation of the `SeriesModel` interface."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wickwatch.models.scoring import SeriesInput
from wickwatch.settings import MIN_HISTORY


class RollingMedian:
    """Predicts each row as the column-wise median of the preceding window, including earlier predictions."""

    model_version = "median"
    window = 9

    def predict_many(
        self, series: Sequence[SeriesInput]
    ) -> list[np.ndarray | Exception]:
        """Forecast all series in one vectorized batch; see `ManySeriesModel`."""
        steps = max(len(item.horizon) for item in series)
        buffers = np.zeros(
            (len(series), series[0].context.shape[1], self.window + steps)
        )
        results = []
        for buffer, item in zip(buffers, series):
            if len(item.context) < MIN_HISTORY:
                results.append(
                    ValueError(
                        f"needs at least {MIN_HISTORY} candles, got {len(item.context)}"
                    )
                )
            else:
                buffer[:, : self.window] = item.context[-self.window :].T
                results.append(
                    buffer[:, self.window : self.window + len(item.horizon)].T
                )
        for step in range(steps):
            buffers[..., step + self.window] = np.sort(
                buffers[..., step : step + self.window]
            )[..., self.window // 2]
        return results
