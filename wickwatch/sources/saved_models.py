"""Load a tokenizer and its autoregressive model from a folder.

The folder contains a `codebook` table, and either a `network.onnx` file or a `code_transitions` table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import SparkSession

from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.functions.numeric import MEGABYTE
from wickwatch.models.scoring import SeriesModel
from wickwatch.models.tokens import NetworkModel, TokenModel
from wickwatch.operators.learning import compute_model_version
from wickwatch.settings import ForecastSettings
from wickwatch.sources import files

# Every executor receives a full copy of the model, so its size is checked first.
MAX_CODES = 1024
MAX_NETWORK_BYTES = 512 * MEGABYTE


@dataclass(frozen=True)
class SavedModel:
    """An executor-side model loader, and the versions to record on its forecasts."""

    load: Callable[[], SeriesModel]
    model_version: str
    tokenizer_version: str


def read_model(
    spark: SparkSession, model_dir: str, settings: ForecastSettings
) -> SavedModel:
    """Load the ONNX network if present (see `NetworkModel`); otherwise load the transition table."""
    codebook = spark.read.parquet(files.join_path(model_dir, "codebook")).take(
        MAX_CODES + 1
    )
    codebook.sort(key=lambda entry: entry.code)
    if not 0 < len(codebook) <= MAX_CODES or [entry.code for entry in codebook] != list(
        range(len(codebook))
    ):
        raise ValueError(f"a codebook needs 1 to {MAX_CODES} codes, numbered from 0")
    centroids = np.array(
        [[entry[name] for name in VALUE_COLUMNS] for entry in codebook]
    )
    tokenizer_version = codebook[0].tokenizer_version
    max_context = settings.max_context
    seed = settings.seed

    network_path = files.join_path(model_dir, "network.onnx")
    if files.exists(spark, network_path):
        network_bytes = files.read_bytes(spark, network_path, MAX_NETWORK_BYTES)
        network_broadcast = spark.sparkContext.broadcast(network_bytes)
        version = compute_model_version("network", network_bytes)
        return SavedModel(
            lambda: NetworkModel(centroids, network_broadcast.value, max_context, seed),
            version,
            tokenizer_version,
        )

    transitions = np.zeros((len(centroids), len(centroids)))
    transition_rows = spark.read.parquet(
        files.join_path(model_dir, "code_transitions")
    ).take(transitions.size + 1)
    if len(transition_rows) > transitions.size:
        raise ValueError("there are more transitions than pairs of codes")
    for row in transition_rows:
        transitions[row.code, row.next_code] = row.observed
    version = compute_model_version("code-transitions", transitions)
    return SavedModel(
        partial(TokenModel, centroids, transitions, seed), version, tokenizer_version
    )
