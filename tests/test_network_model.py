"""Tests for ONNX model scoring, using a synthetic network that looks up its logits by the last code."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import at, candle, rows
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.models.scoring import SeriesInput
from wickwatch.models.tokens import NetworkModel
from wickwatch.plans.models import pretrained_model_forecast
from wickwatch.settings import ForecastSettings

pytest.importorskip("onnxruntime")

FLOAT, INT64 = 1, 7
CENTROIDS = np.repeat([[-1.0], [0.0], [1.0]], len(VALUE_COLUMNS), axis=1)
GREEDY_PARAMETERS = {"temperature": 1.0, "top_k": 1, "top_p": 1.0, "sample_count": 1}


def encode_varint(value):
    return (
        bytes([value & 127 | 128]) + encode_varint(value >> 7)
        if value > 127
        else bytes([value])
    )


def field(field_number, value):
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def message(*fields):
    """Encode a protobuf message from (field number, integer or bytes) pairs."""
    return b"".join(field(field_number, value) for field_number, value in fields)


def build_lookup_network(logits, calendar_part=None):
    """Serialize an ONNX model that indexes `logits` by the last code, or by one feature of the last calendar entry."""

    def make_tensor(name, values, data_type):
        return message(
            *((1, size) for size in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes()),
        )

    def make_gather_node(data_name, indices_name, output_name, axis):
        return message(
            (1, data_name),
            (1, indices_name),
            (2, output_name),
            (4, b"Gather"),
            (5, message((1, b"axis"), (3, axis), (20, 2))),
        )

    def make_value_info(name, data_type):
        return message((1, name), (2, message((1, message((1, data_type))))))

    inputs, nodes = [b"codes"], [make_gather_node(b"codes", b"last", b"row", 1)]
    initializers = [
        make_tensor(b"last", np.array(-1, "<i8"), INT64),
        make_tensor(b"table", np.array(logits, "<f4"), FLOAT),
    ]
    if calendar_part is not None:
        inputs.append(b"calendar")
        nodes = [
            make_gather_node(b"calendar", b"last", b"parts", 1),
            make_gather_node(b"parts", b"part", b"row", 1),
        ]
        initializers.append(make_tensor(b"part", np.array(calendar_part, "<i8"), INT64))
    graph = message(
        *(
            (1, node)
            for node in (*nodes, make_gather_node(b"table", b"row", b"logits", 0))
        ),
        (2, b"lookup"),
        *((5, initializer) for initializer in initializers),
        *((11, make_value_info(name, INT64)) for name in inputs),
        (12, make_value_info(b"logits", FLOAT)),
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


def predict_closes(network, steps, **overrides):
    times = np.datetime64("2025-03-30T00:00", "us") + np.arange(
        2 + steps
    ) * np.timedelta64(1, "h")
    model = NetworkModel(CENTROIDS, network, max_context=3)
    (forecast,) = model.predict_many(
        [
            SeriesInput(
                CENTROIDS[:2], times[:2], times[2:], {**GREEDY_PARAMETERS, **overrides}
            )
        ]
    )
    return forecast[:, 3].tolist()


def test_saved_network_forecasts_every_series_autoregressively(
    spark, tables, output_dir
):
    Path(output_dir, "codebook").mkdir(parents=True)
    codebook = {
        "code": [0, 1, 2],
        **dict(zip(VALUE_COLUMNS, CENTROIDS.T)),
        "tokenizer_version": ["three-levels"] * 3,
    }
    pq.write_table(pa.table(codebook), f"{output_dir}/codebook/centres.parquet")
    Path(output_dir, "network.onnx").write_bytes(
        build_lookup_network(np.roll(np.eye(3), 1, axis=1) * 50)
    )
    prices = [("rose", 9.0), ("rose", 11.0), ("fell", 30.0), ("fell", 10.0)]
    input_dir = tables.put(
        "candles",
        [candle(n, at(minutes=n), price, key) for n, (key, price) in enumerate(prices)],
    )
    result = pretrained_model_forecast(
        spark, input_dir, model_dir=output_dir, settings=ForecastSettings(pred_len=4)
    )
    closes = [close for _, _, close in rows(result, "series_id", "step", "close")]
    assert closes == pytest.approx([20, 30, 10, 20, 9, 10, 11, 9], abs=1e-4)
    ((model_version, tokenizer_version),) = set(
        rows(result, "model_version", "tokenizer_version")
    )
    assert model_version.startswith("network-") and tokenizer_version == "three-levels"


def test_network_receives_calendar_features_of_target_timestamp():
    hour_lookup_network = build_lookup_network(
        np.eye(3)[np.arange(24) % 3], calendar_part=1
    )
    assert predict_closes(hour_lookup_network, steps=5) == [1.0, -1.0, 0.0, 1.0, -1.0]


def test_sampled_paths_respect_sampling_controls_and_are_averaged():
    network = build_lookup_network(np.log([[0.1, 0.3, 0.6]] * 3))
    assert predict_closes(network, 2, top_k=0, sample_count=3000) == pytest.approx(
        [0.5] * 2, abs=0.05
    )
    assert predict_closes(
        network, 2, top_k=0, top_p=0.8, sample_count=3000
    ) == pytest.approx([2 / 3] * 2, abs=0.05)
    assert predict_closes(network, 9, top_k=0) == predict_closes(network, 9, top_k=0)
