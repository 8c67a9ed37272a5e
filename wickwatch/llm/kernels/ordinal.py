"""Hashed text features and cumulative-link ordinal regression."""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwatch.llm.kernels.arrays import lengths_to_offsets, runs
from wickwatch.llm.kernels.batches import rechunk_batches, text_bytes, text_chunks
from wickwatch.llm.kernels.words import plain, split_words, string_hashes

_WORD_HASH_BITS = 20
_STEM_LENGTHS = (3, 5, 7)

# Features use many times the memory of their texts, so they are extracted in chunks of this size.
_CHUNK_BYTES = 1 << 19

# Character classes whose bigrams describe text layout. Class 0 is the rest: lower-case and non-ASCII letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}<>",
    "-_",
    "|/\\",
)
_CHAR_CLASSES += ("#$%&*@", "+=^~")
_CHAR_CLASS_TABLE = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)

# Feature order: words, character class bigrams, length, then length crossed with lexical diversity.
_LAYOUT_OFFSET = 1 << _WORD_HASH_BITS
_LENGTH_OFFSET = _LAYOUT_OFFSET + 256
_DIVERSITY_OFFSET = _LENGTH_OFFSET + 32
NUM_FEATURES = _DIVERSITY_OFFSET + 16 * 11


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, columns, values).

    Frequency features are square roots of relative frequencies, so they do not grow with text length.
    """
    row_ids, codes, vocabulary = split_words(plain(texts))
    lengths = np.bincount(row_ids, minlength=len(texts))
    word_features = _hashed_term_frequencies(
        row_ids, string_hashes(vocabulary).take(codes), lengths
    )

    # Also count word prefixes as stems, so the model generalises to word forms missing from the training data.
    stem_features = []
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_hashes = ~string_hashes(prefixes.dictionary).take(
            prefixes.indices.to_numpy()
        )
        has_suffix = (word_lengths > stem_length).take(codes)
        stem_features.append(
            _hashed_term_frequencies(
                row_ids[has_suffix], stem_hashes.take(codes[has_suffix]), lengths
            )
        )

    data, offsets = text_bytes(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    bigrams = np.split(
        np.roll(char_classes, 1) * np.uint8(16) + char_classes, offsets[1:-1]
    )
    bigram_counts = np.array(
        [np.bincount(text_bigrams[1:], minlength=256) for text_bigrams in bigrams]
    )
    rows, bigram_ids = np.nonzero(bigram_counts)
    layout_features = (
        rows,
        _LAYOUT_OFFSET + bigram_ids,
        np.sqrt(bigram_counts[rows, bigram_ids] / np.diff(offsets)[rows]),
    )

    all_rows = np.arange(len(texts))
    ones = np.ones(len(texts))
    length_bucket = np.log2(lengths + 1).astype(np.int64)
    diversity_bucket = (
        10
        * np.bincount(word_features[0], minlength=len(texts))
        // np.maximum(lengths, 1)
    )
    length_features = all_rows, _LENGTH_OFFSET + length_bucket, ones / 4
    diversity_features = (
        all_rows,
        _DIVERSITY_OFFSET + length_bucket // 2 * 11 + diversity_bucket,
        ones / 4,
    )
    return tuple(
        map(
            np.concatenate,
            zip(
                word_features,
                *stem_features,
                layout_features,
                length_features,
                diversity_features,
            ),
        )
    )


def score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the weighted sum of each text's features."""
    scores = np.zeros(len(texts))
    for chunk in text_chunks(texts, _CHUNK_BYTES):
        rows, columns, values = extract_text_features(texts[chunk])
        scores[chunk] = np.bincount(rows, weights[columns] * values)
    return pa.array(scores)


def feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert rows (grade, text) to sparse feature rows (grade, columns, values)."""
    for batch in rechunk_batches(batches, _CHUNK_BYTES):
        rows, columns, values = extract_text_features(batch["text"])
        order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows))
        columns = pa.ListArray.from_arrays(offsets, columns[order].astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, values[order].astype(np.float32))
        yield batch.drop_columns("text").append_column(
            "columns", columns
        ).append_column("values", values)


def fit(
    examples: pa.Table, ranks: np.ndarray, penalty: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds such that P(rank <= k) = sigmoid(threshold[k] - score).

    Features more strongly associated with the rank get a smaller ridge penalty. This lets a few predictive words
    outweigh the many that occur in the training examples only by chance.
    """
    column_lists = examples["columns"].combine_chunks()
    rows = column_lists.value_parent_indices().to_numpy()
    active_features, columns = np.unique(
        column_lists.flatten().to_numpy(), return_inverse=True
    )
    values = examples["values"].combine_chunks().flatten().to_numpy()
    means = np.bincount(columns, values) / len(ranks)
    above_mean = values > means[columns]
    scales = np.sqrt(
        _chi_squares(ranks, rows[above_mean], columns[above_mean], len(active_features))
    )
    values, means = values * scales[columns], means * scales

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [len(active_features)])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        score = np.bincount(rows, weights[columns] * values) - weights @ means
        lower = edges[ranks] - score
        upper = edges[ranks + 1] - score
        width = np.diff(edges)[ranks]
        lower_loss = np.logaddexp(0, lower)
        upper_loss = np.logaddexp(0, -upper)
        loss = (
            lower_loss + upper_loss - np.log1p(-np.exp(-width))
        ).sum() + penalty / 2 * weights @ weights
        grad_lower = 1 / np.expm1(width) - np.expm1(-lower_loss)
        grad_upper = np.expm1(-upper_loss) - 1 / np.expm1(width)
        grad_edges = np.bincount(ranks, grad_lower, len(edges)) + np.bincount(
            ranks + 1, grad_upper, len(edges)
        )
        grad_score = -(grad_lower + grad_upper)
        grad_weights = (
            np.bincount(columns, grad_score[rows] * values)
            - grad_score.sum() * means
            + penalty * weights
        )
        return loss, np.concatenate([grad_weights, grad_edges[1:-1]])

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    solution = _minimise_lbfgs(
        objective,
        np.append(np.zeros(len(active_features)), np.log(cdf / (1 - cdf))),
        iterations,
    )
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[active_features] = solution[: len(active_features)] * scales
    # Scores were centred only to help convergence, so shift the thresholds back.
    return (
        weights,
        solution[len(active_features) :] + solution[: len(active_features)] @ means,
    )


def _hashed_term_frequencies(
    row_ids: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    sorted_keys = np.sort(
        row_ids << _WORD_HASH_BITS
        | (hashes >> np.uint64(64 - _WORD_HASH_BITS)).view(np.int64)
    )
    starts, counts = runs(sorted_keys)
    rows = sorted_keys[starts] >> _WORD_HASH_BITS
    return (
        rows,
        sorted_keys[starts] & (_LAYOUT_OFFSET - 1),
        np.sqrt(counts / lengths[rows]),
    )


def _chi_squares(
    ranks: np.ndarray, rows: np.ndarray, columns: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's chi-squared statistic against the ranks, smoothed to downweight small counts."""
    priors = np.bincount(ranks) / len(ranks)
    observed = np.bincount(
        columns * len(priors) + ranks[rows], minlength=num_features * len(priors)
    ).reshape(num_features, -1)
    expected = observed.sum(axis=1, keepdims=True) * priors
    return ((observed - expected) ** 2 / (expected + 1)).sum(axis=1)


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a convex objective that returns (loss, gradient), using L-BFGS with a backtracking line search."""
    history = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + abs(gradient).max())
        )
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step
        slope = gradient @ direction
        while (
            slope < -1e-9
            and (trial := objective(params + direction))[0] > loss + 1e-4 * slope
        ):
            direction, slope = direction / 2, slope / 2
        if slope >= -1e-9:
            break
        grad_diff = trial[1] - gradient
        history.append((direction, grad_diff, direction @ grad_diff))
        params, (loss, gradient) = params + direction, trial
    return params
