"""A quality classifier: a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk goes through a convolution, max-pooling and
a hidden layer. The hidden activations are then mean- and max-pooled across all chunks to produce
one probability per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stockflow.llm.blocks import map_texts
from stockflow.llm.linear import sigmoid
from stockflow.llm.training import Example, SampleLimits, collect_labelled_sample

CHUNK_BYTES = 192
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# The overlap exceeds the filter width, so every filter-sized byte window fits inside some chunk.
_STRIDE = CHUNK_BYTES - 16
_INFERENCE_BATCH_CHUNKS = 16
_BATCH_DOCUMENTS = 32
_BATCH_CHUNKS = 6
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping byte chunks, one per row. Short texts are padded by repetition."""
    if len(text) < CHUNK_BYTES:
        return np.resize(np.frombuffer(text + b"\n", np.uint8), (1, CHUNK_BYTES))
    last_start = len(text) - CHUNK_BYTES
    starts = np.append(np.arange(0, last_start, _STRIDE), last_start)
    return sliding_window_view(np.frombuffer(text, np.uint8), CHUNK_BYTES)[starts]


class QualityNetwork(NamedTuple):
    """The network weights. Each filter has one weight per kernel offset and byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    by_mean: np.ndarray
    by_max: np.ndarray
    bias: np.ndarray

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the feature maps of the chunks, with shape (position, chunk, filter)."""
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        columns = np.ascontiguousarray(chunks.T, dtype=np.intp)
        feature_maps = self.filters[0].take(columns[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                columns[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def describe(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the ReLU hidden layer to each chunk's max-pooled features."""
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def combine(self, activations: np.ndarray) -> np.ndarray:
        """Pool the activations across chunks (axis -2) and return the probability of good quality."""
        mean_pooled = activations.mean(axis=-2)
        max_pooled = activations.max(axis=-2)
        return sigmoid(
            mean_pooled @ self.by_mean
            + max_pooled @ self.by_max
            + np.float64(self.bias[0])
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that the full text is of good quality."""
        chunks = split_into_chunks(text)
        pooled = [
            self.convolve(chunks[start : start + _INFERENCE_BATCH_CHUNKS]).max(axis=0)
            for start in range(0, len(chunks), _INFERENCE_BATCH_CHUNKS)
        ]
        return float(self.combine(self.describe(np.concatenate(pooled))))

    def gradient(self, batch: np.ndarray, targets: np.ndarray) -> QualityNetwork:
        """Compute the gradient of the mean log loss for a batch of shape (document, chunk, byte)."""
        chunks = batch.reshape(-1, CHUNK_BYTES)
        feature_maps = self.convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self.describe(pooled).reshape(*batch.shape[:2], HIDDEN_UNITS)
        grad_logits = (self.combine(activations) - targets) / len(batch)

        is_max = (
            np.arange(batch.shape[1])[:, None] == activations.argmax(axis=1)[:, None, :]
        )
        output_weights = self.by_mean / batch.shape[1] + is_max * self.by_max
        grad_hidden = (
            grad_logits[:, None, None] * output_weights * (activations > 0)
        ).reshape(-1, HIDDEN_UNITS)
        grad_pooled = (grad_hidden @ self.hidden.T).astype(self.filters.dtype)
        # Max-pooling propagates the gradient only to the bytes at each filter's argmax position.
        grad_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_BYTES):
            byte_values = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (byte_values, np.arange(FILTERS)), grad_pooled
            )
        return QualityNetwork(
            filters=grad_filters,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            by_mean=grad_logits @ activations.mean(axis=1),
            by_max=grad_logits @ activations.max(axis=1),
            bias=grad_logits.sum(keepdims=True),
        )


def _init_network(rng: np.random.Generator) -> QualityNetwork:
    return QualityNetwork(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(np.float32),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        by_mean=np.zeros(HIDDEN_UNITS, np.float32),
        by_max=np.zeros(HIDDEN_UNITS, np.float32),
        bias=np.zeros(1, np.float32),
    )


def train_network(examples: Sequence[Example], steps: int, seed: int) -> QualityNetwork:
    """Train with Adam. Each step samples a mini-batch of documents and random chunks from each."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    if not examples:
        return network
    doc_chunks = [split_into_chunks(example.text) for example in examples]
    targets = np.array([example.label == 1 for example in examples], np.float32)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(doc_chunks), size=_BATCH_DOCUMENTS)
        batch = np.stack(
            [rng.choice(doc_chunks[index], _BATCH_CHUNKS) for index in batch_indices]
        )
        gradients = network.gradient(batch, targets[batch_indices])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(network, gradients, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 600,
    seed: int = 0,
) -> QualityNetwork:
    """Fit the network to `labels.quality` (1 is good) on a sample capped by `limits`.

    If there are no labelled documents, the network scores every text 0.5.
    """
    return train_network(
        collect_labelled_sample(documents, labels, "quality", limits), steps, seed
    )


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add `score`, the probability of good quality, in one scan without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    are scored as a blank chunk. Long texts are processed in batches of chunks, without truncation.
    Other columns pass through, including nulls; an existing `score` column is overwritten. Empty
    input returns no rows.
    """
    return documents.withColumn("score", map_texts(network.probability, "double"))
