"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks, which pass through a convolution, global max pooling and
a hidden layer. The activations are averaged over all chunks to produce one probability, so long and
short documents with similar content get similar scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from starcast.llm.arrays import (
    strings_from_buffers,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_blocks,
)
from starcast.llm.tables import dedup_by_doc_id, select_id_and_text

CHUNK_BYTES = 128
FILTER_BYTES = 4
# Chunks overlap by at least the filter width, so no window is lost at a chunk boundary.
_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
_PADDING = 256
_BLOCK_BYTES = 2**20
_CHUNKS_PER_PASS = 32


@dataclass(frozen=True)
class TrainingSettings:
    """Network size, training schedule and limits on the training sample.

    At most ``max_documents`` labelled documents, each with at most ``max_chunks`` evenly spaced
    chunks, are collected to the driver for training: 16 MiB by default.
    """

    max_documents: int = 4096
    max_chunks: int = 16
    filters: int = 32
    hidden_units: int = 16
    steps: int = 400
    batch_chunks: int = 128
    # Fraction of each training chunk's bytes to replace with bytes from another chunk.
    noise: float = 0.05
    # Fraction of positive chunks to truncate, so short text is not mistaken for repetitive text.
    shortened: float = 0.15
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityNetwork:
    """Network weights. ``filters`` is indexed by (offset within the filter, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve the chunks and return feature maps indexed by (position, chunk, filter)."""
        byte_ids = np.ascontiguousarray(chunks.T, np.intp)
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(byte_ids[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                byte_ids[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def judge(self, pooled: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return hidden activations per chunk, and the mean activation and probability per text."""
        activations = np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )
        means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        logits = (means * self.output).sum(axis=1) + self.output_bias
        return activations, means, (1 + np.tanh(logits / 2)) / 2

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_PASS, len(chunks), _CHUNKS_PER_PASS)
        )
        pooled = np.concatenate(
            [self.responses(batch).max(axis=0) for batch in batches]
        )
        return self.judge(pooled, offsets)[-1]

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        feature_maps = self.responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations, means, probabilities = self.judge(pooled, offsets)
        d_logits = (probabilities - labels) / len(labels)
        d_preactivations = (
            (d_logits / np.diff(offsets))[offsets_to_row_indices(offsets), None]
            * self.output
            * (activations > 0)
        )
        d_pooled = d_preactivations @ self.hidden.T
        d_filters = np.zeros(self.filters.shape)
        for offset, d_weights in enumerate(d_filters):
            byte_ids = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(d_weights, (byte_ids, np.arange(pooled.shape[1])), d_pooled)
        return {
            "filters": d_filters,
            "hidden": pooled.T @ d_preactivations,
            "hidden_bias": d_preactivations.sum(axis=0),
            "output": means.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def chunk_texts(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced chunks spanning each text, and each text's offset into the chunks.

    Only texts shorter than one chunk are padded.
    """
    data, bounds = flat_bytes(texts)
    max_start = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    counts = np.clip(1 - (-max_start // _STRIDE), 1, max_chunks)
    offsets = lengths_to_offsets(counts)
    rows = offsets_to_row_indices(offsets)
    chunk_idx = np.arange(offsets[-1]) - offsets[rows]
    starts = (
        bounds[rows] + chunk_idx * max_start[rows] // np.maximum(counts - 1, 1)[rows]
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint16)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= (bounds[rows + 1] - starts)[:, None]] = _PADDING
    return chunks, offsets


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityNetwork:
    """Train on the documents that ``labels`` (``doc_id``, ``quality``) marks as 1 (good) or 0.

    Documents are sampled by a hash of the id, so the sample does not depend on partitioning. Other
    label values, including null, are ignored, and multiple labels for a document are averaged. With
    no labels, the network predicts 0.5. Null and duplicate document ids are handled as in
    ``dedup_by_doc_id``.
    """
    texts = select_id_and_text(dedup_by_doc_id(docs))
    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(texts, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(settings.seed))
    ).limit(settings.max_documents)

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            chunks, offsets = chunk_texts(block["text"], settings.max_chunks)
            packed = strings_from_buffers(
                chunks, offsets * chunks[0].nbytes, pa.large_binary()
            )
            yield block.drop_columns("text").append_column(
                "chunks", packed.cast(pa.binary())
            )

    examples = texts.join(broadcast(sampled_labels), "doc_id")
    chunked = examples.mapInArrow(
        sample_chunks, "doc_id long, label double, chunks binary"
    )
    sample = chunked.toArrow().sort_by("doc_id")
    data, bounds = flat_bytes(sample["chunks"].combine_chunks())
    chunks = data.view(np.uint16).reshape(-1, CHUNK_BYTES)
    return _train(
        chunks, bounds // (2 * CHUNK_BYTES), sample["label"].to_numpy(), settings
    )


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, including rows with duplicate or null ids.

    Null text is scored as an empty string, which is a single chunk of padding. Requires no shuffle.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null("")})
        scores = [
            network.probabilities(block["text"])
            for block in iter_text_blocks([batch], _BLOCK_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    # Mark the UDF nondeterministic so that pushdown of a filter on the score cannot run it twice.
    return docs.withColumn("score", predict_quality.asNondeterministic()("text"))


def _train(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> QualityNetwork:
    """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    Labels are scarce, so each batch is a class-balanced sample of individual augmented chunks.
    """
    rng = np.random.default_rng(settings.seed)
    shape = (FILTER_BYTES, _PADDING + 1, settings.filters)
    network = QualityNetwork(
        filters=rng.normal(0, 0.3, shape).astype(np.float32),
        hidden=rng.normal(
            0, settings.filters**-0.5, (settings.filters, settings.hidden_units)
        ),
        hidden_bias=np.full(settings.hidden_units, 0.5),
        output=np.zeros(settings.hidden_units),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return network
    # Zero-centre the pooled features so the low values of repetitive text are easy to learn.
    init_batch = chunks[rng.integers(len(chunks), size=2 * settings.batch_chunks)]
    network.filters[0] -= network.responses(init_batch).max(axis=0).mean(axis=0)
    is_positive = labels > 0.5
    sample_weights = 1 / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    params, counts = vars(network), np.diff(offsets)
    first_moment = dict.fromkeys(params, 0.0)
    second_moment = dict.fromkeys(params, 0.0)
    for step in range(1, settings.steps + 1):
        doc_idx = rng.choice(
            len(labels), settings.batch_chunks, p=sample_weights / sample_weights.sum()
        )
        batch = chunks[offsets[doc_idx] + rng.integers(counts[doc_idx])]
        batch = _augment_batch(batch, is_positive[doc_idx], settings, rng)
        gradients = network.gradients(batch, np.arange(len(batch) + 1), labels[doc_idx])
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for name, gradient in gradients.items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            scale = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            params[name] -= learning_rate * first_moment[name] / (1 - 0.9**step) / scale
    return network


def _augment_batch(
    batch: np.ndarray,
    is_positive: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    noisy = np.where(
        rng.random(batch.shape) < settings.noise, np.roll(batch, 1, axis=0), batch
    )
    lengths = rng.integers(1, CHUNK_BYTES // 2, len(batch))
    lengths[~is_positive | (rng.random(len(batch)) >= settings.shortened)] = CHUNK_BYTES
    return np.where(np.arange(CHUNK_BYTES) < lengths[:, None], noisy, _PADDING)
