"""Text scoring with a small causal self-attention model over subword ids.

    P(token | context) = P(token's class | context) * P(token | its class)

The network (``attention.py``) provides the first factor and corpus counts provide the second. This
keeps the softmax small while still defining a valid distribution over the full vocabulary.

Training uses every token of every training text. In each round, tasks train replicas of the network
on their own partitions and Spark averages the weights (local SGD; McMahan et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.llm.attention import Adam, Network, NetworkShape
from penstock.llm.bpe import Vocabulary, unpack
from penstock.llm.texts import (
    slice_by_bytes,
    enumerate_parts,
    sanitised_text,
    with_computed_columns,
)
from penstock.session import get_shuffle_partitions
from penstock.sources.tables import materialise

# Context windows use tens of bytes per token, so ids are unpacked in smaller slices than texts.
SLICE_BYTES = 1 << 20
HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters."""

    epochs: int = 1
    # Cumulative fraction of an epoch's texts processed after each round. Short early rounds let the
    # replicas converge on shared features before training independently for longer.
    rounds: tuple[float, ...] = (1 / 16, 1 / 4, 1.0)
    min_tokens_per_copy: int = 2_000_000
    windows_per_step: int = 128
    learning_rate: float = 0.01
    seed: int = 0


class TokenClasses:
    """Each token's embedding row, class and within-class probability, derived from corpus counts.

    The id after the last vocabulary id is the boundary token, which starts and ends every text.
    """

    def __init__(self, counts: np.ndarray, shape: NetworkShape) -> None:
        self.boundary = len(counts) - 1
        # Smooth for unseen tokens with a total pseudocount equal to the number of distinct observed
        # tokens (Witten and Bell, 1991).
        weights = counts + max(np.count_nonzero(counts), 1) / len(counts)
        order = np.argsort(-weights, kind="stable")
        rank = np.argsort(order)

        # Frequent tokens get dedicated embedding rows; the rest share the last quarter round-robin.
        n_shared = max(shape.rows // 4, 1)
        n_frequent = shape.rows - n_shared
        self.row = np.where(
            rank < n_frequent, rank, n_frequent + rank % n_shared
        ).astype(np.int32)

        # Bin tokens by frequency, giving each class an equal share of the remaining weight.
        cumulative = np.concatenate([[0], np.cumsum(weights[order])])
        cuts = [0]
        for remaining in range(shape.classes, 1, -1):
            target = (
                cumulative[cuts[-1]]
                + (cumulative[-1] - cumulative[cuts[-1]]) / remaining
            )
            cuts.append(
                min(
                    int(np.searchsorted(cumulative, target)),
                    len(counts) - remaining + 1,
                )
            )
        self.group = (np.searchsorted(cuts, rank, side="right") - 1).astype(np.int32)
        totals = np.bincount(self.group, weights)
        self.class_shares = totals / totals.sum()
        self.log_share = np.log(weights / totals[self.group])

    def stream(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert boundary tokens around texts and return the tokens and boundary positions."""
        tokens = np.insert(ids.astype(np.int32), offsets, self.boundary)
        return tokens, offsets + np.arange(len(offsets))


def _extract_windows(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a window of ``size`` values at each start offset, zero-padded past the end."""
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, size)), size)[
        starts
    ]


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. ``id_type`` is the NumPy dtype of the packed token ids."""

    shape: NetworkShape
    classes: TokenClasses
    weights: np.ndarray
    id_type: type

    def log10_probabilities(
        self, packed: pa.Array, overlap: int, batch: int = 128
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token.

        The first window of a text scores every position. Later windows reuse the last ``overlap``
        positions of the previous window as context only, so every token is scored exactly once.
        """
        network = Network(self.shape, self.weights)
        size = self.shape.window
        tokens, bounds = self.classes.stream(*unpack(packed, self.id_type))
        inputs = self.classes.row[tokens[:-1]]
        targets = self.classes.group[tokens[1:]]
        totals = np.add.reduceat(self.classes.log_share[tokens[1:]], bounds[:-1])

        stride = size - overlap
        later_text_idx, window_idx = enumerate_parts(
            -(-np.maximum(np.diff(bounds) - size, 0) // stride)
        )
        first_windows = np.arange(len(packed)), bounds[:-1], 0
        later_windows = (
            later_text_idx,
            bounds[later_text_idx] + (window_idx + 1) * stride,
            overlap,
        )
        for text_idx, starts, skip in (first_windows, later_windows):
            input_windows = _extract_windows(inputs, starts, size)
            target_windows = _extract_windows(targets, starts + skip, size - skip)
            log_probs = np.empty(target_windows.shape, np.float32)
            for offset in range(0, len(starts), batch):
                rows = slice(offset, offset + batch)
                log_probs[rows] = network.log_probabilities(
                    input_windows[rows], target_windows[rows]
                )
            mask = np.arange(skip, size) < (bounds[text_idx + 1] - starts)[:, None]
            totals += np.bincount(text_idx, (log_probs * mask).sum(axis=1), len(packed))
        return totals / math.log(10)

    def train_copy(
        self, slices: Iterator[pa.Array], training: TrainingConfig
    ) -> tuple[np.ndarray, int]:
        """Train a replica on packed texts and return its weights and the number of tokens seen."""
        network = Network(self.shape, self.weights)
        size = self.shape.window
        tokens_seen = 0
        optimiser = Adam(network.flat, training.learning_rate)
        rng = np.random.default_rng(training.seed)
        for packed in slices:
            tokens, bounds = self.classes.stream(*unpack(packed, self.id_type))
            text_idx, window_idx = enumerate_parts(-(-np.diff(bounds) // size))
            starts = bounds[text_idx] + window_idx * size
            inputs = _extract_windows(self.classes.row[tokens[:-1]], starts, size)
            targets = _extract_windows(self.classes.group[tokens[1:]], starts, size)
            mask = np.arange(size) < (bounds[text_idx + 1] - starts)[:, None]
            n_steps = math.ceil(len(starts) / training.windows_per_step)
            for batch_idx in np.array_split(rng.permutation(len(starts)), n_steps):
                optimiser.step(
                    network.gradient(
                        inputs[batch_idx], targets[batch_idx], mask[batch_idx]
                    )
                )
            tokens_seen += len(tokens) - 1
        return network.flat, tokens_seen


def store_subwords(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the full ``text`` with its packed ids in ``subwords`` and materialise for reuse."""

    def encode(texts: pa.Array) -> dict:
        return {"subwords": vocabulary.encode_packed(texts)}

    encoded = with_computed_columns(docs, sanitised_text(), encode, "subwords binary")
    return materialise(encoded.drop("text"), "subwords")


def _count_tokens(texts: DataFrame, vocab_size: int, id_type: type) -> np.ndarray:
    """Return the count of each token id, with the number of texts as the last element."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for packed in _iter_subword_slices(batches):
            counts += np.bincount(unpack(packed, id_type)[0], minlength=vocab_size + 1)
            counts[vocab_size] += len(packed)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size + 1)


def _iter_subword_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["subwords"], SLICE_BYTES):
            yield batch["subwords"][chunk]


def _train_round(
    texts: DataFrame, model: AttentionModel, training: TrainingConfig
) -> AttentionModel:
    """Train one replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = model.train_copy(_iter_subword_slices(batches), training)
        if n_tokens:
            indices = np.arange(len(weights))
            token_counts = np.full(len(weights), n_tokens)
            yield pa.record_batch(
                {"place": indices, "value": weights, "n": token_counts}
            )

    replica_weights = texts.mapInArrow(
        train_partition, "place long, value float, n long"
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")
    averaged = replica_weights.groupBy("place").agg(weighted_mean).toArrow()
    weights = model.weights.copy()
    weights[averaged[0].to_numpy()] = averaged[1].to_numpy()
    return replace(model, weights=weights)


def fit_attention_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    shape: NetworkShape = NetworkShape(),
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train a model on all rows of ``doc_id`` and ``subwords``, including duplicates.

    Texts are hash-partitioned across replicas, so the model is independent of the input layout and
    task retries produce the same weights. Empty input yields a uniform token distribution.
    """
    counts = _count_tokens(
        encoded.select("subwords"), vocabulary.size, vocabulary.id_type
    )
    classes = TokenClasses(counts, shape)
    weights = Network.untrained(shape, classes.class_shares, training.seed).flat
    model = AttentionModel(shape, classes, weights, vocabulary.id_type)
    for epoch in range(training.epochs):
        shuffle_key = F.xxhash64(
            F.lit(training.seed), F.lit(epoch), "doc_id", "subwords"
        )
        texts = encoded.select("subwords", shuffle_key.alias("ticket"))
        fraction = F.pmod("ticket", F.lit(HASH_BUCKETS)) / HASH_BUCKETS
        for start, end in pairwise((0.0, *training.rounds)):
            n_replicas = int(
                counts.sum() * (end - start) / training.min_tokens_per_copy
            )
            n_replicas = max(
                1, min(n_replicas, get_shuffle_partitions(encoded.sparkSession))
            )
            sharded = texts.where((fraction >= start) & (fraction < end)).repartition(
                n_replicas, "ticket"
            )
            model = _train_round(
                sharded.sortWithinPartitions("ticket"), model, training
            )
    return model


def score_subwords(
    encoded: DataFrame, model: AttentionModel, overlap: int = 8
) -> DataFrame:
    """Add or replace the ``n_subwords`` and ``score`` columns on the output of ``store_subwords``.

    The score is the log10 probability of the full text, including its end-of-text token; for a null
    or empty text, only that token is scored. Each token gets at least ``overlap`` tokens of
    preceding context where available. Duplicate rows are preserved.
    """
    if not 0 <= overlap < model.shape.window:
        raise ValueError("The overlap must be shorter than the window")

    def score(packed: pa.Array) -> dict:
        chunks = slice_by_bytes(packed, SLICE_BYTES)
        scores = np.concatenate(
            [model.log10_probabilities(packed[c], overlap) for c in chunks]
        )
        return {
            "n_subwords": np.diff(unpack(packed, model.id_type)[1]),
            "score": scores,
        }

    return with_computed_columns(
        encoded, F.col("subwords"), score, "n_subwords long, score double"
    )
