"""Train the window-level GRU from text-level labels (multiple-instance learning).

A text's toxicity is pooled from its highest-scoring windows. Each step scores all windows in a
mini-batch and backpropagates through each text's top windows, which for a clean text are its
hard negatives.
"""

import numpy as np
import pyarrow as pa

from spendloom.llm.batches import flatten_bytes, concat_ranges, text_slices, word_bounds
from spendloom.llm.gru import Inputs, Network, build_inputs, sigmoid, pool_top_windows
from spendloom.llm.hashing import SpanHasher

TEXTS_PER_CLASS = 12
LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 0.1
# G statistics below this threshold are not significant, given the number of words tested.
MIN_EVIDENCE = 12.0
VOCABULARY_SIZE = 4096
LABEL_NOISE_RATE = 0.02
SKETCH_SIZE = 16
BATCH_BYTES = 2**19


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train a network on boolean toxicity labels. Its score is constant if either class is absent."""
    rng = np.random.default_rng(seed)
    hasher = SpanHasher()
    unique_indices = _drop_near_duplicates(texts, labels, hasher)
    texts = texts.take(unique_indices)
    labels = labels[unique_indices]
    network = _init_network_from_counts(texts, labels, hasher, rng)
    class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    if not all(map(len, class_indices)):
        network.bias[:] = np.log(
            (len(class_indices[0]) + 0.5) / (len(class_indices[1]) + 1)
        )
        return network

    # Sample both classes equally, then partially reweight towards their true frequencies.
    weights = np.repeat(np.sqrt(list(map(len, class_indices))), TEXTS_PER_CLASS)
    weights /= weights.sum()
    moments: dict[str, np.ndarray] = {}
    for step in range(steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, TEXTS_PER_CLASS) for indices in class_indices]
        )
        inputs = build_inputs(texts.take(batch_indices), hasher)
        logits = network.logits(inputs)
        top_k, text_ids, text_logits = pool_top_windows(logits, inputs.window_offsets)
        d_text_logits = weights * _loss_gradients(text_logits, labels[batch_indices])
        window_weights = np.exp(logits[top_k] - text_logits[text_ids])
        inputs = inputs.only(top_k)
        gradients = network.gradients(inputs, d_text_logits[text_ids] * window_weights)

        # Use plain SGD for embeddings: updates scale with frequency, which avoids overfitting rare words.
        decay = min(1.0, 2 * (1 - step / steps))
        for name, rows in zip(("words", "grams"), network.rows(inputs)):
            update = (EMBEDDING_LEARNING_RATE * decay * gradients.pop(name)).astype(
                np.float32
            )
            np.subtract.at(getattr(network, name), rows, update)
            getattr(network, name)[-1] = 0
        for name, gradient in gradients.items():
            mean, mean_square = moments.setdefault(name, np.zeros((2, *gradient.shape)))
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            getattr(network, name)[...] -= (
                LEARNING_RATE * decay * mean / (np.sqrt(mean_square) + 1e-6)
            )
    return network


def _loss_gradients(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return log-loss gradients adjusted for label noise, downweighting likely mislabelled texts."""
    prob = sigmoid(logits)
    noisy_prob = LABEL_NOISE_RATE + (1 - 2 * LABEL_NOISE_RATE) * prob
    return (noisy_prob - labels) * prob * (1 - prob) / (noisy_prob * (1 - noisy_prob))


def _drop_near_duplicates(
    texts: pa.Array, labels: np.ndarray, hasher: SpanHasher
) -> np.ndarray:
    """Return the text indices that remain after removing near-duplicates within each class.

    Near-duplicates of a toxic text would otherwise make all of its words appear toxic.
    """
    seen, unique_indices = set(), []
    for i in range(len(texts)):
        data, offsets = flatten_bytes(texts.slice(i, 1))
        shingles = hasher.kmers(hasher.spans(data, *word_bounds(data, offsets)[:2]), 3)
        sketch = {
            (labels[i], shingle) for shingle in np.sort(shingles)[:SKETCH_SIZE].tolist()
        }
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(i)
        seen |= sketch
    return np.array(unique_indices, np.int64)


def _init_network_from_counts(
    texts: pa.Array, labels: np.ndarray, hasher: SpanHasher, rng: np.random.Generator
) -> Network:
    """Initialize a network with the most discriminative words and n-grams as its vocabulary.

    The first embedding dimension is initialized from each feature's overrepresentation in toxic
    texts. Labels do not locate the toxic span in a long text, so this guides attention towards it.
    """
    count_tables = [[], []]
    for chunk in text_slices(texts, BATCH_BYTES):
        for table, (text_ids, hashes) in zip(
            count_tables, _text_feature_pairs(build_inputs(texts[chunk], hasher))
        ):
            is_toxic = labels[chunk][text_ids]
            table.append(_sum_counts_by_hash(hashes, ~is_toxic, is_toxic))
    (word_hashes, word_weights), (gram_hashes, gram_weights) = map(
        _build_vocabulary, count_tables
    )
    network = Network.initial(word_hashes, gram_hashes, rng)
    network.words[:-1, 0], network.grams[:-1, 0] = word_weights, gram_weights
    return network


def _build_vocabulary(
    counts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    if not counts:
        return np.empty(0, np.uint64), np.empty(0)
    hashes, n_clean, n_toxic = _sum_counts_by_hash(*map(np.concatenate, zip(*counts)))
    totals = n_clean + n_toxic
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    g_statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (totals * expected_rate))
        for count, expected_rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    excess_rate = np.maximum(n_toxic / (totals + 1) - base_rate, 0) / (1 - base_rate)
    initial_weights = (
        2
        * excess_rate**2
        * np.maximum(1 - MIN_EVIDENCE / np.maximum(g_statistic, 1), 0)
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:VOCABULARY_SIZE]
    return hashes[top_indices], initial_weights[top_indices]


def _sum_counts_by_hash(
    hashes: np.ndarray, *counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    encoded = pa.array(hashes).dictionary_encode()
    sums = [
        np.bincount(encoded.indices.to_numpy(), count).astype(np.float32)
        for count in counts
    ]
    return encoded.dictionary.to_numpy(), *sums


def _text_feature_pairs(inputs: Inputs) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text indices, hashes) for each text's distinct words and for their n-grams."""
    n_windows = np.diff(inputs.window_offsets)
    text_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    pairs = np.sort(text_ids[:, None] << 32 | inputs.windows, axis=None)
    text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
    counts = np.diff(inputs.gram_offsets)[word_ids]
    gram_hashes = inputs.gram_hashes[
        concat_ranges(inputs.gram_offsets[word_ids], counts)
    ]
    return [
        (text_ids, inputs.word_hashes[word_ids]),
        (np.repeat(text_ids, counts), gram_hashes),
    ]
