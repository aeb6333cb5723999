"""Forward and backward passes of a bidirectional GRU with attention pooling over word windows.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings, so the model generalizes to unseen spellings. See Cho et al., EMNLP 2014, for the cell,
and Yang et al., NAACL 2016, for the pooling.

The gate (update, reset, candidate) and direction axes precede the window axis, so each time step
processes both directions in a few operations on contiguous memory.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    word_bounds,
)
from spendloom.llm.hashing import SpanHasher

WINDOW_WORDS = 32
STRIDE_WORDS = 28
TOP_K_WINDOWS = 4
NGRAM_BYTES = 5
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
WINDOW_BATCH_SIZE = 512

# Treat non-alphanumeric ASCII characters as word delimiters.
_WORD_BYTE_TABLE = np.array(
    [n if n > 127 or chr(n).isalnum() else 32 for n in range(256)], np.uint8
)


class Inputs(NamedTuple):
    """Texts encoded as windows of indices into their distinct words.

    The last word is the empty padding token.
    """

    word_hashes: np.ndarray
    gram_hashes: np.ndarray
    gram_offsets: np.ndarray
    windows: np.ndarray
    window_offsets: np.ndarray

    def only(self, indices: np.ndarray) -> "Inputs":
        """Select windows by index, treating each as a separate text and dropping unused words."""
        word_ids, windows = np.unique(self.windows[indices], return_inverse=True)
        counts = np.diff(self.gram_offsets)[word_ids]
        gram_hashes = self.gram_hashes[
            concat_ranges(self.gram_offsets[word_ids], counts)
        ]
        window_offsets = np.arange(len(indices) + 1)
        return Inputs(
            self.word_hashes[word_ids],
            gram_hashes,
            lengths_to_offsets(counts),
            windows,
            window_offsets,
        )


def build_inputs(texts: pa.Array, hasher: SpanHasher) -> Inputs:
    """Tokenize texts into overlapping windows, padding short or empty texts."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _WORD_BYTE_TABLE.take(data)
    starts, ends, token_offsets = word_bounds(data, offsets)
    encoded = to_binary_array(
        data[data != 32], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
    tokens = np.append(encoded.indices.to_numpy(), np.int32(len(vocabulary) - 1))

    # Add spaces as word boundary markers. A word shorter than an n-gram yields a single n-gram.
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(b" ", vocabulary, b" ", b"")
    )
    counts = np.maximum(np.diff(bounds) - NGRAM_BYTES + 1, 1)
    gram_starts = concat_ranges(bounds[:-1], counts)
    gram_ends = np.minimum(gram_starts + NGRAM_BYTES, np.repeat(bounds[1:], counts))
    word_hashes = hasher.spans(data, bounds[:-1], bounds[1:])
    gram_hashes = hasher.spans(data, gram_starts, gram_ends)

    max_starts = np.maximum(np.diff(token_offsets) - WINDOW_WORDS, 0)
    n_windows = -(-max_starts // STRIDE_WORDS) + 1
    text_ids = np.repeat(np.arange(len(texts)), n_windows)
    win_starts = token_offsets[text_ids] + np.minimum(
        concat_ranges(0, n_windows) * STRIDE_WORDS, max_starts[text_ids]
    )
    positions = win_starts[:, None] + np.arange(WINDOW_WORDS)
    windows = tokens[
        np.where(positions < token_offsets[text_ids + 1, None], positions, -1)
    ]
    return Inputs(
        word_hashes,
        gram_hashes,
        lengths_to_offsets(counts),
        windows,
        lengths_to_offsets(n_windows),
    )


@dataclass(frozen=True)
class Network:
    """Model weights and the hashed word and n-gram vocabularies.

    The last row of each embedding table is a zero vector for out-of-vocabulary items. ``heads``
    projects a hidden state to an attention score and a token logit.
    """

    known_words: np.ndarray
    known_grams: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    entry: np.ndarray
    entry_bias: np.ndarray
    recurrent: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        word_hashes: np.ndarray,
        gram_hashes: np.ndarray,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        """Initialize a network for the given vocabularies with random weights and zero embeddings."""
        gate_shape = (3, 2)
        return cls(
            known_words=word_hashes,
            known_grams=gram_hashes,
            words=np.zeros((len(word_hashes) + 1, EMBEDDING_SIZE), dtype),
            grams=np.zeros((len(gram_hashes) + 1, EMBEDDING_SIZE), dtype),
            entry=rng.normal(
                0, 0.4, (*gate_shape, 2 * EMBEDDING_SIZE, HIDDEN_SIZE)
            ).astype(dtype),
            entry_bias=np.zeros((*gate_shape, 1, HIDDEN_SIZE), dtype),
            recurrent=rng.normal(
                0, 0.2, (*gate_shape, HIDDEN_SIZE, HIDDEN_SIZE)
            ).astype(dtype),
            heads=rng.normal(0, 0.1, (2, HIDDEN_SIZE, 2)).astype(dtype),
            bias=np.zeros(1, dtype),
        )

    def logits(self, inputs: Inputs) -> np.ndarray:
        """Return the logit of each window."""
        embedded = self._embed(inputs)
        batches = np.array_split(
            inputs.windows, len(inputs.windows) // WINDOW_BATCH_SIZE + 1
        )
        return np.concatenate(
            [self._pool(self._run(embedded, batch))[0] for batch in batches]
        )

    def gradients(self, inputs: Inputs, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of ``d_logits @ logits(inputs)`` by backpropagation through time.

        The embedding gradients have one row per entry of ``word_hashes`` and ``gram_hashes``.
        """
        embedded, cache = self._embed(inputs), []
        states = self._run(embedded, inputs.windows, cache)
        logits, attention, token_logits = self._pool(states)
        d_token_logits = d_logits * attention
        d_outputs = np.stack(
            [d_token_logits * (token_logits + self.bias - logits), d_token_logits],
            axis=-1,
        )
        d_outputs = np.stack([d_outputs, d_outputs[::-1]], axis=1)
        d_states = d_outputs @ self.heads.mT

        d_input_proj = np.empty((WINDOW_WORDS, 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(WINDOW_WORDS)):
            prev_state, update, reset, candidate_proj, candidate = cache[step]
            d_state = d_state + d_states[step]
            d_gates = d_input_proj[step]
            d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1] = d_gates[2] * candidate_proj * reset * (1 - reset)
            d_gates[0] = d_state * (prev_state - candidate) * update * (1 - update)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)

        word_ids = _stack_bidirectional(inputs.windows)
        d_embedded = np.zeros_like(embedded)
        np.add.at(d_embedded, word_ids, (d_input_proj @ self.entry.mT).sum(axis=1))
        d_words, d_grams = np.split(d_embedded, 2, axis=1)
        counts = np.diff(inputs.gram_offsets)
        return {
            "words": d_words,
            "grams": np.repeat(d_grams / np.sqrt(counts)[:, None], counts, axis=0),
            "entry": (embedded[word_ids].mT[:, None] @ d_input_proj).sum(axis=0),
            "entry_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "recurrent": d_recurrent,
            "heads": (states.mT @ d_outputs).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }

    def rows(self, inputs: Inputs) -> list[np.ndarray]:
        """Look up the embedding row indices of the input words and n-grams."""
        lookups = (inputs.word_hashes, self.known_words), (
            inputs.gram_hashes,
            self.known_grams,
        )
        return [
            pc.index_in(hashes, pa.array(vocabulary))
            .fill_null(len(vocabulary))
            .to_numpy()
            for hashes, vocabulary in lookups
        ]

    def _embed(self, inputs: Inputs) -> np.ndarray:
        word_rows, gram_rows = self.rows(inputs)
        gram_embeddings = np.add.reduceat(
            self.grams.take(gram_rows, axis=0), inputs.gram_offsets[:-1]
        )
        gram_embeddings /= np.sqrt(np.diff(inputs.gram_offsets))[:, None]
        return np.hstack([self.words.take(word_rows, axis=0), gram_embeddings])

    def _run(
        self, embedded: np.ndarray, windows: np.ndarray, cache: list | None = None
    ):
        """Run the GRU and return hidden states indexed by time step, direction and window."""
        sequence = embedded.take(_stack_bidirectional(windows), axis=0)
        states = np.empty((*sequence.shape[:-1], HIDDEN_SIZE), embedded.dtype)
        state = np.zeros_like(states[0])
        bias = self.entry_bias + state
        for step, step_input in enumerate(sequence):
            input_proj = step_input @ self.entry + bias
            hidden_proj = state @ self.recurrent
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if cache is not None:
                cache.append((state, update, reset, hidden_proj[2], candidate))
            state = np.add(candidate, update * (state - candidate), out=states[step])
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling and return window logits, attention weights and token logits."""
        outputs = states @ self.heads
        scores, token_logits = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (
            (attention * token_logits).sum(axis=0) + self.bias,
            attention,
            token_logits,
        )


def pool_top_windows(logits: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's top-k window indices, their text indices, and the pooled text logits.

    Pooling uses log-sum-exp, so a text's odds are the sum of its top windows' odds. One
    high-scoring window or a few borderline ones can flag a text of any length, while low scores
    cannot accumulate across many windows.
    """
    counts = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    top_counts = np.minimum(counts, TOP_K_WINDOWS)
    top_k = np.lexsort((-logits, text_ids))[concat_ranges(offsets[:-1], top_counts)]
    return (
        top_k,
        text_ids[top_k],
        np.logaddexp.reduceat(logits[top_k], lengths_to_offsets(top_counts)[:-1]),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows.T, windows.T[::-1]], axis=1)
