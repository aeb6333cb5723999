"""Score documents for toxicity with a small recurrent network trained on labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from spendloom.llm.batches import text_slices
from spendloom.llm.corpus import content_key, hash_sample, text_or_empty
from spendloom.llm.gru import Network, build_inputs, sigmoid, pool_top_windows
from spendloom.llm.gru_training import train
from spendloom.llm.hashing import SpanHasher
from spendloom.operators.frames import create_small_dataframe
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import checkpoint

BATCH_BYTES = 2**21


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 10_000,
    max_bytes: int = 24 * 2**20,
    steps: int = 150,
    seed: int = 0,
) -> Network:
    """Train a network on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The training set is a hash sample of deduplicated, untruncated texts, capped at ``max_texts``
    and ``max_bytes``, with half of each budget per class. Null labels are ignored, and a text with
    conflicting labels is treated as toxic. With fewer than two classes, all texts get the same
    score.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    texts = documents.select(
        "doc_id", content_key(text_or_empty()).alias("key"), "text"
    )
    sizes = texts.select("doc_id", "key", octet_length(text_or_empty()).alias("size"))
    labelled = join_lookup(sizes, doc_labels, ["doc_id"]).groupBy("key", "size")
    labelled = checkpoint(labelled.agg(F.max("toxic").alias("toxic")))

    selected = []
    sample_hash = xxhash64(lit(seed), "key")
    for is_toxic in (True, False):
        remaining_bytes = max_bytes // 2
        class_sample = hash_sample(
            labelled.filter(col("toxic") == is_toxic), sample_hash, max_texts // 2
        )
        for key, size, _ in class_sample.collect():
            if size <= remaining_bytes:
                selected.append((bytes(key), is_toxic))
                remaining_bytes -= size
    selected = create_small_dataframe(
        documents.sparkSession, selected, "key binary, toxic boolean"
    )
    sample = texts.join(broadcast(selected), "key")
    sample = sample.select(
        "key", "toxic", make_valid_utf8(text_or_empty()).alias("text")
    )
    _, is_toxic, texts = sample.distinct().toArrow().sort_by("key").columns
    return train(texts.combine_chunks(), is_toxic.to_numpy().astype(bool), steps, seed)


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """Add a ``score`` from 0 to 1, pooled from the most toxic of each text's overlapping windows.

    The score depends only on the text. A text that is null or has no words is scored as a single
    window of padding.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(vars(network))

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Network(**broadcast_weights.value)
        hasher = SpanHasher()
        for texts in batches:
            for chunk in text_slices(texts, BATCH_BYTES):
                inputs = build_inputs(texts[chunk], hasher)
                *_, logits = pool_top_windows(
                    model.logits(inputs), inputs.window_offsets
                )
                yield pa.array(sigmoid(logits.astype(np.float64)))

    return documents.withColumn("score", toxicity(make_valid_utf8(text_or_empty())))
