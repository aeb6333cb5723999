"""Queries that run each operator with production settings on the full tables of an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from spendloom.llm import mixing, packing, pii
from spendloom.llm.corpus import read_table, text_or_empty
from spendloom.llm.embeddings import embedding_components
from spendloom.llm.passages import find_passages, remove_passages
from spendloom.llm.piece_model import load_model
from spendloom.llm.pieces import round_trip
from spendloom.llm.quality import evaluate_quality
from spendloom.llm.repeats import remove_duplicate_substrings
from spendloom.llm.simhash import simhash_components
from spendloom.llm.toxicity import score_toxicity, train_toxicity_model
from spendloom.storage.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each text; return its token count and digests of the ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(documents, load_model(model_path)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's PII matches by format, and list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        )
        return array_join(span_strings, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PII_FORMATS
        ],
        sha2(format_spans(filter_spans(*pii.PII_FORMATS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents; return each text with removal statistics."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = remove_passages(documents, find_passages(documents))
    n_words = aggregate("removed.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return cleaned.select(
        "doc_id",
        size("removed").cast("long").alias("n_passages"),
        n_words.alias("n_removed_words"),
        sort_array(array_distinct(flatten("removed.source_ids"))).alias(
            "source_doc_ids"
        ),
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics, whether it is kept, and the learned rule rejecting it, if any."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the ids held out, then score every text."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = train_toxicity_model(documents, labels.filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's hex fingerprint and the minimum id in its near-duplicate component."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes covered by duplicate 400-byte substrings, and hash the remainder."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = mixing.compute_sampling_rates(doc_sizes, SOURCE_WEIGHTS, size=col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(doc_sizes, rates).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write all texts as packed sequences of 2,048 token ids, and return the written data."""
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), load_model(model_path)
    )
    path = output_dir or f"{create_scratch_folder(spark, 'sequences')}/data"
    return packing.write_sequences(sequences, path)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at a 0.95 cosine threshold and its component's minimum id."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))
