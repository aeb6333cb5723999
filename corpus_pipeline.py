"""Pipeline that turns raw documents into a cleaned, deduplicated, mixed and tokenized corpus.

Each stage takes the Spark session, the previous stage's output, and the input directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles null text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from spendloom.llm.corpus import read_table
from spendloom.llm.mixing import resample_documents, compute_sampling_rates
from spendloom.llm.piece_model import load_model
from spendloom.llm.pieces import encode
from spendloom.llm.pii import redact
from spendloom.llm.quality import drop_low_quality
from spendloom.llm.queries import SOURCE_WEIGHTS
from spendloom.llm.simhash import drop_near_duplicates
from spendloom.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or a rule learned from the labels table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    redacted = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``."""
    return resample_documents(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, ``n_tokens`` and token ``ids``."""
    return encode(docs, load_model()).select(
        "doc_id", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
