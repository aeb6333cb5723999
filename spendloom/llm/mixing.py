"""Mix data sources to target weights by upsampling or downsampling their documents.

Only per-source aggregates are shuffled. They stay in a DataFrame throughout, so a source can be
as coarse as a dataset or as fine-grained as a hostname.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from spendloom.llm.corpus import join_by_key, unique_column_name, text_or_empty, words
from spendloom.operators.ranking import with_running_totals
from spendloom.storage.scratch import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Return a document's word count, the default measure of its size."""
    return F.size(words(text_or_empty())).cast("long")


def compute_sampling_rates(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return the ``source_size``, ``target`` and ``rate`` (target / size) of each ``source``.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target
    is capped at ``max_rate`` times its source's size, and the excess is redistributed to the other
    sources by weight. ``weights`` is either a mapping from source to weight (0 if missing) or a
    sequence that is cycled over the sources in code point order. Null is treated as a regular
    source and sorts last. A source of size 0 gets rate 0.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_rate) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or rate may be negative"
        )
    size = word_count() if size is None else size
    sources = documents.groupBy(col("source").cast("string").alias("source")).agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    sources = checkpoint(
        _with_weights(checkpoint(sources.withColumn("corpus", lit(0))), weights)
    )
    allocation = col("weight") * _size_per_weight(sources, budget, max_rate)
    rate = coalesce(try_divide(allocation, col("source_size")), lit(0.0))
    return sources.select(
        "source",
        "source_size",
        least(allocation, col("source_size") * float(max_rate)).alias("target"),
        least(rate, lit(float(max_rate))).alias("rate"),
    )


def with_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the ``source_size``, ``target`` and ``rate`` of each document's source, and ``copies``.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional
    part of the rate. The random draw is a hash of ``seed`` and ``doc_id``, so it is deterministic
    across reruns and task retries. Rows with the same id, including null, get the same draw.
    """
    rate_cols = ["source_size", "target", "rate"]
    lookup = rates.select(_source_key().alias("key"), *rate_cols)
    joined = join_by_key(documents.drop(*rate_cols), _source_key(), lookup, "left")
    return joined.withColumn("copies", _copy_count(col("rate"), seed))


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Return as many unchanged copies of each document as ``with_copy_counts`` assigns to it."""
    rate_col = unique_column_name(documents, "rate")
    lookup = rates.select(_source_key().alias("key"), col("rate").alias(rate_col))
    joined = join_by_key(documents, _source_key(), lookup, "left")
    repeats = array_repeat(lit(0), _copy_count(col(rate_col), seed))
    return joined.withColumn(rate_col, explode(repeats)).drop(rate_col)


def _copy_count(rate: Column, seed: int) -> Column:
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), col("doc_id")), 11) / 2.0**53
    copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")
    return coalesce(copies.cast("int"), lit(0))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_totals(
        sources, ["corpus"], [asc_nulls_last("source")], "source_size"
    )
    weight_cycle = lit([float(weight) for weight in weights])
    weight = get(weight_cycle, ((col("rank") - 1) % len(weights)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _size_per_weight(sources: DataFrame, budget: float, max_rate: float) -> float:
    """Return the size allocated per unit of weight after redistributing capped sources' excess.

    Sources reach their caps in ascending order of size / weight. Capping any prefix of that order
    and splitting the remaining budget among the other sources gives a lower bound on the result,
    which is exact for the correct prefix. A single max therefore replaces iterative redistribution.
    """
    (total_size,) = sources.agg(F.sum("source_size")).first()
    active = sources.filter("weight > 0")
    order = [col("source_size") / col("weight"), col("source")]
    prefix_size = col("running_total") - col("source_size")
    size_left = (lit(budget * (total_size or 0)) - prefix_size * max_rate).alias(
        "size_left"
    )
    budgets = with_running_totals(active, ["corpus"], order, "source_size").select(
        *active.columns, size_left
    )
    totals = with_running_totals(checkpoint(budgets), ["corpus"], order, "weight")
    weight_left = col("group_total") - col("running_total") + col("weight")
    return (
        totals.agg(F.max(try_divide(col("size_left"), weight_left))).first()[0] or 0.0
    )
