"""Merge, remove and replace byte ranges in text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    get,
    length,
    lit,
    size,
    substr,
    transform,
    when,
)

from spendloom.llm.corpus import let


def with_span_group_ids(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` group ID shared by adjacent or overlapping ``start``/``end`` spans per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("run", coalesce(col("start") > prev_max_end, lit(True)))
    return flagged.withColumn("run", count_if("run").over(window))


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda span: lit(""),
) -> Column:
    """Return the text with the bytes of each span replaced by ``replacement(span)``.

    ``spans`` is a sorted array of non-overlapping structs with ``start`` and ``end`` fields. If it
    is null, the text is returned unchanged.
    """

    def rebuild_text(text_bytes: Column) -> Column:
        def get_text_before(index: Column, end: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            return substr(text_bytes, start + 1, end - start).cast("string")

        parts = transform(
            spans,
            lambda span, i: concat(
                get_text_before(i, span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(parts, ""), get_text_before(size(spans), length(text_bytes))
        )

    return when(spans.isNull(), text).otherwise(let(text.cast("binary"), rebuild_text))
