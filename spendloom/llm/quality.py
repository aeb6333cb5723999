"""Evaluate document quality using two fixed thresholds and rules learned from labelled examples.

All statistics are per-row column expressions, so computing them requires no shuffle.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spendloom.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    hash_sample,
    let,
    text_or_empty,
    words,
)
from spendloom.llm.decision_list import DecisionList, learn_decision_list
from spendloom.operators.frames import computed_once
from spendloom.storage.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
MAX_EXAMPLES = 100_000

# Ratio features available to the rules, as name: (numerator column, denominator column).
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, counts, ``FEATURES`` and ``base_failed`` for each row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by a repeated word trigram. ``base_failed`` flags texts that are too short or too
    repetitive. A text without words has all-zero statistics and fails.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    temp_cols = {
        "text": text_or_empty(),
        "words": words(text_or_empty()),
        "lines": lines,
    }
    text = col("text")
    characters = array_join("words", "")
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(characters),
        "n_symbols": _count_characters(text, SYMBOLS),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_letters": length(characters)
        - regexp_count(text, lit(rf"[^\p{{L}}{WHITESPACE_CHARS}]")),
    }
    counts = (
        documents.select("doc_id", *extra_cols, computed_once(temp_cols))
        .select(
            "*",
            computed_once(
                {name: expr.cast("long") for name, expr in count_exprs.items()}
            ),
        )
        .drop(*temp_cols)
    )
    ratios = {
        name: coalesce(try_divide(col(numerator), col(denominator)), lit(0.0))
        for name, (numerator, denominator) in FEATURES.items()
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return counts.withColumns(
        ratios | {"base_failed": (n_words < MIN_WORDS) | is_repetitive}
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Hash-sample at most ``max_examples`` labelled ids and return their rows with a ``bad`` flag.

    An id is bad if its ``quality`` label is 0. Null labels and ids missing from ``df`` are
    ignored. If a ``doc_id`` has several labels, the lowest is used.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    doc_labels = checkpoint(
        doc_labels.join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = checkpoint(hash_sample(doc_labels, xxhash64("doc_id"), max_examples))
    return df.join(broadcast(sample), "doc_id")


def learn_rules(examples: DataFrame, **options) -> DecisionList:
    """Learn rules that reject examples labelled ``bad`` despite passing the fixed thresholds.

    Options are passed to ``learn_decision_list``.
    """
    rules = learn_decision_list(
        examples.filter(~col("base_failed")), list(FEATURES), **options
    )
    for rule in rules.rules:
        log.info("reject where %s", " AND ".join(map(str, rule)))
    return rules


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``rejected_by`` (the matching learned rule, if any) and the ``kept`` flag."""
    evaluated = statistics.withColumn("rejected_by", rules.rejected_by())
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rejected_by"))


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the statistics and quality filter result for each row.

    Rules are learned from at most ``max_examples`` ids selected by ``sample_labelled_rows``.
    Without labels, only the fixed thresholds apply.
    """
    statistics = materialize(text_statistics(documents))
    return apply_rules(
        statistics, learn_rules(sample_labelled_rows(statistics, labels, max_examples))
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged.

    The rules form a single per-row expression, so the texts are filtered without a shuffle.
    """
    examples = sample_labelled_rows(
        documents.select("doc_id", "text"), labels, max_examples
    )
    rules = learn_rules(text_statistics(examples, col("bad")))
    evaluated = apply_rules(text_statistics(documents, struct("*").alias("row")), rules)
    return evaluated.filter("kept").select("row.*")


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the word positions covered by repeated n-grams.

    Hashes are cheap to sort, so they are used to find candidate duplicates. The candidates are
    then compared as strings to rule out hash collisions.
    """
    num_ngrams = size(all_words) - (REPEAT_WINDOW - 1)

    def get_ngram(position: Column) -> list[Column]:
        return [all_words[position + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_position(position: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(position)).cast("long"), 32) + position

    def to_string_entry(entry: Column) -> Column:
        position = entry.bitwiseAND(2**31 - 1).cast("int")
        return concat_ws(" ", *get_ngram(position), position)

    def get_covered_positions(entry: Column) -> Column:
        position = substring_index(entry, " ", -1).cast("int")
        return sequence(position, position + (REPEAT_WINDOW - 1))

    hashes = transform(sequence(lit(0), num_ngrams - 1), pack_hash_and_position)
    candidates = transform(
        _filter_duplicate_prefixes(hashes, lambda entry: shiftright(entry, 32)),
        to_string_entry,
    )
    duplicates = _filter_duplicate_prefixes(
        candidates, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
    )
    positions = array_distinct(flatten(transform(duplicates, get_covered_positions)))
    return when(num_ngrams > 1, size(positions)).otherwise(0)


def _filter_duplicate_prefixes(
    entries: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix, found by sorting and comparing adjacent entries."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return prefix_fn(entry).isin(
                *[prefix_fn(get(sorted_entries, index + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_entries, has_duplicate)

    return let(sort_array(entries), keep_duplicates)
