"""Detect PII by matching known formats, then bootstrapping from the contexts they appear in.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words become context patterns, which form a bipartite graph with the candidate identifiers they
surround. A pattern's reliability is the mean confidence of its values, and a value is trusted if
it occurs with reliable patterns. Scoring the two alternately propagates confidence from the seeds
to formats with no dedicated regex. See Agichtein and Gravano, "Snowball", DL 2000.

The texts are scanned once to extract mentions, and all later steps operate on those mentions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    inline,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from spendloom.llm.corpus import (
    content_key,
    join_by_key,
    let,
    unique_column_name,
    text_or_empty,
)
from spendloom.llm.spans import replace_spans, with_span_group_ids
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import checkpoint, materialize

DISCOVERED_KIND = "identifier"
CONTEXT_CHARS = 48
# Smoothing: add this many unknown values to each pattern so a few hits cannot make it reliable.
PRIOR_VALUES = 2


class PiiFormat(NamedTuple):
    """A regular expression and a validator for its matches."""

    regex: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            product = substr(digits, -position, lit(1)).cast("int") * (2 - position % 2)
            return acc + when(product > 9, product - 9).otherwise(product)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


# The possessive quantifiers and lookbehinds do not affect the matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PII_FORMATS = {
    "email": PiiFormat(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": PiiFormat(r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = [*PII_FORMATS, DISCOVERED_KIND]

# Candidate identifiers: grouped digits, or a token of six or more characters with a digit or @.
_TOKEN_CHAR = "[A-Za-z0-9_.@+/-]"
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?:"
    rf"\(?[0-9]{{2,}}+\)?(?:[\x20-][0-9]{{2,}}+){{2,}}+(?![A-Za-z])"
    rf"|(?=[A-Za-z_.+/-]*+[0-9@]){_TOKEN_CHAR}{{5,}}[A-Za-z0-9])"
)


def detect_pii(documents: DataFrame, **options) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start`` and ``end``, ordered by ``PII_KINDS``, then start.

    Offsets are zero-based code points, and the end is exclusive. Each format yields its leftmost
    non-overlapping matches, excluding those that fail validation. Different formats may overlap
    each other, but discovered identifiers never overlap them. Null texts and texts without PII
    get an empty array. Options are passed to ``discover_identifiers``.
    """
    kind_order = array_position(lit(PII_KINDS), col("kind"))
    sorted_spans = sort_array(collect_list(struct(kind_order, "start", "end", "kind")))
    fields = ("kind", "start", "end")
    spans = transform(
        sorted_spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )
    spans_by_key = (
        _find_trusted_mentions(documents, **options)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    joined = join_by_key(
        documents.drop("spans"), content_key(text_or_empty()), spans_by_key, "left"
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def redact(documents: DataFrame, **options) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a tag such as ``[EMAIL]``.

    Adjacent or overlapping spans are merged and take the first span's tag. Null texts, texts
    without PII and all other columns are unchanged.
    """
    byte_spans = _find_trusted_mentions(documents, **options).select(
        "key", "kind", col("byte_start").alias("start"), col("byte_end").alias("end")
    )
    merged_spans = (
        with_span_group_ids(byte_spans, ["key"])
        .groupBy("key", "run")
        .agg(F.min(struct("start", "kind")).alias("first"), F.max("end").alias("end"))
    )
    spans_col = unique_column_name(documents, "spans")
    sorted_spans = sort_array(collect_list(struct("first.start", "end", "first.kind")))
    spans_by_key = merged_spans.groupBy("key").agg(sorted_spans.alias(spans_col))
    joined = join_by_key(documents, content_key(text_or_empty()), spans_by_key, "left")
    redacted_text = replace_spans(
        col("text").cast("string"),
        col(spans_col),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return joined.withColumn("text", redacted_text).drop(spans_col)


def extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract valid ``PII_FORMATS`` matches and candidate identifiers, once per distinct text.

    Columns: the text's ``key``, ``kind``, ``value``, ``start``, ``end``, ``byte_start``,
    ``byte_end`` and the context ``patterns``.
    """
    text = text_or_empty()
    regexes = {kind: pii_format.regex for kind, pii_format in PII_FORMATS.items()} | {
        DISCOVERED_KIND: CANDIDATE_PATTERN
    }
    match_array = concat(
        *[_extract_matches(text, kind, regex) for kind, regex in regexes.items()]
    )
    # Select the key first to avoid recomputing it for every match.
    keyed_texts = documents.filter(text.rlike("[0-9@]")).select(
        content_key(text).alias("key"), "text"
    )
    matches = (
        keyed_texts.select("key", inline(match_array)).distinct().repartition("key")
    )

    running_window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(running_window)
    byte_end = F.sum(col("byte_gap") + octet_length("value")).over(running_window)
    format_checks = [
        when(col("kind") == kind, pii_format.is_valid(col("value")))
        for kind, pii_format in PII_FORMATS.items()
    ]
    mentions = matches.select(
        "key",
        "kind",
        "value",
        (end - length("value")).cast("int").alias("start"),
        end.cast("int").alias("end"),
        (byte_end - octet_length("value")).cast("int").alias("byte_start"),
        byte_end.cast("int").alias("byte_end"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )

    is_known = col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy("key")
    prev_known_end = F.max(when(is_known, col("end"))).over(
        text_window.orderBy("start")
    )
    next_known_start = F.min(when(is_known, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps_known = (prev_known_end > col("start")) | (next_known_start < col("end"))
    is_valid = coalesce(*format_checks, ~overlaps_known, lit(True))
    return mentions.withColumn("stands", is_valid).filter("stands").drop("stands")


def discover_identifiers(
    mentions: DataFrame,
    *,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    max_iterations: int = 4,
) -> DataFrame:
    """Return each trusted ``value`` among the mentions with its ``confidence``.

    Matches of known formats have confidence 1, as does each ``value`` in ``seeds``, which lets
    callers bootstrap custom formats. Each value-pattern pair counts once however often it occurs,
    so duplicate texts do not inflate scores. Scoring stops early once an iteration finds no new
    value.
    """
    seed_values = mentions.filter(col("kind") != DISCOVERED_KIND).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value"))
    seed_values = checkpoint(seed_values.distinct().withColumn("confidence", lit(1.0)))
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )

    # Sum as exact decimals so the result does not depend on row order.
    decimal_type = "decimal(12,6)"
    support = F.sum(col("confidence").cast(decimal_type)).cast("double")
    reliability = (support / (F.count("*") + PRIOR_VALUES)).alias("reliability")
    error_probability = exp(F.sum(log1p(-col("reliability")).cast(decimal_type)))
    trusted_values = seed_values
    count = seed_values.count()
    for _ in range(max_iterations):
        pattern_scores = (
            join_lookup(edges, trusted_values, ["value"], "left")
            .groupBy("pattern")
            .agg(reliability)
        )
        reliable_edges = join_lookup(
            edges,
            pattern_scores.filter(col("reliability") >= min_confidence),
            ["pattern"],
        )
        value_scores = reliable_edges.groupBy("value").agg(
            (1 - error_probability).alias("confidence")
        )
        best_scores = (
            seed_values.union(value_scores)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted_values = checkpoint(best_scores)
        prev_count = count
        if (count := trusted_values.count()) == prev_count:
            break
    return trusted_values


def _find_trusted_mentions(documents: DataFrame, **options) -> DataFrame:
    mentions = materialize(extract_mentions(documents))
    return join_lookup(
        mentions, discover_identifiers(mentions, **options), ["value"], "left_semi"
    )


def _extract_matches(text: Column, kind: str, regex: str) -> Column:
    """Extract each match with its preceding gap length, so offsets need no second search."""

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(regex), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                octet_length(gaps[index]).alias("byte_gap"),
                F.right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        split(text, regex),
        lambda gaps: when(size(gaps) > 1, build_match_structs(gaps)).otherwise(array()),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one or two words before a value, one or two after, and one on each side."""

    def get_word(context: Column, position: int) -> Column:
        context_words = regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        return try_element_at(context_words, lit(position))

    placeholder, space = lit("_"), lit(" ")
    left = get_word(before, -1)
    right = get_word(after, 1)
    templates = [
        (left, space, placeholder),
        (get_word(before, -2), space, left, space, placeholder),
        (left, space, placeholder, space, right),
        (placeholder, space, right),
        (placeholder, space, right, space, get_word(after, 2)),
    ]
    return array_compact(array(*[concat(*template) for template in templates]))
