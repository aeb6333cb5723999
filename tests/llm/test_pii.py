"""Tests for PII detection by format and by context. All personal data here is synthetic."""

import random
import re
from hashlib import sha256

from spendloom.llm import pii, queries
from spendloom.operators.frames import create_small_dataframe
from spendloom.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    write_corpus,
)


def digits_of(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = digits_of(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(digits_of(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (regex, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_known_formats_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *(
            "a@b.example",
            "_x@y.z",
            "@",
            "10.0.0.1",
            "256.1.1.1",
            "0001.002.3.0255",
            "+1 (555) 010",
        ),
        *(
            "4111 1111 1111 1111",
            "4111111111111112",
            "4222222222222",
            "0",
            "12",
            "-",
            ".",
            " ",
        ),
        *("+", "é", "\U0001f680", "\n", "word", "٣"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    rows = [*enumerate(texts, 1000), *edge_case_rows()]
    result = queries.personal_data_spans(spark, write_corpus(tmp_path, rows)).collect()

    def summarize(spans: list[str]) -> tuple:
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_FORMATS
        ]
        return *counts, sha256(",".join(spans).encode()).hexdigest(), ",".join(spans)

    actual = [(*row[:-1], re.sub(",?identifier.*", "", row.spans)) for row in result]
    assert_same_rows(
        actual, [(doc_id, *summarize(reference_spans(text))) for doc_id, text in rows]
    )


def test_extraction_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1 " * 150_000,
        "x@a" + ".b" * 100_000,
    ]
    texts.append("é 10.0.0.1 " * 20_000)
    mentions = pii.extract_mentions(make_documents(spark, list(enumerate(texts))))
    stats = (
        mentions.filter("kind != 'identifier'")
        .groupBy("kind")
        .agg({"end": "max", "*": "count"})
    )
    expected = [("email", 200_003, 1), ("ip", 219_999, 20_000)]
    assert_same_rows(stats.select("kind", "max(end)", "count(1)"), expected)


def test_bootstrapping_discovers_new_formats_from_seeds(spark):
    handles = [f"@user_{n}x" for n in range(20)]
    texts = [f"contact p{n}@mail.example" for n in range(200)]
    texts += [f"contact {handle}" for handle in handles]
    texts += [f"alias {handle}" for handle in [*handles, "ZX-99-0001"]]
    texts += [f"part PN-{n}-000" for n in range(30)] + ["part sales@mail.example"] * 50
    texts += [f"badge B-{n}-1234" for n in range(10)] + ["contact 999.1.1.1"]
    mentions = materialize(
        pii.extract_mentions(make_documents(spark, list(enumerate(texts))))
    )

    def discover_values(**options) -> set[str]:
        values = {
            row.value for row in pii.discover_identifiers(mentions, **options).collect()
        }
        return {value for value in values if not value.endswith(".example")}

    assert discover_values(max_iterations=1) == set(handles)
    badges = [f"B-{n}-1234" for n in range(10)]
    seeds = create_small_dataframe(
        spark, [[badge] for badge in badges[1:]], "value string"
    )
    assert discover_values(seeds=seeds) == {*handles, "ZX-99-0001", *badges}


def test_redaction_replaces_only_pii_spans(spark):
    cases = {f"write to p{n}@mail.example.": "write to [EMAIL]." for n in range(12)}
    cases["😀é write to KEY-0042-X now, 10.0.0.1"] = (
        "😀é write to [IDENTIFIER] now, [IP]"
    )
    cases["é 10.0.0.1@mail.example é"] = "é [EMAIL] é"
    cases["Version 2.0.1-beta, 1999"] = "Version 2.0.1-beta, 1999"
    redacted = pii.redact(make_documents(spark, [*enumerate(cases), *edge_case_rows()]))
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [*enumerate(cases.values()), *edge_case_rows()],
    )
    assert preserves_other_columns(redacted)
