"""Small corpora for tests. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendloom.operators.frames import create_small_dataframe

SYLLABLES = [a + b for a in "bdfgklmnprstvzç" for b in ("a", "e", "i", "o", "u", "é")]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "key",
        "KEY_",
        "count",
        "rate",
        "size",
        "spans",
        "cuts",
        "start",
        "end",
        "node",
        "words",
    ),
    *(
        "value",
        "kind",
        "round_trip",
        "content",
        "fingerprint",
        "toxic",
        "quality",
        "a.b c",
    ),
)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from a seed."""
    return " ".join(random_words(random.Random(seed), num_words))


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blank and very long texts, and duplicate rows and IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "Ünï\x00code \U0001f680 é ÀB ﻿▁x"),
        (905, make_text(905, 30_000)),
        (906, make_text(906, 90)),
        (906, make_text(906, 90)),
        (906, make_text(907, 70)),
        (None, make_text(908, 80)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra columns and ``COLLIDING_COLUMNS``."""
    df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def preserves_other_columns(result_df: DataFrame, *excluded: str) -> bool:
    """Check that each colliding column not in ``excluded`` appears once with its original value."""
    columns = [f"`{name}`" for name in COLLIDING_COLUMNS if name not in excluded]
    return set(result_df.select(columns).first()) == {"mine"}


def write_corpus(folder: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write the corpus tables from (id, text, source) rows and (id, quality, toxic) labels."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            rows,
        ),
        "labels": (
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "embeddings": ({"vec_id": long_type, "embedding": pa.list_(pa.float32())}, []),
    }
    for name, (columns, table_rows) in tables.items():
        records = [dict(zip(columns, row)) for row in table_rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_sample_column(sample_dir: str, table: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by ``doc_id``."""
    data = pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pydict()
    return dict(zip(data["doc_id"], data[column]))


def min_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
