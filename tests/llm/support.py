"""Small synthetic corpora for testing the text operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "carried",
    "key",
    "count",
    "term",
    "item",
    "place",
    "words",
    "lines",
    "row",
    "node",
    "order",
    "a.`b",
)


def generate_prose(n_words: int, seed: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = (
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id)) + "e"
        for word_id in word_ids
    )
    return " ".join(
        word + "." * (n % 9 == 0 or n == n_words)
        for n, word in enumerate(words, start=1)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicates, and one id with two texts."""
    duplicate_row = (7, generate_prose(40, 7), "en", "a")
    return [
        (1, None, "en", "a"),
        (2, "", None, "b"),
        (3, " \t\n\r\n ", "en", None),
        (4, "one", "en", "a"),
        (5, "Ünï 😀 çödé 中文，字。\x00﻿ <|endoftext|>  x", "fr", "c"),
        (-6, generate_prose(60_000, 6), "en", "a"),
        duplicate_row,
        duplicate_row,
        (7, generate_prose(30, 8), "en", "b"),
        (None, generate_prose(25, 9), "en", "a"),
        (None, None, None, None),
        (2**63 - 1, duplicate_row[1], "en", "d"),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra: Iterable[str] = CONFLICTING_COLUMNS,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows with optional lang and source. Each extra column is filled with its name."""
    records = [dict(zip(_DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    lengths = [
        None if record["text"] is None else len(record["text"]) for record in records
    ]
    table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
    for name in extra:
        table = table.append_column(name, pa.array([name] * len(records), pa.string()))
    return spark.createDataFrame(table).repartition(2)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, asserting that the extra columns passed through unchanged."""
    records = df.toArrow().to_pylist()
    assert all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )
    return records


def count_records_by(records: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(record[column] for column in columns) for record in records)


def make_tokenizer_edge_cases() -> list[str]:
    """Generate random strings that exercise token boundaries, including letters found only in newer Unicode versions."""
    rng = random.Random(4)
    whitespace = [*" \n\t\r\x1c\x85  ᠎ ​  　", " ", " ", "\n"]
    fragments = [
        *"aZé1².,!?:'\"中。😀ßà́\U00010570\U00031350",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
        "<|",
    ]
    return [
        "".join(rng.choices(whitespace + fragments, k=n % 50)) for n in range(1200)
    ] + ["x" * 50_000, " " * 20_000]
