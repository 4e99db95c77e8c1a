"""Helpers for building small test corpora. All texts, pages and vectors here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.jobs import END_ID, WORD_TOKENIZER
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.tokens import read_tokenizer
from tallyhouse.sources.literals import create_small_df

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\t \r\x0b\x0c", "one", "One  two\nthree", "a\x00b", "﻿marked"),
    *(
        "it's we'll 'd ''s 'S",
        "x <|endoftext|> y<|endoftext|><|startoftext|>",
        "<|endoftext|",
    ),
    *("ΟΔΟΣ İstanbul ǅ ß é ́", "数字１２３ ٤٥ ½ 🙂👩‍👩‍👧", "a b  c\u0085\x1c d　"),
    *(
        "trailing   ",
        "   leading",
        "a" * 3001,
        "=" * 777 + "\n\n\n" + " " * 99 + "z",
        "\U000323b0",
    ),
]


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words that share no five-word shingle with those from another seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with the rows spread across multiple partitions."""
    return create_small_df(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def encode_with_reference_tokenizer(
    texts: Iterable[str | None], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``END_ID``."""
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]
