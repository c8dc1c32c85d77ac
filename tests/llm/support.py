"""Synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import os
import random
from functools import cache

import duckdb
import pyarrow as pa
import sentencepiece
import tokenizers

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic edge cases: blank, duplicate and very long texts, irregular whitespace, special tokens and unusual Unicode.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "One plain sentence.",
    "One plain sentence.",
    "  outer  and   inner spaces ",
    "lines\n  and\r\n tabs\t end \n",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk>",
    "It's 12,345 ΣΟΦΟΣ İstanbul é ́ ▁ x▁ y   z  　 w\x00 \x1c v\u0085 u",
    "汉字没有空格 😀 👩‍👩‍👧 ﬁ",
    "x" * 3000,
    " ".join(f"word{i % 977}" for i in range(30_000)),
]
EDGE_CASE_DOCUMENTS = [(3 * i - 7, text) for i, text in enumerate(EDGE_CASE_TEXTS)]


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a checkpointed DataFrame from ``rows`` with three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(1).repartition(3).checkpoint()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce sequences with no phrases in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the underlying tokenizer library and return the token IDs."""
    if name.endswith(".model"):
        return _load_reference_tokenizer(name).encode(text or "")
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


@cache
def _load_reference_tokenizer(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path)
    return tokenizers.Tokenizer.from_file(path)
