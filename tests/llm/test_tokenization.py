import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import batches, jobs
from newsflow.llm.token_counts import count_tokens
from newsflow.llm.tokenization import Tokenizer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    run_sql,
    table,
)
from tests.support import collect_sorted_rows

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "the",
    "a",
    "'s",
    "é",
    "́",
    "▁",
    " ",
    "　",
    *"1.,İ",
    "<s>",
]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", SENTENCEPIECE_MODEL_FILE],
)
def named_tokenizer(request):
    return request.param, Tokenizer(request.param)


def encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode_texts(
        pa.array([text or "" for text in texts], pa.string()), 1
    )
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


def test_pre_tokenized_encoding_matches_full_text_encoding(named_tokenizer):
    name, tokenizer = named_tokenizer
    assert len(tokenizer.pre_tokens(pa.array(["three short words"]))[0]) == 3
    assert encode_texts(tokenizer, EDGE_CASE_TEXTS) == [
        [*encode_with_reference_tokenizer(name, text), 1] for text in EDGE_CASE_TEXTS
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    assert encode_texts(tokenizer, texts) == [
        [*encode_with_reference_tokenizer(name, text), 1] for text in texts
    ]


def test_does_not_split_on_spaces_when_vocabulary_has_multiword_tokens(tmp_path):
    model = tokenizers.models.BPE(
        {"a": 2, " ": 3, "b": 4, "a ": 5, "a b": 6}, [("a", " "), ("a ", "b")]
    )
    tokenizers.Tokenizer(model).save(str(tmp_path / "phrases.json"))
    assert encode_texts(Tokenizer(str(tmp_path / "phrases.json")), ["a b", ""]) == [
        [6, 1],
        [1],
    ]


def test_memoized_function_returns_correct_results_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 20)
    cache_misses = []
    memoized_fn = batches.MemoizedFunction(
        lambda keys: cache_misses.append(keys.to_pylist()) or keys.cast(pa.string())
    )
    results = [
        memoized_fn(pa.array(keys.split())).to_pylist()
        for keys in (b"1 2 1", b"3 2 3", b"3 1")
    ]
    assert results == [["1", "2", "1"], ["3", "2", "3"], ["3", "1"]]
    assert cache_misses == [[b"1", b"2"], [b"3"], [b"3"]]


@pytest.mark.parametrize("broadcast_bytes", [0, 8 << 20])
def test_token_counts_are_independent_of_broadcast_limit(spark, broadcast_bytes):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        EDGE_CASE_DOCUMENTS[4],
        (None, "no id"),
        (-7, "an id again"),
    ]
    conflicting_columns_df = table(spark, rows).selectExpr(
        "*", "'x' AS n_tokens", "1 AS pre_token", "2 AS serial"
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(SENTENCEPIECE_MODEL_FILE, text)),
        )
        for doc_id, text in rows
    ]
    counts = collect_sorted_rows(
        count_tokens(
            conflicting_columns_df, Tokenizer(SENTENCEPIECE_MODEL_FILE), broadcast_bytes
        )
    )
    assert sorted(counts, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(table(spark, []), Tokenizer(SENTENCEPIECE_MODEL_FILE)).count() == 0
    )


def test_job_counts_tokens_in_sample_corpus(spark, tiny_dir):
    documents = run_sql(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    counts = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(encode_with_reference_tokenizer(SENTENCEPIECE_MODEL_FILE, row["text"])),
        )
        for row in documents
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, tiny_dir)) == [
        (*row, row[2] > 4096) for row in counts
    ]
