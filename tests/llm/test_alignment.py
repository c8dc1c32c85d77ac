import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
import tokenizers

from newsflow.llm import jobs
from newsflow.llm.alignment import align_tokens
from newsflow.llm.link_counts import count_id_pairs, with_link_counts
from newsflow.llm.tokenization import Tokenizer
from tests.llm.support import EDGE_CASE_DOCUMENTS, run_sql, table
from tests.support import collect_sorted_rows

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(NON_PRINTABLE_BYTES)
}


@cache
def libraries():
    a_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], A)
    )
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], B)
    )


def compute_reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], str, list[tuple]]:
    """Compute the token IDs, serialized groups and links for a full text by mapping each byte to its token."""
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [
        bytes(CHAR_TO_BYTE[char] for char in token)
        for token in map(a_tokenizer.id_to_token, a_ids)
    ]
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], "", []
    a_byte_to_token, b_byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    shared_boundaries = sorted(
        set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes)))
    )
    group_ends = [
        (a_byte_to_token[end - 1] + 1, b_byte_to_token[end - 1] + 1)
        for end in shared_boundaries
    ]
    serialized_groups = ";".join(
        ",".join(map(str, a_ids[start[0] : end[0]]))
        + "|"
        + ",".join(map(str, b_ids[start[1] : end[1]]))
        for start, end in pairwise([(0, 0), *group_ends])
    )
    return (
        a_ids,
        b_ids,
        serialized_groups,
        sorted(set(zip(a_byte_to_token, b_byte_to_token))),
    )


def compute_reference_report(rows: list[tuple]) -> list[tuple]:
    alignments = [compute_reference_alignment(text) for _, text in rows]
    pairs_per_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, _, links in alignments
    ]
    doc_freq = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    report = []
    for (doc_id, _), (a_ids, b_ids, serialized_groups, _), pairs in zip(
        rows, alignments, pairs_per_doc
    ):
        digest = (
            serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()
        )
        n_best = sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in pairs)
        count_sum = sum(doc_freq[pair] for pair in pairs)
        report.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                serialized_groups.count("|"),
                len(pairs),
                n_best,
                count_sum,
                digest,
            )
        )
    return report


def align_documents(documents):
    return align_tokens(documents, Tokenizer(A, plain_specials=True), Tokenizer(B))


def test_alignment_matches_reference_on_edge_cases(spark):
    documents = table(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "'mine' AS links", "1 AS start"
    )
    actual = collect_sorted_rows(
        align_documents(documents), "doc_id", "groups", "a_ids", "b_ids", "links"
    )
    for (_, groups, *buffers), (_, text) in zip(
        actual, EDGE_CASE_DOCUMENTS, strict=True
    ):
        a_ids, b_ids, links = (
            np.frombuffer(buffer, "<u4").tolist() for buffer in buffers
        )
        assert (
            a_ids,
            b_ids,
            groups,
            list(zip(links[::2], links[1::2])),
        ) == compute_reference_alignment(text)


def test_groups_are_serialized_in_order(spark):
    rows = [(1, "Hello tokenization 2024"), (2, None), (3, "a ▁ b")]
    serialized_groups = [
        groups
        for _, groups in collect_sorted_rows(
            align_documents(table(spark, rows)), "doc_id", "groups"
        )
    ]
    assert re.fullmatch(
        r"\d+\|\d+;\d+\|\d+;\d+\|\d+;\d+\|\d+(,\d+){4}", serialized_groups[0]
    ) and serialized_groups[1:] == ["", ""]


@pytest.mark.parametrize("broadcast_pairs", [1 << 20, 20, 0])
def test_link_counts_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        EDGE_CASE_DOCUMENTS[4],
        *((100 + n, f"One common line {n}") for n in range(300)),
        (None, "x"),
    ]
    links = align_documents(table(spark, rows)).selectExpr(
        "doc_id", "id_pairs", "'old' AS n_best", "'mine' AS serial"
    )
    link_counts = with_link_counts(links, broadcast_pairs)
    assert link_counts.columns == ["doc_id", "serial", "n_best", "count_sum"]
    assert Counter(collect_sorted_rows(link_counts)) == Counter(
        (row[0], "mine", *row[5:7]) for row in compute_reference_report(rows)
    )


def test_pairs_count_once_per_document_and_all_ties_are_marked_best(spark):
    pairs = count_id_pairs(
        align_documents(table(spark, [(1, "the the the"), (2, "the 12")]))
    )
    assert collect_sorted_rows(pairs, "documents", "is_best") == [
        (1, True),
        (1, True),
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no_rows", "no_tokens"]
)
def test_handles_corpus_without_tokens(spark, rows):
    link_counts = with_link_counts(
        align_documents(table(spark, rows)).select("doc_id", "groups", "id_pairs")
    )
    assert collect_sorted_rows(link_counts) == [
        (doc_id, "", 0, 0) for doc_id, _ in rows
    ]


def test_job_matches_reference_alignment(spark, tiny_dir):
    documents = run_sql(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    assert collect_sorted_rows(
        jobs.token_alignment(spark, tiny_dir)
    ) == compute_reference_report([tuple(row.values()) for row in documents])
