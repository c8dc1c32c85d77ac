"""Corpus jobs. Each applies one operator to a whole table in ``data_dir`` and returns row-level results."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    log2,
    regexp_extract,
    sha2,
    split,
    struct,
    when,
)

from newsflow.llm.alignment import align_tokens
from newsflow.llm.captures import (
    assemble_captures,
    build_page_records,
    resolve_revisits,
    extract_page_id,
)
from newsflow.llm.chosen_path import JaccardJoin
from newsflow.llm.decontamination import MatchConfig, find_contamination
from newsflow.llm.exact_dedup import MAX_FILTER_BYTES, find_exact_duplicates
from newsflow.llm.link_counts import with_link_counts
from newsflow.llm.mixing import (
    assign_cyclic_weights,
    sample_copy_counts,
    source_sizes,
    with_source_targets,
    word_count,
)
from newsflow.llm.near_dedup import find_near_duplicates
from newsflow.llm.packing import plan_sequences
from newsflow.llm.segmentation import count_words
from newsflow.llm.site_templates import extract_main_text
from newsflow.llm.tables import read_table
from newsflow.llm.token_counts import count_tokens
from newsflow.llm.token_records import read_token_records, write_token_records
from newsflow.llm.tokenization import Tokenizer
from newsflow.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from newsflow.llm.urls import Rule, extract_host, classify_urls, label_by_keywords
from newsflow.llm.vector_codes import QuantisationConfig, compress_vectors
from newsflow.llm.warc import base32_sha1, read_warc, write_warc
from newsflow.operators.joins import lookup_join
from newsflow.runtime import materialize, output_folder

__all__ = [
    "archive_pages",
    "benchmark_leaks",
    "exact_copies",
    "export_token_records",
    "main_texts",
    "near_copies",
    "packed_pieces",
    "source_mix",
    "token_alignment",
    "token_counts",
    "toxicity_scores",
    "url_verdicts",
    "vector_codes",
]

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Keywords that indicate gambling, adult, pill-selling, advertising and spam sites.
BLOCKLIST_WORDS = tuple(
    "casino poker bets betting jackpot adult porn xxx escort pills viagra ads spam warez".split()
)
# Words that are common in URLs but not in prose.
_URL_WORDS = tuple(
    "www com net org edu gov info biz example blog forum shop index html php".split()
)


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Write the documents' token ids as checksummed records with an offset index, and verify them.

    Writes ``token_records``, then reads it back and returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    path = f"{output_folder(spark, out_dir)}/token_records"
    write_token_records(
        read_table(spark, data_dir, "documents"), path, Tokenizer(tokenizer), end_id
    )
    return read_token_records(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        documents, train_toxicity_model(documents, data_dir, training)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def train_toxicity_model(
    documents: DataFrame, data_dir: str, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` using the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
        training,
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Sequence[str]] = URL_RULES,
    unwanted_words: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Allow or block each page's URL, either by rule or by similarity to URLs that contain a blocklisted word.

    URLs are segmented using a vocabulary built from page titles, hyphenated hostnames and the keyword lists. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` (space-separated) and ``log_odds``.
    """
    pages = read_table(spark, data_dir, "pages")
    title = regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    hyphenated = F.filter(
        split(extract_host("url"), r"\."), lambda label: label.contains("-")
    )
    keywords = spark.range(1, numPartitions=1).select(
        lit(" ".join([*_URL_WORDS, *unwanted_words]))
    )
    unigrams = count_words(
        pages.select(concat_ws(" ", title, hyphenated)).union(keywords)
    )
    labels = label_by_keywords("url", unwanted_words)
    classified = classify_urls(
        pages.select("page_id", "url"),
        unigrams,
        labels,
        [Rule(*rule) for rule in rules],
    )
    return classified.drop("url").withColumn("words", array_join("words", " "))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Plan sequence packing by assigning each document chunk to a training sequence and offset.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    return plan_sequences(
        read_table(spark, data_dir, "documents"), Tokenizer(tokenizer), end_id, capacity
    )


def exact_copies(
    spark: SparkSession, data_dir: str, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalization, and choose one per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), max_filter_bytes
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files, storing duplicate payloads as revisit records, and verify them.

    Writes ``warc``, with records timestamped at the current time. Returns the result of :func:`verify_archives`.
    """
    now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    path = f"{output_folder(spark, out_dir)}/warc"
    write_warc(
        build_page_records(
            read_table(spark, data_dir, "pages"), now, min_revisit_bytes
        ),
        path,
    )
    return verify_archives(spark, path)


def verify_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one row per capture, recomputing each payload's size and digest.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (taken from the original for a revisit),
    ``record_type``, ``refers_to`` (the original's ``page_id``) and ``n_records`` in the capture.
    """
    records = read_warc(spark, path).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        extract_page_id().alias("page_id"),
        expr("bigint(length(payload)) AS bytes"),
        when(col("record_type") == "response", base32_sha1("payload")).alias("digest"),
    )
    return resolve_revisits(assemble_captures(records)).selectExpr(
        "array_min(metadata.page_id) AS page_id",
        "coalesce(original.response, response).bytes AS payload_bytes",
        "coalesce(original.response, response).digest AS payload_digest",
        "response.record_type",
        "array_min(original.metadata.page_id) AS refers_to",
        "int(request IS NOT NULL) + int(response IS NOT NULL) + size(metadata) AS n_records",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site template boilerplate.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_subtrees``.
    """
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count the tokens in every document, and flag documents that exceed the context length ``limit``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Tokenizer(tokenizer)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Measure benchmark contamination in every document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the leaked items' ids, sorted as
    strings and joined by commas) and ``contaminated``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark"), matching
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns ``doc_id``, ``class_id``, ``n_links`` and ``kept``, which flags the first document of each cluster.
    """
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"), join)
    return clusters.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id <=> class_id AS kept"
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    a: str = "byte_bpe_50k.json",
    b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align every document's tokens across two tokenizers, and measure how frequent its links are in the corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``,
    the digest of the serialized groups, which is empty for a document without tokens.
    """
    tokenizers = (Tokenizer(name, plain_specials=True) for name in (a, b))
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        *tokenizers,
        details=["groups", "id_pairs"],
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    base_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    counted = with_link_counts(
        aligned.select(*base_columns, digest.alias("groups_sha256"), "id_pairs")
    )
    return counted.select(*base_columns, "n_best", "count_sum", "groups_sha256")


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    quantisation: QuantisationConfig = QuantisationConfig(),
) -> DataFrame:
    """Product-quantise every valid vector in ``embeddings`` to one byte per subvector, and measure the error.

    Returns ``vec_id``, ``code`` (in hex), ``error``, ``label_error`` (the total error per label, with null labels as
    one group) and ``codebooks_sha256``, the digest of all codebook values joined by commas.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", struct("label").alias("kind")
    )
    codes, codebooks = compress_vectors(vectors, quantisation)
    codes = materialize(codes)
    label_errors = codes.groupBy("kind").agg(expr("sum(error) AS label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return lookup_join(codes, label_errors, "kind", "vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a data mix sized at ``share`` of the corpus word count, cycling ``weights`` over the sources in name order.

    When a source's target is not a whole number of epochs, the odds of sampling an extra copy grow with the logarithm
    of the document's length, so short fragments are repeated least. Returns ``doc_id``, the word counts ``size``,
    ``source_size``, ``target`` and ``taken``, and the number of ``copies``.
    """
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    targets = with_source_targets(
        assign_cyclic_weights(source_sizes(doc_sizes), weights), share, max_repeats
    )
    sampled = sample_copy_counts(doc_sizes, targets, log2(col("size") + 1), seed)
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def _is_held_out() -> Column:
    return expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)")
