"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the full output of the previous one. The first four only filter rows, preserving all columns
and values. Null and empty texts are treated as non-toxic and as duplicates of each other, so one of them is packed,
as a single end-of-text token. Duplicate rows are reduced to one, texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm import jobs
from newsflow.llm.decontamination import drop_contaminated
from newsflow.llm.exact_dedup import drop_exact_duplicates
from newsflow.llm.near_dedup import drop_near_duplicates
from newsflow.llm.packing import split_into_pieces, pack_pieces
from newsflow.llm.tables import read_table
from newsflow.llm.tokenization import Tokenizer
from newsflow.llm.toxicity import drop_toxic
from newsflow.runtime import output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace and keeping the first document of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Returns one row per piece, with its sequence position and token ``ids``. Use ``assemble_sequences`` to
    concatenate them.
    """
    pieces = split_into_pieces(
        docs, Tokenizer(jobs.TRAINING_TOKENIZER), jobs.END_ID, jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, jobs.SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet under the stage name and reading it back.

    Existing output is never overwritten: the run fails if ``out_dir`` already contains a stage's output.
    """
    output_path = output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
