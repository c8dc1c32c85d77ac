"""Reader for the corpus tables.

``documents(doc_id, text, source)``, ``labels(doc_id, toxic)``, ``benchmark(item_id, text)``,
``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding, label)``.
Extra columns are allowed, and filters pass them through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``{data_dir}/{name}.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
