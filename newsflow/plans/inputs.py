"""Input table readers and model loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsflow.functions.text import Names, matches_names
from newsflow.models import Classifier, Encoder
from newsflow.models.checkpoints import CheckpointClassifier, CheckpointEncoder
from newsflow.models.token_tables import TokenClassifier, TokenEncoder
from newsflow.operators.cleaning import LengthCap
from newsflow.operators.joins import join_to_vectors
from newsflow.operators.labelling import label_articles
from newsflow.operators.market import (
    SESSION_KEYS,
    MarketWindow,
    build_day_lookup,
    prepare_sessions,
    with_news_date,
)
from newsflow.operators.prices import trading_sessions
from newsflow.sources import files
from newsflow.sources.stages import StageStore
from newsflow.sources.tables import read_articles, read_table

DEFAULT_MODEL = "local/fin-base"
# The external model whose saved predictions cover the most articles.
DEFAULT_SAVED_MODEL = "ext/fin-large"

_CHECKPOINT_PREFIX = "checkpoint:"
_BYTES_PER_BUCKET = 128 << 20
_LEAST_BUCKETS, _MOST_BUCKETS = 8, 100_000


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trading sessions, with one finite close per ticker and date."""
    return trading_sessions(read_table(spark, data_dir, "prices"))


def read_price_table(
    spark: SparkSession, data_dir: str, stage_dir: str, benchmark: str
) -> DataFrame:
    """Read the prepared ``sessions`` table in ``stage_dir``, which is bucketed to join by day without a shuffle.

    The table is built on first use and rebuilt when the price files or ``benchmark`` change. Otherwise the price
    files are only listed, not scanned.
    """
    file_metadata = files.list_file_metadata(spark, f"{data_dir}/prices.parquet")
    n_buckets = min(
        _LEAST_BUCKETS + sum(size for _, size, _ in file_metadata) // _BYTES_PER_BUCKET,
        _MOST_BUCKETS,
    )

    def build_sessions() -> DataFrame:
        return prepare_sessions(read_sessions(spark, data_dir), benchmark)

    return StageStore(spark, stage_dir).bucketed(
        "sessions", (file_metadata, benchmark), build_sessions, SESSION_KEYS, n_buckets
    )


def read_dated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles with a non-null ``time`` and add ``news_date``."""
    return with_news_date(read_articles(spark, data_dir).filter("time IS NOT NULL"))


def read_labelled_articles(
    spark: SparkSession, data_dir: str, window: MarketWindow, cap: LengthCap
) -> DataFrame:
    """Read valid articles with their market change, sign and text lengths."""
    articles = read_articles(spark, data_dir)
    return label_articles(
        articles,
        build_day_lookup(articles, read_sessions(spark, data_dir), window),
        cap,
    ).kept


def read_vectors(
    spark: SparkSession, data_dir: str, field: str | None = None
) -> DataFrame:
    """Read saved vectors as ``news_id``, ``field`` and ``embedding``, optionally filtered to one field."""
    vectors = read_table(spark, data_dir, "saved_embeddings").drop("ticker")
    return vectors if field is None else vectors.filter(col("field") == field)


def read_article_vectors(
    articles: DataFrame, data_dir: str, field: str | None = None
) -> DataFrame:
    """Join the saved vectors to ``articles``, which should have only a few narrow columns.

    The articles are materialized first because fitting scans its input several times. Their row count also determines
    which side to broadcast; Spark's size estimate treats a vector as a single number and picks the wrong side. If the
    articles are too large to broadcast, the vectors are shuffled once, without a sort, and the result is materialized too.
    """
    return join_to_vectors(
        read_vectors(articles.sparkSession, data_dir, field),
        articles,
        "news_id",
        store=True,
    )


def read_labelled_vectors(
    spark: SparkSession,
    data_dir: str,
    window: MarketWindow,
    cap: LengthCap,
    *columns: str,
    field: str | None = None,
) -> DataFrame:
    """Read the saved vectors of valid articles, with the selected ``columns`` from :func:`read_labelled_articles`."""
    return read_article_vectors(
        read_labelled_articles(spark, data_dir, window, cap).select(
            "news_id", *columns
        ),
        data_dir,
        field,
    )


def read_saved_predictions(
    spark: SparkSession, data_dir: str, models: Names = None
) -> DataFrame:
    """Read unparsed predictions, optionally filtered to one or more ``models``."""
    return read_table(spark, data_dir, "saved_predictions").filter(
        matches_names("model", models)
    )


def load_classifier(
    spark: SparkSession, data_dir: str, model: str | Classifier
) -> Classifier:
    """Resolve a name in ``classifier_weights``, or ``checkpoint:<folder>``. Unknown names raise ``ValueError``."""
    if not isinstance(model, str):
        return model
    if model.startswith(_CHECKPOINT_PREFIX):
        return CheckpointClassifier(spark, model.removeprefix(_CHECKPOINT_PREFIX))
    return TokenClassifier(read_table(spark, data_dir, "classifier_weights"), model)


def load_encoder(
    spark: SparkSession, data_dir: str, encoder: str | Encoder | None
) -> Encoder:
    """Resolve ``checkpoint:<folder>``, defaulting to a token encoder backed by the ``encoder_vocab`` table."""
    if encoder is None:
        return TokenEncoder(read_table(spark, data_dir, "encoder_vocab"))
    return (
        CheckpointEncoder(spark, encoder.removeprefix(_CHECKPOINT_PREFIX))
        if isinstance(encoder, str)
        else encoder
    )
