"""Jobs that classify article sentiment and evaluate predictions across models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsflow.functions.text import TEXT_FIELDS
from newsflow.functions.vectors import cosine
from newsflow.models import Classifier
from newsflow.models.checkpoints import CheckpointClassifier
from newsflow.operators import inference, sentiment
from newsflow.operators.cleaning import LengthCap, drop_incomplete, filter_within_cap
from newsflow.operators.market import MarketWindow
from newsflow.operators.ranking import exact_medians
from newsflow.plans.inputs import (
    DEFAULT_MODEL,
    DEFAULT_SAVED_MODEL,
    load_classifier,
    read_labelled_articles,
    read_saved_predictions,
    read_vectors,
)
from newsflow.runtime import (
    collect_distinct_values,
    materialize,
    output_folder,
    repartition_if_small,
)
from newsflow.sources.tables import read_articles, read_table, save_table


def classify_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | Classifier = DEFAULT_MODEL,
) -> DataFrame:
    """Predict a sentiment label and its probability for every title and body. Null text yields null predictions.

    In the saved ``predictions`` table, the prediction columns are suffixed with the model name.
    """
    classifier = load_classifier(spark, data_dir, model)
    suffix = inference.model_suffix(classifier.name)
    texts = repartition_if_small(
        read_articles(spark, data_dir).select("news_id", *TEXT_FIELDS), "news_id"
    )
    predictions = inference.classify_articles(texts, classifier, suffix).drop(
        *TEXT_FIELDS
    )
    saved_df = save_table(predictions, f"{output_folder(spark, out_dir)}/predictions")
    return saved_df.toDF(
        "news_id", *(name.removesuffix(suffix) for name in saved_df.columns[1:])
    )


def classify_with_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    checkpoint: str,
    batch_size: int = 32,
) -> DataFrame:
    """Run :func:`classify_news` with the pretrained transformer in the ``checkpoint`` directory."""
    classifier = CheckpointClassifier(spark, checkpoint, batch_size=batch_size)
    return classify_news(spark, data_dir, out_dir, model=classifier)


def classify_multi_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str | Classifier] | None = None,
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Score valid articles with multiple models in one scan, defaulting to all models in ``classifier_weights``.

    Writes ``predictions`` in wide format, with a label and a score column per model and field.
    Returns the same predictions in long format.
    """
    if models is None:
        models = collect_distinct_values(
            read_table(spark, data_dir, "classifier_weights"), "model"
        )
    classifiers = [load_classifier(spark, data_dir, model) for model in models]
    if not classifiers or len({classifier.name for classifier in classifiers}) < len(
        classifiers
    ):
        raise ValueError("Give at least one model, and no two with the same name.")
    valid_df = filter_within_cap(drop_incomplete(read_articles(spark, data_dir)), cap)
    wide_df = inference.classify_with_all(
        repartition_if_small(valid_df.select("news_id", *TEXT_FIELDS), "news_id"),
        classifiers,
    )
    saved_df = save_table(
        wide_df.drop(*TEXT_FIELDS), f"{output_folder(spark, out_dir)}/predictions"
    )
    return inference.unpivot_models(
        saved_df, {clf.name: inference.model_suffix(clf.name) for clf in classifiers}
    )


def split_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse predictions stored as text into label and score columns. Malformed values yield ``error``."""
    return inference.split_predictions(
        read_saved_predictions(spark, data_dir).distinct()
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labels that each model predicted for known articles, in order of first appearance."""
    article_times = read_articles(spark, data_dir).select("news_id", "time")
    return sentiment.code_labels(
        _read_predictions(spark, data_dir).join(article_times, "news_id")
    )


def label_sign_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Compute rise and fall counts and the mean and exact median market change per model, field and label."""
    keys = ["model", "field", "label"]
    outcomes = read_labelled_articles(spark, data_dir, window, cap).select(
        "news_id", "sign", "market_change"
    )
    labelled_predictions = materialize(
        _read_predictions(spark, data_dir).drop("score").join(outcomes, "news_id")
    )
    counts = labelled_predictions.groupBy(*keys).agg(
        expr("count_if(sign = 0) AS rises"),
        expr("count_if(sign = 1) AS falls"),
        expr("count_if(sign IS NULL) AS unlabelled"),
        expr("avg(market_change) AS mean_change"),
    )
    medians = exact_medians(
        labelled_predictions, keys, "market_change"
    ).withColumnRenamed("median", "median_change")
    return counts.join(medians, keys, "left")


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Evaluate how well sentiment predicts the market sign per model and field, using accuracy, MCC and AUC."""
    return sentiment.market_skill(
        _read_polarities_with_market_sign(spark, data_dir, window, cap)
    )


def confidence_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
) -> DataFrame:
    """Compute each model's accuracy in ten equal-width score bins, to help choose a score threshold."""
    return sentiment.calibration(
        _read_polarities_with_market_sign(spark, data_dir, window, cap)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between models. Labels are compared by polarity because label sets differ."""
    return sentiment.pairwise_agreement(_read_polarities(spark, data_dir))


def title_body_consistency(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_SAVED_MODEL
) -> DataFrame:
    """Compute the cosine similarity of each article's title and body embeddings, and flag conflicting sentiment."""
    titles = read_vectors(spark, data_dir, "title").selectExpr(
        "news_id", "embedding AS title"
    )
    bodies = read_vectors(spark, data_dir, "body").selectExpr(
        "news_id", "embedding AS body"
    )
    # Force a sort-merge join: Spark underestimates the size of vectors and would otherwise broadcast one side.
    embedding_pairs = titles.join(bodies.hint("merge"), "news_id")
    similarities = embedding_pairs.select(
        "news_id", cosine("title", "body").alias("similarity")
    )
    polarity_aggs = (
        expr(f"max(polarity) FILTER (WHERE field = '{field}') AS {field}_polarity")
        for field in TEXT_FIELDS
    )
    polarities = (
        _read_polarities(spark, data_dir, model).groupBy("news_id").agg(*polarity_aggs)
    )
    return similarities.join(polarities, "news_id", "left").selectExpr(
        "*", "title_polarity * body_polarity = -1 AS conflict"
    )


def _read_predictions(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    return sentiment.field_predictions(read_saved_predictions(spark, data_dir, model))


def _read_polarities(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    return sentiment.with_polarity(
        _read_predictions(spark, data_dir, model),
        read_table(spark, data_dir, "model_labels"),
    )


def _read_polarities_with_market_sign(
    spark: SparkSession, data_dir: str, window: MarketWindow, cap: LengthCap
) -> DataFrame:
    signs = (
        read_labelled_articles(spark, data_dir, window, cap)
        .filter("sign IS NOT NULL")
        .select("news_id", "sign")
    )
    return _read_polarities(spark, data_dir).join(signs, "news_id")
