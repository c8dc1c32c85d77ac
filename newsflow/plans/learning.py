"""Jobs that train models on earlier articles and evaluate them on later ones.

Each job saves its ``model``, scores with the saved copy, and writes its ``predictions`` and one row of
``metrics``. Dates are UTC. When the target is a market metric, training data ends one horizon before
``score_from``, so that test-period prices cannot leak into training labels. The options
``least_occurrences`` and ``clipped_share`` are documented in :mod:`newsflow.operators.learning`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsflow.models.token_tables import TokenClassifier
from newsflow.operators import learning, ranking, sentiment
from newsflow.operators.cleaning import LengthCap
from newsflow.operators.market import MarketWindow, with_news_date
from newsflow.plans.inputs import (
    DEFAULT_SAVED_MODEL,
    read_dated_articles,
    read_labelled_articles,
    read_labelled_vectors,
    read_saved_predictions,
)
from newsflow.runtime import (
    collect_distinct_values,
    materialize,
    output_folder,
    repartition_if_small,
)
from newsflow.sources.tables import read_table, save_table


def learn_sign_from_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
    least_occurrences: int = learning.MIN_OCCURRENCES,
) -> DataFrame:
    """Train a market sign classifier on title and body, predict ``p_fall`` for later articles, and report AUC."""
    out_dir = output_folder(spark, out_dir)
    labelled = with_news_date(read_labelled_articles(spark, data_dir, window, cap))
    texts = materialize(
        labelled.selectExpr(
            "news_id", "news_date", "sign", "concat_ws(' ', title, body) AS text"
        )
    )
    train_df, test_df = _split(texts, score_from, window.horizon_days)
    examples = train_df.filter("sign IS NOT NULL").selectExpr(
        "news_id", "string(sign) AS label", "text"
    )

    p_fall_sql = "if(prediction.label = '1', prediction.score, 1 - prediction.score)"
    scored = _train_and_classify(
        examples, ["0", "1"], least_occurrences, test_df, out_dir
    ).selectExpr(
        "news_id",
        "sign",
        f"{p_fall_sql} AS p_fall",
        "int(p_fall >= 0.5) AS predicted_sign",
    )
    predictions = save_table(scored, f"{out_dir}/predictions")
    labelled_predictions = predictions.filter("sign IS NOT NULL")
    save_table(
        ranking.roc_auc_by_group(labelled_predictions, [], "p_fall", "sign = 1"),
        f"{out_dir}/metrics",
    )
    return predictions


def learn_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
    teacher: str = DEFAULT_SAVED_MODEL,
    least_occurrences: int = learning.MIN_OCCURRENCES,
) -> DataFrame:
    """Distil a lightweight classifier from an expensive ``teacher``'s saved body labels and report their agreement."""
    out_dir = output_folder(spark, out_dir)
    model_labels = read_table(spark, data_dir, "model_labels").filter(
        col("model") == teacher
    )
    teacher_predictions = sentiment.body_predictions(
        read_saved_predictions(spark, data_dir, teacher)
    )
    targets = sentiment.with_polarity(teacher_predictions, model_labels).selectExpr(
        "news_id", "label AS teacher_label"
    )
    bodies = (
        read_dated_articles(spark, data_dir)
        .filter("body IS NOT NULL")
        .selectExpr("news_id", "news_date", "body AS text")
    )
    train_df, test_df = _split(
        materialize(
            repartition_if_small(bodies, "news_id").join(targets, "news_id", "left")
        ),
        score_from,
        0,
    )
    examples = train_df.filter("teacher_label IS NOT NULL").selectExpr(
        "news_id", "teacher_label AS label", "text"
    )

    scored = _train_and_classify(
        examples,
        collect_distinct_values(model_labels, "label"),
        least_occurrences,
        test_df,
        out_dir,
    )
    predictions = save_table(
        scored.select("news_id", "teacher_label", "prediction.*"),
        f"{out_dir}/predictions",
    )
    save_table(
        predictions.selectExpr("avg(int(label = teacher_label)) AS agreement"),
        f"{out_dir}/metrics",
    )
    return predictions


def learn_change_from_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
    window: MarketWindow = MarketWindow(),
    cap: LengthCap = LengthCap(),
    clipped_share: float = learning.CLIP_FRACTION,
) -> DataFrame:
    """Predict later articles' market change from their body embeddings and report the rank correlation.

    If there are no training examples, no model is saved and every prediction is 0.
    """
    out_dir = output_folder(spark, out_dir)
    vectors = read_labelled_vectors(
        spark, data_dir, window, cap, "time", "market_change", field="body"
    )
    train_df, test_df = _split(with_news_date(vectors), score_from, window.horizon_days)
    model = learning.fit_vector_regression(
        train_df.filter("market_change IS NOT NULL"), "market_change", clipped_share
    )
    if model is None:
        scored = test_df.withColumn("prediction", lit(0.0))
    else:
        model.write().overwrite().save(f"{out_dir}/model")
        scored = learning.predict_from_vectors(
            test_df, LinearRegressionModel.load(f"{out_dir}/model")
        )

    estimates = scored.selectExpr(
        "news_id", "market_change", "prediction AS predicted_change"
    )
    predictions = save_table(estimates, f"{out_dir}/predictions")
    save_table(
        ranking.rank_correlation(predictions, "market_change", "predicted_change"),
        f"{out_dir}/metrics",
    )
    return predictions


def _split(
    df: DataFrame, score_from: str, gap_days: int
) -> tuple[DataFrame, DataFrame]:
    test_start = date.fromisoformat(score_from)
    news_date = col("news_date")
    return df.filter(news_date < test_start - timedelta(days=gap_days)), df.filter(
        news_date >= test_start
    )


def _train_and_classify(
    examples: DataFrame,
    labels: list[str],
    min_occurrences: int,
    test_df: DataFrame,
    out_dir: str,
) -> DataFrame:
    weights = save_table(
        learning.fit_text_classifier(examples, labels, "learned", min_occurrences),
        f"{out_dir}/model",
    )
    return TokenClassifier(weights, "learned").classify(test_df, "text", "prediction")
