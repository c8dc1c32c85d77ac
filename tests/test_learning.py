from __future__ import annotations

import numpy as np
import pytest

from newsflow import plans
from newsflow.operators.learning import fit_text_classifier
from tests.support import as_pandas, collect_sorted_rows, run_job_sql, utc


def read_metric(spark, out_dir) -> float:
    return spark.read.parquet(f"{out_dir}/metrics").first()[0]


def test_learns_market_direction_from_text(spark, data_dir, out_dir):
    scored = as_pandas(plans.learn_sign_from_text(spark, data_dir, out_dir))
    labelled = run_job_sql(data_dir, "label_news").to_pandas()
    assert sorted(scored["news_id"]) == sorted(
        labelled["news_id"][labelled["time"] >= utc("2025-01-01 00:00:00")]
    )
    assert (
        scored["p_fall"].between(0, 1).all()
        and (scored["predicted_sign"] == (scored["p_fall"] >= 0.5)).all()
    )

    fall_scores, rise_scores = (
        scored["p_fall"][scored["sign"] == sign].to_numpy() for sign in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(fall_scores, rise_scores)).mean() + 1) / 2
    assert auc >= 0.62 and read_metric(spark, out_dir) == pytest.approx(auc)
    assert ((scored["p_fall"] - scored["sign"]) ** 2).mean() < scored["sign"].var(
        ddof=0
    )


def test_learns_market_change_from_embeddings(spark, data_dir, out_dir):
    scored = as_pandas(plans.learn_change_from_embeddings(spark, data_dir, out_dir))
    assert np.isfinite(scored["predicted_change"]).all()
    correlation = scored.dropna().rank().corr().loc["market_change", "predicted_change"]
    assert correlation >= 0.2 and read_metric(spark, out_dir) == pytest.approx(
        correlation
    )


def test_distilled_classifier_agrees_with_teacher(spark, data_dir, out_dir):
    scored = as_pandas(plans.learn_sentiment_classifier(spark, data_dir, out_dir))
    assert (
        set(scored["label"]) == {"negative", "neutral", "positive"}
        and scored["score"].between(1 / 3, 1).all()
    )
    teacher_labelled = scored.dropna()
    agreement = (teacher_labelled["label"] == teacher_labelled["teacher_label"]).mean()
    assert agreement >= 0.75 and read_metric(spark, out_dir) == pytest.approx(agreement)
    assert teacher_labelled["score"].mean() == pytest.approx(agreement, abs=0.1)


def test_naive_bayes_weights_are_scaled_log_frequencies(spark):
    train_df = spark.createDataFrame(
        [(1, "a", "x x y once"), (2, "b", "y")],
        "news_id int, label string, text string",
    )
    weights = collect_sorted_rows(
        fit_text_classifier(train_df, ["a", "b", "c"], "m"), "label", "token", "weight"
    )
    expected = np.log([2, 3 / 5, 2 / 5, 2, 1 / 3, 2 / 3, 1, 1 / 2, 1 / 2])
    assert [row[:2] for row in weights] == [
        (label, token) for label in "abc" for token in ("[CLS]", "x", "y")
    ]
    np.testing.assert_allclose(
        [row[2] / weights[0][2] for row in weights], expected / expected[0]
    )


def test_holdout_labels_do_not_leak_into_training(spark, tables):
    def train_and_score(holdout_label):
        articles = [
            ("2024-12-31", "gain gain", "positive"),
            ("2024-12-31", "loss loss", "negative"),
        ] * 3
        articles += [("2025-01-01", "gain", holdout_label)] * 20
        news = [
            (n, "X", utc(f"{day} 00:00:00"), None, body)
            for n, (day, body, _) in enumerate(articles)
        ]
        saved_predictions = [
            (n, "ext/fin-large", None, repr({"label": row[2], "score": 1}))
            for n, row in enumerate(articles)
        ]
        scored_df = plans.learn_sentiment_classifier(
            spark, tables(news=news, saved_predictions=saved_predictions)
        )
        return set(collect_sorted_rows(scored_df, "label", "score"))

    [(label, _)] = baseline = train_and_score("positive")
    assert label == "positive" and train_and_score("negative") == baseline


@pytest.mark.parametrize(
    "score_from", ["2025-01-01", "2000-01-01"], ids=["awkward_rows", "no_examples"]
)
@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (plans.learn_sign_from_text, "p_fall"),
        (plans.learn_change_from_embeddings, "predicted_change"),
        (plans.learn_sentiment_classifier, "score"),
    ],
)
def test_holdout_articles_get_finite_predictions(
    spark, awkward_dir, job, estimate, score_from
):
    scored = as_pandas(job(spark, awkward_dir, score_from=score_from))
    assert (
        len(scored) > 0
        and scored["news_id"].is_unique
        and np.isfinite(scored[estimate]).all()
    )
