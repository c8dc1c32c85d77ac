"""Model training: a text classifier and a regression on embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_pop,
)

from newsflow.functions.text import tokens
from newsflow.models.token_tables import BIAS_TOKEN, rank_labels
from newsflow.runtime import materialize

# One in this many texts is held out to calibrate the classifier's probabilities.
_CALIBRATION_SPLIT_MODULUS = 5
_TEMPERATURES = tuple(2 ** (step / 2) for step in range(13))
# The ridge penalty on standardised features.
_RIDGE_PENALTY = 1.5

MIN_OCCURRENCES = 2
CLIP_FRACTION = 0.2


def fit_text_classifier(
    examples: DataFrame,
    labels: Sequence[str],
    model_name: str,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Train a model to predict ``label`` from ``text`` and return its weights table for a ``TokenClassifier``.

    The model is multinomial naive Bayes, so training is a single count aggregation. Naive Bayes is overconfident
    on long texts, so the weights fitted on all examples are divided by a temperature tuned on a train/holdout
    split. Temperature scaling leaves the predicted labels unchanged but makes scores usable as probabilities.
    Tokens that occur fewer than ``min_occurrences`` times are dropped; 1 keeps them all.
    """
    if not labels:
        raise ValueError("A classifier needs at least one label to choose from.")
    examples = examples.selectExpr(
        "*", f"pmod(xxhash64(text), {_CALIBRATION_SPLIT_MODULUS}) = 0 AS held_out"
    )
    token_rows = examples.select(
        "label",
        "held_out",
        explode(array_append(tokens("text"), BIAS_TOKEN)).alias("token"),
    )
    label_conditions = [col("label") == label for label in labels]
    # Add an unlabelled bias token so that priors exist even when there are no examples.
    counts = materialize(
        token_rows.union(
            examples.sparkSession.range(1).select(
                lit(None), lit(False), lit(BIAS_TOKEN)
            )
        )
        .groupBy("token")
        .agg(
            array([count_if(condition) for condition in label_conditions]).alias(
                "overall"
            ),
            array(
                [
                    count_if(condition & ~col("held_out"))
                    for condition in label_conditions
                ]
            ).alias("trial"),
        )
    )
    train_weights, full_weights = (
        _log_likelihoods(counts, count_col, labels, min_occurrences)
        for count_col in ("trial", "overall")
    )
    temperature = _calibrate_temperature(examples.filter("held_out"), train_weights)
    return full_weights.select(
        lit(model_name).alias("model"),
        "label",
        "token",
        expr(f"weight / {temperature}D AS weight"),
    )


def fit_vector_regression(
    examples: DataFrame, target_col: str, clip_fraction: float = CLIP_FRACTION
) -> LinearRegressionModel | None:
    """Fit a ridge regression of ``target_col`` on ``embedding`` in one pass over the vectors.

    The target is winsorised by ``clip_fraction`` in each tail; 0 disables clipping. Market changes scale with the
    share price, so a few high-priced stocks would otherwise dominate the fit. Returns ``None`` without examples.
    """
    bounds = examples.agg(
        percentile_approx(target_col, [float(clip_fraction), 1.0 - clip_fraction])
    ).first()[0]
    if bounds is None:
        return None
    low, high = map(lit, bounds)
    clipped = _with_features(examples).select(
        "features", greatest(least(target_col, high), low).alias("label")
    )
    # MLlib measures the penalty in units of the label.
    penalty = _RIDGE_PENALTY * clipped.agg(stddev_pop("label")).first()[0]
    return LinearRegression(regParam=penalty, solver="normal").fit(clipped)


def predict_from_vectors(rows: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add the model's ``prediction`` for each ``embedding``."""
    return model.transform(_with_features(rows)).drop("features")


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(col("embedding")))


def _log_likelihoods(
    counts: DataFrame, count_col: str, labels: Sequence[str], min_occurrences: int
) -> DataFrame:
    """Compute Laplace-smoothed token log probabilities and log priors from the per-label counts in ``count_col``."""
    is_bias = f"token = '{BIAS_TOKEN}'"
    vocabulary = counts.filter(
        f"{is_bias} OR aggregate({count_col}, 0L, (total, n) -> total + n) >= {min_occurrences:d}"
    )
    sums_sql = ", ".join(
        f"sum({count_col}[{label_index}] + 1)" for label_index in range(len(labels))
    )
    totals = (
        vocabulary.filter(f"NOT {is_bias}").selectExpr(f"array({sums_sql})").scalar()
    )
    return (
        vocabulary.withColumns({"labels": lit(list(labels)), "totals": totals})
        .selectExpr("*", f"posexplode({count_col}) AS (number, seen)")
        .selectExpr(
            "labels[number] AS label",
            "token",
            f"ln((seen + 1) / if({is_bias}, 1, totals[number])) AS weight",
        )
    )


def _calibrate_temperature(held_out: DataFrame, weights: DataFrame) -> float:
    texts = held_out.selectExpr("news_id", "label AS truth", "text")
    scored = rank_labels(texts, ["news_id", "truth"], weights)
    # Squared error is bounded, so unlike log loss it is not dominated by a few very long texts.
    softmax_denominator = "aggregate(labels, 0D, (total, item) -> total + exp((labels[0].cost - item.cost) / temperature))"
    errors = (
        scored.withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .groupBy("temperature")
        .agg(
            expr(
                f"round(avg(pow(1 / {softmax_denominator} - int(labels[0].label = truth), 2)), 9) AS error"
            )
        )
    )
    best = errors.orderBy("error", "temperature").first()
    return best["temperature"] if best else 1.0
