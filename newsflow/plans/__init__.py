"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from newsflow.plans.configured_runs import enrich_configured_runs, run_settings_audit
from newsflow.plans.embeddings import (
    embed_news,
    embed_with_checkpoint,
    embedding_matrix_round_trip,
    pool_token_states,
)
from newsflow.plans.ingestion import (
    dataset_catalog,
    ingest_document_folders,
    ingest_news_documents,
    load_prices,
    price_gap_audit,
    snapshot_raw_news,
)
from newsflow.plans.labelling import (
    article_market_change,
    forward_residuals,
    label_from_price_table,
    label_news,
    long_text_log,
    lookback_sessions,
    market_change_backfill,
    market_change_exchange_day,
    null_log,
    ramp_weighted_change,
    trend_slopes,
    window_sweep,
)
from newsflow.plans.learning import (
    learn_change_from_embeddings,
    learn_sentiment_classifier,
    learn_sign_from_text,
)
from newsflow.plans.market_studies import (
    abnormal_news_volume,
    beta_abnormal_return,
    daily_sentiment_index,
    sentiment_backtest,
    sentiment_event_study,
    sentiment_panel_regression,
    sentiment_return_lags,
    title_word_market_link,
    top_market_moves,
)
from newsflow.plans.sentiment import (
    classify_multi_model,
    classify_news,
    classify_with_checkpoint,
    confidence_calibration,
    label_codes,
    label_sign_crosstab,
    model_agreement,
    model_leaderboard,
    split_saved_predictions,
    title_body_consistency,
)

__all__ = [
    "abnormal_news_volume",
    "article_market_change",
    "beta_abnormal_return",
    "classify_multi_model",
    "classify_news",
    "classify_with_checkpoint",
    "confidence_calibration",
    "daily_sentiment_index",
    "dataset_catalog",
    "embed_news",
    "embed_with_checkpoint",
    "embedding_matrix_round_trip",
    "enrich_configured_runs",
    "forward_residuals",
    "ingest_news_documents",
    "label_codes",
    "label_from_price_table",
    "label_news",
    "label_sign_crosstab",
    "learn_change_from_embeddings",
    "learn_sentiment_classifier",
    "learn_sign_from_text",
    "load_prices",
    "long_text_log",
    "lookback_sessions",
    "market_change_backfill",
    "market_change_exchange_day",
    "model_agreement",
    "model_leaderboard",
    "null_log",
    "pool_token_states",
    "price_gap_audit",
    "ramp_weighted_change",
    "run_settings_audit",
    "sentiment_backtest",
    "sentiment_event_study",
    "sentiment_panel_regression",
    "sentiment_return_lags",
    "snapshot_raw_news",
    "split_saved_predictions",
    "title_body_consistency",
    "title_word_market_link",
    "top_market_moves",
    "trend_slopes",
    "window_sweep",
]
