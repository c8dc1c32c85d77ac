"""Structured Streaming jobs.

Each module builds a source-agnostic :class:`~newsflow.streaming.flows.Flow` from streaming DataFrames. The
``stream_*`` jobs exported here backfill those flows from the stored tables.
"""

from newsflow.streaming.bursts import stream_news_bursts
from newsflow.streaming.documents import (
    stream_assign_clusters,
    stream_current_documents,
)
from newsflow.streaming.market import stream_market_change
from newsflow.streaming.sentiment import stream_classify_news, stream_sentiment_windows

__all__ = [
    "stream_assign_clusters",
    "stream_classify_news",
    "stream_current_documents",
    "stream_market_change",
    "stream_news_bursts",
    "stream_sentiment_windows",
]
