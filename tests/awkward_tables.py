"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic.

The data is skewed: one ticker has half of the articles and one story a third. Timestamps include ties and fall on
day, burst and daylight-saving boundaries. Prices include gaps, duplicates, constant runs and invalid closes.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np

from tests.support import EMBEDDING_DIM, WORDS, make_price_bar, utc, write_tables

TICKERS = ["HOT"] * 7 + ["BRK.B", "a/b=c %1", "007", "FLAT", "NOPRICE", "SPY", ""]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    'say "gain", or ""loss""\\',
    "line\r\nbreak\rand\nmore\n",
    "\ufeff#gain\x00loss",
    "\u212a \u0130 caf\u00e9 cafe\u0301 \U0001f600 GAIN",
    "\u682a\u4fa1",
    "\U0001f600" * 1000,
    "x" * 1001,
    "gain " * 600 + "loss " * 3000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "2024-09-01 00:00:00",
    "2024-11-01 19:59:59.999999",
    "2024-11-01 20:00:00",
    "2024-11-03 08:30:00",
    "2024-11-03 09:30:00",
    "2024-11-03 10:30:00.000001",
    "2024-11-04 20:30:00",
    "2024-11-04 21:00:00",
    "2024-12-03 08:30:00",
    "2024-12-24 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-03-09 02:30:00",
]
EDGE_CASE_PREDICTIONS = [
    None,
    "",
    "nan",
    "{'label': 'positive'}",
    "{'label': 'posi",
    "{'label': 'unsure', 'score': 1e0}",
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "[]",
    "null",
    '{"title": "gain"',
    '{"title": "gain"} x',
    "{}",
    '{"title": 7, "body": ["a"]}',
]

_ARTICLE_COUNT = 330
_WEEKDAYS = [
    day
    for day in (date(2024, 10, 1) + timedelta(n) for n in range(105))
    if day.weekday() < 5
]


def write_edge_case_tables(folder: Path, seed: int = 5) -> str:
    rng = np.random.default_rng(seed)
    news = _generate_news(rng)
    return write_tables(
        folder,
        news=news,
        news_feed=_generate_feed(rng, news),
        prices=_generate_prices(rng),
        price_updates=_generate_price_updates(rng),
        saved_predictions=_generate_predictions(rng, news),
        saved_embeddings=_generate_embeddings(rng, news),
        token_states=[
            (row_id, rng.normal(size=(len(mask), 16)).tolist(), mask)
            for row_id, mask in enumerate([[], [0, 0], [1, 1, 0], [0, 1]])
        ],
        run_settings=[
            (1, "HOT", 7, 1000, "body_Length", 2, 4, "local/fin-base"),
            (2, "HOT", 2**31 - 1, 30, "title_Length", 3, 2, "local/fin.base"),
            (3, "BRK.B", 1, 5000, "body_Length", 1, 1, "local/fin-base"),
            (4, "007", 3, 1000, "body_Length", 384, 2, "local/fin-base"),
            (5, "FLAT", 3, 1000, "body_Length", 2, 2**31 - 1, "local/fin-base"),
            (6, "hot", 7, 1000, "body_Length", 2, 4, "local/fin-base"),
            (7, "HOT", 0, -1, "Body_length", 385, 0, "unknown"),
            (8,),
        ],
    )


def _pick(rng, choices):
    return choices[rng.integers(len(choices))]


def _generate_text(rng) -> str | None:
    return (
        _pick(rng, EDGE_CASE_TEXTS)
        if rng.random() < 0.2
        else " ".join(rng.choice(WORDS, rng.integers(2, 9)))
    )


def _generate_news(rng) -> list[tuple]:
    rows = []
    for news_id in (rng.permutation(_ARTICLE_COUNT) - 10).tolist():
        published_at = utc("2024-09-28 00:00:00") + timedelta(
            hours=12 * int(rng.integers(230))
        )
        if rng.random() < 0.25:
            published_at = (timestamp_str := _pick(rng, EDGE_CASE_TIMESTAMPS)) and utc(
                timestamp_str
            )
        texts = (
            ("sign in", "subscribers only")
            if news_id % 3 == 0
            else (_generate_text(rng), _generate_text(rng))
        )
        stored_at = utc("2025-02-01 00:00:00") + timedelta(
            minutes=int(rng.integers(50))
        )
        rows.append((news_id, _pick(rng, TICKERS), published_at, *texts, stored_at))
    return rows


def _generate_feed(rng, news: list[tuple]) -> list[tuple]:
    raw_timestamps = [
        "2025-02-03",
        "2025-02-03T10:00:00Z",
        "2025-02-03 10:00:00.5+05:30",
        "2025-02-30",
        "soon",
        17,
    ]
    rows = []
    for delivery_id in range(120):
        news_id, ticker, _, title, body, _ = (
            news[0] if delivery_id % 3 == 0 else _pick(rng, news[:25])
        )
        payload = {
            "time": _pick(rng, raw_timestamps),
            "title": title,
            "body": _pick(rng, [body, _generate_text(rng)]),
        }
        document = json.dumps(payload)
        change_type = _pick(rng, ["added", "modified", "modified", "removed"])
        if change_type == "removed" or rng.random() < 0.3:
            document = (
                None if change_type == "removed" else _pick(rng, EDGE_CASE_DOCUMENTS)
            )
        changed_at = utc("2025-02-03 00:00:00") + timedelta(hours=int(rng.integers(4)))
        rows.append(
            (
                delivery_id,
                news_id + _pick(rng, [0, 0, 0, 1000]),
                ticker,
                change_type,
                changed_at,
                document,
            )
        )
    return rows + rows[::7]


def _close(rng, mean_price: float) -> float | None:
    invalid_closes = [None, float("nan"), float("inf"), 0.0, -1.0]
    return (
        _pick(rng, invalid_closes)
        if rng.random() < 0.06
        else round(mean_price + rng.normal(0, 4), 2)
    )


def _generate_prices(rng) -> list[tuple]:
    rows = [make_price_bar("SPY", day, _close(rng, 500)) for day in _WEEKDAYS] * 3
    rows += [
        make_price_bar("HOT", day, _close(rng, 40))
        for day in [*_WEEKDAYS, date(2024, 11, 2)]
    ]
    rows += [
        make_price_bar("BRK.B", day, _close(rng, 30))
        for day in _WEEKDAYS[:10] + _WEEKDAYS[45:]
    ]
    rows += [make_price_bar("a/b=c %1", day, _close(rng, 20)) for day in _WEEKDAYS[::3]]
    rows += [make_price_bar("FLAT", day, 5.0, None) for day in _WEEKDAYS]
    return rows + [
        make_price_bar("007", _WEEKDAYS[20], 9.0),
        make_price_bar("NOPRICE", _WEEKDAYS[0], None),
        *rows[::11],
    ]


def _generate_price_updates(rng) -> list[tuple]:
    rows = []
    for update_id in range(30):
        ticker = _pick(rng, ["HOT", "SPY", "FLAT", "NEW"])
        day = _pick(rng, [_WEEKDAYS[12], date(2025, 1, 15)])
        fetched_at = utc("2025-02-03 00:00:00") + timedelta(hours=int(rng.integers(2)))
        close = _pick(rng, [None, 5.0, 5.0, 60.0 + update_id])
        rows.append(
            (
                update_id,
                *make_price_bar(ticker, day, close, _pick(rng, [None, 7])),
                fetched_at,
            )
        )
    return rows + rows[::5]


def _generate_predictions(rng, news: list[tuple]) -> list[tuple]:
    def generate_raw_prediction() -> str | None:
        record = {
            "label": _pick(rng, ["negative", "neutral", "positive"]),
            "score": int(rng.integers(11)) / 10,
        }
        return (
            _pick(rng, EDGE_CASE_PREDICTIONS)
            if rng.random() < 0.15
            else _pick(rng, [repr, json.dumps])(record)
        )

    news_ids = [row[0] for row in news] + [5000]
    rows = [
        (news_id, "ext/fin-large", generate_raw_prediction(), generate_raw_prediction())
        for news_id in news_ids[10:]
    ]
    rows += [
        (news_id, "ext/Other", generate_raw_prediction(), generate_raw_prediction())
        for news_id in news_ids[::2]
    ]
    return rows + rows[::9]


def _generate_embeddings(rng, news: list[tuple]) -> list[tuple]:
    centroids = rng.normal(size=(5, EMBEDDING_DIM)) * np.arange(2, 7)[:, None]
    noise_basis = rng.normal(size=(3, EMBEDDING_DIM))

    def generate_vector(news_id: int) -> np.ndarray:
        raw = (
            centroids[0]
            if news_id % 3 == 0
            else _pick(rng, centroids) + rng.normal(size=3) @ noise_basis
        )
        return np.round(raw / np.linalg.norm(raw) * 128) / 128

    article_keys = [row[:2] for row in news] + [(5000, "ALONE")]
    return [
        (news_id, ticker, field, generate_vector(news_id))
        for news_id, ticker in article_keys
        for field in ("title", "body")
        if news_id == 5000 or rng.random() < 0.9
    ]
