"""Sentiment classifiers and text encoders. Jobs accept any object that implements the corresponding protocol."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Classifier(Protocol):
    """Predicts the most likely label for a text."""

    name: str

    def classify(self, rows: DataFrame, text: str, output: str) -> DataFrame:
        """Add column ``output``, a struct of ``label`` and its probability ``score``, or null if ``text`` is null."""

    def fingerprint(self) -> str:
        """Return a string that changes whenever the model changes."""


class Encoder(Protocol):
    """Encodes a text as a unit vector, or as a zero vector if it has no tokens."""

    def embed(self, rows: DataFrame, text: str) -> DataFrame:
        """Add ``n_tokens`` and ``embedding`` for the non-null texts in column ``text``."""

    def fingerprint(self) -> str:
        """Return a string that changes whenever the model changes."""
