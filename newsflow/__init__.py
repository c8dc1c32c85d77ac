"""Analyze financial news and stock prices with Spark."""

__version__ = "0.1.0"
