"""Spark jobs for web-crawl analytics, key/item co-occurrence and training corpora."""

__version__ = "0.1.0"
