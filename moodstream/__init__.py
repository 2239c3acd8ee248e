"""Batch and streaming sentiment analytics for a feed of social posts, built on Apache Spark."""

__version__ = "0.1.0"
