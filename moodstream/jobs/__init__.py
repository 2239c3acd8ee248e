"""Deployable job entry points. Each takes a SparkSession followed by paths and simple settings.

The CLI exposes every job, with one option per parameter. A scheduler can also call them directly.
"""
