"""Idempotent daily batch jobs, quality gates and skew tools for a data lake on Spark."""

__version__ = "0.1.0"
