"""Hiring signals from job postings: a Bronze, Silver and Gold lakehouse on Apache Spark."""

__version__ = "0.1.0"
