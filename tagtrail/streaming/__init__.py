"""Structured Streaming versions of the log enrichment, keyword and event reports."""
