"""Structured Streaming jobs: continuous ingest and always-current summaries of arriving reports.

Every job keeps its progress and state in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating input. The ``start_*``
functions return the running ``StreamingQuery`` for continuous use; the query
functions run all available input to completion and return the current result.
"""
