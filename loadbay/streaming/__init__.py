"""Incremental jobs built on Structured Streaming.

Each job takes a streaming DataFrame, processes all available data and returns; the next call with the
same checkpoint resumes from there. No job uses a watermark, so late-arriving rows are never dropped.
"""
