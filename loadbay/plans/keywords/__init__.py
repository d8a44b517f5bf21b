"""Keyword table maintenance: search selection, refresh scheduling and slice assignment."""
