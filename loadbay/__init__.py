"""Spark jobs that transform search results, images, text and JSON feeds into validated tables and files."""

__version__ = "0.1.0"
