"""Readers and writers for tables, text files, directories of binary files and TFRecord shards."""
