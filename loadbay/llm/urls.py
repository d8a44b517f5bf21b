"""URL host and path extraction. Nothing is decoded, and the port stays part of the host."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
