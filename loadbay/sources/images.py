"""Image stores backed by a directory of files or a table with ``filename`` and ``content`` columns."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.operators.manifest import join_blobs
from loadbay.operators.skew import lookup_join, ensure_parallelism
from loadbay.sources.files import with_content, with_size


class ImageStore(Protocol):
    def existing(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``filename`` exists in the store, without reading image content."""

    def attach(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``filename`` exists in the store and add the image ``content``."""


@dataclass(frozen=True)
class ImageFolder:
    root: str

    def existing(self, df: DataFrame) -> DataFrame:
        return self._sized(df).drop("n_bytes")

    def attach(self, df: DataFrame) -> DataFrame:
        return with_content(self._sized(df), self.root).drop("n_bytes")

    def _sized(self, df: DataFrame) -> DataFrame:
        return with_size(df, self.root).filter(col("n_bytes").isNotNull())


@dataclass(frozen=True)
class ImageTable:
    blobs: DataFrame

    def existing(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.blobs.select("filename"), ["filename"], "left_semi")

    def attach(self, df: DataFrame) -> DataFrame:
        return join_blobs(
            df, ensure_parallelism(self.blobs.select("filename", "content"))
        )
