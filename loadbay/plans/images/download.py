"""Download the main image of each stored product to the image folder."""

from collections.abc import Mapping
from functools import partial
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, regexp_replace, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.operators.fetch import Connection
from loadbay.runtime import Batches, rows_to_batch, iter_chunks, map_batches, iter_rows
from loadbay.sources.datasets import read_source
from loadbay.sources.storage import (
    NewFolder,
    resolve_uri,
    make_folder,
    qualify_path,
    work_folder,
    write_file,
)
from loadbay.sources.tables import create_or_replace_table

_TIMEOUT_SECONDS = 30
_DOWNLOAD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "n_products": pa.int64(),
        "status": pa.string(),
        "filename": pa.string(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)


class ImageClient(Protocol):
    def get(self, url: str) -> bytes | None:
        """Return the content at ``url``, or None if it is not found."""


class WebClient:
    """Image client that only accepts HTTP and HTTPS URLs."""

    def __init__(self, settings: Mapping[str, Any]):
        self._timeout = settings.get("timeout_seconds", _TIMEOUT_SECONDS)

    def get(self, url: str) -> bytes | None:
        if not url.startswith(("http://", "https://")):
            raise ValueError("not a web address")
        try:
            with urlopen(url, timeout=self._timeout) as response:
                return response.read()
        except HTTPError as error:
            if error.code not in (404, 410):
                raise
        return None


def image_filename(url: Column) -> Column:
    """Hash the URL to a unique filename in one of 4,096 subfolders, to keep directory listings small."""
    return regexp_replace(sha2(url, 256), "^(...)", "$1/")


def download_pictures(
    spark: SparkSession,
    products: str | DataFrame,
    connection: Connection,
    folder: str,
    table: str,
) -> None:
    """Download each distinct ``main_image`` in ``products`` to ``folder``, skipping existing files.

    Writes one row per ``url`` to ``table``, with its product count ``n_products`` and a ``status``: ``saved``
    (with ``filename`` and ``n_bytes``), ``not_found``, ``empty``, or ``error`` (with the client's ``error``).
    An image appears under its final name only once fully written, so the folder acts as a checkpoint:
    task retries and reruns never download a saved image again.
    """
    folder = qualify_path(spark, folder)
    make_folder(folder)
    image_urls = (
        read_source(spark, products)
        .where("main_image != ''")
        .groupBy(col("main_image").alias("url"))
        .agg(count_distinct("product_no").alias("n_products"))
        .repartition(
            connection.concurrency or spark.sparkContext.defaultParallelism, "url"
        )
        .withColumn("filename", image_filename(col("url")))
    )
    with NewFolder(work_folder(folder), "downloads") as staging_dir:
        download_partition = partial(
            _download_batches,
            connection=connection,
            folder=folder,
            drafts=staging_dir.uri,
        )
        create_or_replace_table(
            map_batches(
                image_urls, download_partition, from_arrow_schema(_DOWNLOAD_SCHEMA)
            ),
            table,
        )


def _download_batches(
    batches: Batches, connection: Connection, folder: str, drafts: str
) -> Batches:
    filesystem, base_path = resolve_uri(folder)

    def download(client: ImageClient, url: str, filename: str) -> tuple:
        if (file_info := filesystem.get_file_info(f"{base_path}/{filename}")).is_file:
            return "saved", filename, file_info.size, None
        try:
            if (content := client.get(url)) is None:
                return "not_found", None, None, None
            n_bytes = memoryview(content).nbytes
        except Exception as error:
            return "error", None, None, connection.describe(error)
        if not n_bytes:
            return "empty", None, None, None
        write_file(f"{folder}/{filename}", content, drafts)
        return "saved", filename, n_bytes, None

    with connection.client() as client:
        rows = (
            (url, n_products, *download(client, url, filename))
            for url, n_products, filename in iter_rows(batches)
        )
        yield from (
            rows_to_batch(chunk, _DOWNLOAD_SCHEMA) for chunk in iter_chunks(rows)
        )
