"""Pack the labelled images of a manifest into TFRecord shards of Example messages.

Lines that cannot be packed are written with their ``problem`` to a quarantine table, which is committed
together with the shards. In strict mode, any rejected line fails the run and nothing is published.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, md5

from loadbay.operators.examples import BYTES, INT64, decode_examples, encode_examples
from loadbay.operators.manifest import flag_missing, parse_valid_entries, parse_manifest
from loadbay.operators.pixels import decode_pixels, validate_images
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialized, scratch_database, scratch_output
from loadbay.sources.datasets import read_dataset
from loadbay.sources.files import task_count, with_content, with_size
from loadbay.sources.images import ImageStore, ImageTable
from loadbay.sources.tables import PendingLoad, pending_quarantine, fail_on_rejects
from loadbay.sources.text import read_lines
from loadbay.sources.tfrecord import SUFFIX, read_tfrecords, write_tfrecords


def image_examples(images: DataFrame) -> DataFrame:
    """Add an ``example`` column encoding ``content`` as feature ``image_raw`` and ``label`` as ``label``."""
    return encode_examples(images, {"image_raw": col("content"), "label": col("label")})


def write_image_records(
    images: DataFrame, prefix: str, along: PendingLoad | None = None
) -> list[str]:
    """Write ``content`` and ``label`` as Example messages, one shard per partition."""
    return write_tfrecords(image_examples(images), "example", prefix, along=along)


def read_image_records(
    spark: SparkSession, root: str, suffix: str = SUFFIX
) -> DataFrame:
    """Read ``shard_name``, ``record_no``, ``label`` and ``content`` from the valid records under ``root``."""
    records = read_tfrecords(spark, root, suffix).select(
        "shard_name", "record_no", "payload"
    )
    return decode_examples(
        records, "payload", {"image_raw": BYTES, "label": INT64}
    ).select(
        "shard_name",
        "record_no",
        get("label", 0).alias("label"),
        get("image_raw", 0).alias("content"),
    )


def with_digest(images: DataFrame, digest_col: str = "image_md5") -> DataFrame:
    """Replace ``content`` with its length (``n_bytes``) and MD5 digest."""
    length = F.length("content").cast("long").alias("n_bytes")
    return images.select(
        *images.drop("content", "n_bytes").columns,
        length,
        md5("content").alias(digest_col),
    )


def pack_images(
    spark: SparkSession,
    manifest_path: str,
    image_root: str,
    prefix: str,
    quarantine_table: str,
    strict: bool = False,
    num_shards: int | None = None,
) -> list[str]:
    """Pack the files listed in the manifest without decoding them and return the shard URIs."""
    with materialized(
        match_files(read_lines(spark, manifest_path), image_root)
    ) as entries:
        with _quarantine_rejects(
            entries.drop("n_bytes"), quarantine_table, strict
        ) as quarantine_load:
            return pack_entries(
                entries, image_root, prefix, num_shards, quarantine_load
            )


def match_files(lines: DataFrame, image_root: str) -> DataFrame:
    """Parse manifest lines and look up their files, setting ``n_bytes`` or ``problem`` on each row."""
    return flag_missing(with_size(parse_manifest(lines), image_root))


def pack_entries(
    entries: DataFrame,
    image_root: str,
    prefix: str,
    num_shards: int | None = None,
    along: PendingLoad | None = None,
) -> list[str]:
    """Pack the matched entries that passed validation.

    Only metadata is shuffled: each task reads the images for the shard it writes.
    """
    valid_entries = entries.filter(col("problem").isNull()).select(
        "filename", "n_bytes", "label"
    )
    shards = valid_entries.repartition(num_shards or task_count(valid_entries))
    return write_image_records(with_content(shards, image_root), prefix, along)


def pack_pixels(
    lines: DataFrame,
    store: ImageStore,
    prefix: str,
    quarantine_table: str,
    strict: bool = False,
) -> list[str]:
    """Pack the listed PNG files as raw RGB pixels and return the shard URIs.

    The first pass materializes only a validation result per file. Each task then decodes the images for
    the shard it writes, so the much larger pixel data is never shuffled or stored outside the shards.
    """
    files = store.attach(parse_valid_entries(lines).select("filename").distinct())
    with materialized(
        validate_images(files.withColumn("n_bytes", F.length("content")))
    ) as validation_results:
        flagged = flag_missing(
            lookup_join(parse_manifest(lines), validation_results, ["filename"], "left")
        )
        entries = flagged.withColumn("problem", coalesce("problem", "flaw")).drop(
            "n_bytes", "flaw"
        )
        with (
            _quarantine_rejects(entries, quarantine_table, strict) as quarantine_load,
            materialized(
                entries.filter("problem IS NULL").select("filename", "label")
            ) as valid_entries,
        ):
            decoded = decode_pixels(store.attach(valid_entries))
            return write_image_records(
                decoded.selectExpr("label", "pixels AS content"),
                prefix,
                quarantine_load,
            )


def _quarantine_rejects(
    entries: DataFrame, quarantine_table: str, strict: bool
) -> AbstractContextManager[PendingLoad]:
    rejects = entries.filter(col("problem").isNotNull())
    if strict:
        fail_on_rejects(rejects)
    return pending_quarantine(rejects, quarantine_table)


def read_manifest_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "manifest_lines"), read_dataset(
        spark, data_dir, "image_files"
    )


def pixel_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the images in ``data_dir`` as pixels into a scratch directory and list the records written."""
    output_dir = scratch_output(spark, "shards")
    quarantine_table = f"{scratch_database(spark)}.rejects"
    lines, blobs = read_manifest_and_files(spark, data_dir)
    pack_pixels(lines, ImageTable(blobs), f"{output_dir}/pixels", quarantine_table)
    return with_digest(
        read_image_records(spark, output_dir).select("label", "content"), "pixels_md5"
    )
