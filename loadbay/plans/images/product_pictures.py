"""Find main product images that still need downloading, and pack those already downloaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    row_number,
    substr,
    when,
)

from loadbay.operators.manifest import file_sizes
from loadbay.operators.responses import accepted_listings
from loadbay.operators.skew import lookup_join
from loadbay.plans.images.packing import (
    read_image_records,
    with_digest,
    write_image_records,
)
from loadbay.runtime import materialized, scratch_database, scratch_output
from loadbay.schemas import ANY_DEPARTMENT
from loadbay.sources.datasets import read_dataset, read_searches
from loadbay.sources.images import ImageStore, ImageTable
from loadbay.sources.tables import pending_load

# An image at IMAGE_HOST + filename is downloaded to the image directory under that filename.
IMAGE_HOST = "https://img.example.com/"


def pending_downloads(
    keywords: DataFrame,
    results: DataFrame,
    files: DataFrame,
    image_host: str = IMAGE_HOST,
) -> DataFrame:
    """Return image URLs whose file is ``absent`` or an ``empty_file``, with the product count for each."""
    image_urls = (
        accepted_listings(keywords, results, "item.l_image.url", "item.asin")
        .filter("url != ''")
        .groupBy("url")
        .agg(count_distinct("asin").alias("n_products"))
    )
    downloaded = files.select(
        concat(lit(image_host), "filename").alias("url"), "n_bytes"
    )
    reason = when(col("n_bytes").isNull(), "absent").when(
        col("n_bytes") == 0, "empty_file"
    )
    return (
        image_urls.join(downloaded, "url", "left")
        .select("url", reason.alias("reason"), "n_products")
        .filter(col("reason").isNotNull())
    )


def missing_product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product images that are missing or empty in ``data_dir``."""
    files = file_sizes(read_dataset(spark, data_dir, "image_files"))
    return pending_downloads(*read_searches(spark, data_dir), files)


def pack_product_pictures(
    keywords: DataFrame,
    results: DataFrame,
    store: ImageStore,
    prefix: str,
    label_table: str,
    image_host: str = IMAGE_HOST,
) -> list[str]:
    """Pack each downloaded image once per department it appears in and return the shard URIs.

    Labels are zero-based department indices in alphabetical order. The mapping is written to
    ``label_table``, which is committed atomically with the shards.
    """
    department_keywords = keywords.filter(col("search_index") != ANY_DEPARTMENT)
    url = col("url")
    listed_images = (
        accepted_listings(department_keywords, results, "item.l_image.url")
        .filter(url.startswith(image_host))
        .select(substr(url, lit(len(image_host) + 1)).alias("filename"), "search_index")
        .distinct()
    )
    with materialized(store.existing(listed_images)) as downloaded:
        label = row_number().over(Window.orderBy("search_index")).cast("long") - 1
        labels = (
            downloaded.select("search_index")
            .distinct()
            .select(label.alias("label"), "search_index")
        )
        images = store.attach(lookup_join(downloaded, labels, ["search_index"]))
        with pending_load(
            labels, label_table, labels.schema.toNullable()
        ) as label_load:
            return write_image_records(images, prefix, along=label_load)


def product_image_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the product images in ``data_dir`` into a scratch directory and list the records written."""
    output_dir = scratch_output(spark, "shards")
    label_table = f"{scratch_database(spark)}.labels"
    store = ImageTable(read_dataset(spark, data_dir, "image_files"))
    pack_product_pictures(
        *read_searches(spark, data_dir), store, f"{output_dir}/pictures", label_table
    )
    records = with_digest(
        read_image_records(spark, output_dir).select("label", "content")
    )
    return lookup_join(records, spark.table(label_table), ["label"]).select(
        "label", "search_index", "n_bytes", "image_md5"
    )
