"""Run a job from the command line: ``python -m loadbay <job> --help``."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.fetch import Connection
from loadbay.operators.products import Shop
from loadbay.plans.images import archive, download, manifest, packing, product_pictures
from loadbay.plans.keywords import phrases, redundancy, workload
from loadbay.plans.models import departments, image_labels, price_model, styles
from loadbay.plans.people import feed, load
from loadbay.plans.products import (
    catalog,
    features,
    fetch,
    gate,
    ingest,
    price_history,
    prices,
    quota,
    reach,
    slices,
    upsert,
    widen,
)
from loadbay.plans.text import vocabulary, word_count
from loadbay.schemas import BRANDED_RESULTS_SCHEMA, PRODUCT_SCHEMA
from loadbay.session import get_session
from loadbay.sources.datasets import read_inbox, read_source
from loadbay.sources.images import ImageFolder
from loadbay.sources.shards import recover_shards
from loadbay.sources.storage import qualify_path
from loadbay.sources.tables import (
    create_table,
    restore_load,
    table_history,
    unused_loads,
)
from loadbay.sources.text import read_lines
from loadbay.sources.tfrecord import SUFFIX, verify_tfrecords
from loadbay.streaming import (
    answers,
    images,
    intake,
    latency,
    listings,
    monitors,
    sinks,
    throttle,
    words,
)

Job = Callable[[SparkSession, argparse.Namespace], None]

_REPORTS_BY_NAME = {
    report.__name__: report
    for report in (
        archive.shard_run_completeness,
        archive.verify_record_shards,
        catalog.item_field_profile,
        catalog.product_catalog,
        catalog.product_search_rank,
        catalog.product_variant_groups,
        departments.department_classifier,
        features.frequent_feature_sets,
        features.parse_stored_features,
        features.product_tags,
        feed.conform_person_feed,
        feed.person_feed_field_census,
        gate.gate_keyword_batches,
        gate.gate_lost_products,
        gate.slice_ingest_report,
        image_labels.image_label_classifier,
        ingest.product_preview,
        manifest.manifest_entries,
        manifest.manifest_file_audit,
        manifest.packing_report,
        phrases.keyword_suggestions,
        phrases.keyword_title_relevance,
        price_model.price_estimator,
        prices.approx_price_quantiles,
        prices.price_outliers,
        prices.typed_product_prices,
        product_pictures.missing_product_images,
        quota.service_quota_audit,
        reach.approx_distinct_products,
        reach.approx_slice_overlap,
        redundancy.duplicate_keywords,
        redundancy.keyword_cover,
        redundancy.overlapping_searches,
        styles.product_style_clusters,
        upsert.product_table_diff,
        vocabulary.approx_frequent_words,
        vocabulary.file_text_metrics,
        vocabulary.product_word_counts,
        vocabulary.word_length_distribution,
        workload.rebalance_slices,
    )
}

_SOURCE_HELP = "a table, a Parquet path or a SQL query"

# CLI option definitions for all jobs. Options without a default are required.
_OPTIONS = {
    "attempts": dict(type=int, default=3, help="how often a request is tried"),
    "checkpoint": dict(help="the stream's own folder on shared storage"),
    "concurrency": dict(type=int, default=8, help="how many tasks call the service"),
    "count": dict(type=int, help="how many persons to generate"),
    "data": dict(help="a folder of <dataset>.parquet"),
    "endpoint": dict(help="the https address of the search service"),
    "ids": dict(help=f"rows with record_id: {_SOURCE_HELP}"),
    "images": dict(help="the image folder"),
    "inbox": dict(help="the folder into which Parquet files arrive"),
    "input": dict(help="a pattern of text files"),
    "keywords": dict(help=f"the keyword rows: {_SOURCE_HELP}"),
    "labels": dict(help="the table that says what each label stands for"),
    "manifest": dict(help="a pattern of manifest files"),
    "name": dict(
        choices=sorted(_REPORTS_BY_NAME), metavar="NAME", help="one of %(choices)s"
    ),
    "number": dict(type=int, help="the number of a change, as list-loads shows it"),
    "output": dict(help="a new folder for the result, as Parquet"),
    "pages": dict(help=f"the service's recorded replies: {_SOURCE_HELP}"),
    "prefix": dict(help="the path that the shards' names start with"),
    "progress": dict(
        default=None,
        help="this crawl's own folder; give it again to resume after a stop",
    ),
    "quarantine": dict(help="the table for rejected lines"),
    "rate": dict(
        type=float, help="the quota of all tasks together, in requests per second"
    ),
    "redo": dict(
        type=int, nargs="+", default=(), help="ingest just these slices, again"
    ),
    "results": dict(help=f"the recorded search results: {_SOURCE_HELP}"),
    "results_inbox": dict(help="the folder into which search results arrive"),
    "shards": dict(
        type=int, default=None, help="how many shards; by default about 256 MB each"
    ),
    "shard_folder": dict(help="a folder of TFRecord files"),
    "slice": dict(
        type=int, default=None, help="search only the keywords of this slice"
    ),
    "start_from": dict(
        default=None,
        help="Parquet data that the new table holds at first; it is never changed",
    ),
    "stored": dict(help=f"the stored products: {_SOURCE_HELP}"),
    "strict": dict(
        action="store_true", default=False, help="fail instead of quarantining"
    ),
    "suffix": dict(
        default=SUFFIX, help="what the shards' names end in; default: %(default)s"
    ),
    "table": dict(
        help="the target table's name or, for an unpartitioned one, its folder"
    ),
    "token_variable": dict(
        help="the environment variable that holds the service's token"
    ),
    **{
        f.name: dict(default=f.default, help="default: %(default)s")
        for f in fields(Shop)
    },
}
_SHOP_OPTIONS = [field.name for field in fields(Shop)]
_SERVICE_OPTIONS = ["endpoint", "token_variable", "rate", "concurrency", "attempts"]
_STREAM_OPTIONS = ["inbox", "table", "checkpoint"]

_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job] = options
        return job

    return register


def _shop_from_args(args: argparse.Namespace) -> Shop:
    return Shop(**{name: getattr(args, name) for name in _SHOP_OPTIONS})


def _read_keyword_queue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_inbox(spark, args.inbox, "keyword_queue")


def _build_service_connection(args: argparse.Namespace, **client_options) -> Connection:
    settings = {"endpoint": args.endpoint, "token": os.environ[args.token_variable]}
    return fetch.service_connection(
        settings, args.rate, args.concurrency, **client_options
    )


@_register_job("table", "start_from")
def create_product_table(spark, args):
    """Create a product table."""
    create_table(spark, args.table, PRODUCT_SCHEMA, args.start_from)


@_register_job("table", "start_from")
def create_results_table(spark, args):
    """Create a search results table for answer-queue to update."""
    create_table(spark, args.table, BRANDED_RESULTS_SCHEMA, args.start_from)


@_register_job("table")
def list_loads(spark, args):
    """Print a table's commit history."""
    for commit in table_history(spark, args.table):
        print(
            commit["number"], commit["at"], commit["action"], commit.get("location", "")
        )


@_register_job("table", "number")
def restore_table(spark, args):
    """Restore a table's data to an earlier commit."""
    restore_load(spark, args.table, args.number)


@_register_job("table", "output")
def export_table(spark, args):
    """Export a table's current snapshot to Parquet."""
    read_source(spark, args.table).write.parquet(args.output)


@_register_job("table")
def compact_table(spark, args):
    """Compact the micro-batches of a streaming sink table. Run only while the stream is stopped."""
    sinks.compact(spark, args.table)


@_register_job("pages", "table")
def widen_product_table(spark, args):
    """Evolve the product table schema to include new item fields returned by the service."""
    widen.evolve_table_schema(read_source(spark, args.pages), args.table)


@_register_job("table")
def list_unused_loads(spark, args):
    """Print the directories of a table's superseded loads so a retention job can expire them."""
    for load_dir in unused_loads(spark, args.table):
        print(load_dir)


@_register_job("keywords", "results", "table", "slice", *_SHOP_OPTIONS)
def ingest_products(spark, args):
    """Overwrite the product table from the recorded search results for the keywords."""
    ingest.ingest_products(
        spark,
        args.keywords,
        args.results,
        args.table,
        _shop_from_args(args),
        args.slice,
    )


@_register_job("keywords", "results", "table", "redo", *_SHOP_OPTIONS)
def ingest_slices(spark, args):
    """Ingest slices missing from the table, or reprocess selected slices."""
    slices.ingest_slices(
        spark, args.keywords, args.results, args.table, _shop_from_args(args), args.redo
    )


@_register_job("keywords", "results", "table", *_SHOP_OPTIONS)
def upsert_products(spark, args):
    """Upsert products from new search results into the product table."""
    upsert.upsert_products(
        spark, args.keywords, args.results, args.table, _shop_from_args(args)
    )


@_register_job(
    "keywords", "table", *_SERVICE_OPTIONS, "slice", "progress", *_SHOP_OPTIONS
)
def fetch_products(spark, args):
    """Overwrite the product table with results fetched from the remote search service."""
    crawl_options = {"slice_index": args.slice, "progress": args.progress}
    fetch.fetch_products(
        spark,
        args.keywords,
        _build_service_connection(args),
        args.table,
        _shop_from_args(args),
        args.attempts,
        **crawl_options,
    )


@_register_job("stored", "images", "table", "concurrency")
def download_images(spark, args):
    """Download primary product images that are missing from the image directory."""
    connection = Connection(download.WebClient, concurrency=args.concurrency)
    download.download_pictures(spark, args.stored, connection, args.images, args.table)


@_register_job("results", "table")
def merge_price_history(spark, args):
    """Merge a batch of search results into the price history."""
    price_history.merge_price_history(read_source(spark, args.results), args.table)


@_register_job("keywords", "results", "inbox")
def requeue_searches(spark, args):
    """Requeue searches that are unanswered, rejected or stale."""
    keywords_df = read_source(spark, args.keywords)
    results_df = read_source(spark, args.results)
    workload.requeue_searches(keywords_df, results_df, args.inbox)


@_register_job("manifest", "images", "prefix", "quarantine", "strict", "shards")
def pack_images(spark, args):
    """Pack the labelled images listed in a manifest into TFRecord shards."""
    packing.pack_images(
        spark,
        args.manifest,
        args.images,
        args.prefix,
        args.quarantine,
        args.strict,
        args.shards,
    )


@_register_job("manifest", "images", "prefix", "quarantine", "strict")
def pack_pixels(spark, args):
    """Pack the labelled images listed in a manifest as raw RGB pixels."""
    lines_df = read_lines(spark, args.manifest)
    packing.pack_pixels(
        lines_df, ImageFolder(args.images), args.prefix, args.quarantine, args.strict
    )


@_register_job("keywords", "results", "images", "prefix", "labels")
def pack_product_pictures(spark, args):
    """Pack downloaded product images, labelled by department."""
    keywords_df = read_source(spark, args.keywords)
    results_df = read_source(spark, args.results)
    image_store = ImageFolder(args.images)
    product_pictures.pack_product_pictures(
        keywords_df, results_df, image_store, args.prefix, args.labels
    )


@_register_job("shard_folder", "output")
def verify_shards(spark, args):
    """Validate the framing and checksums of TFRecord files."""
    verify_tfrecords(spark, args.shard_folder).write.parquet(args.output)


@_register_job("shard_folder", "prefix", "shards")
def repack_shards(spark, args):
    """Copy valid records from corrupt or small TFRecord files into a new shard set."""
    archive.repack_shards(spark, args.shard_folder, args.prefix, args.shards)


@_register_job("prefix", "suffix")
def recover_shard_set(spark, args):
    """Recover a shard set after an interrupted publish."""
    recover_shards(qualify_path(spark, args.prefix), args.suffix)


@_register_job("input", "prefix")
def count_words(spark, args):
    """Count the words in text files and print the run's metrics."""
    print(json.dumps(word_count.count_file_words(spark, args.input, args.prefix)))


@_register_job("ids", "table", "strict")
def load_ids(spark, args):
    """Load one nested person record per ID."""
    load.load_ids(read_source(spark, args.ids), args.table, args.strict)


@_register_job("count", "table")
def load_seeded(spark, args):
    """Generate and load nested person records with IDs 1 to COUNT."""
    load.load_seeded(spark, args.count, args.table)


@_register_job("input", "table", "strict")
def load_json(spark, args):
    """Load JSON lines into the nested person table."""
    load.load_json_lines(spark, args.input, args.table, strict=args.strict)


@_register_job(*_STREAM_OPTIONS)
def drain_queue(spark, args):
    """Consume pending keyword messages and write them to a table."""
    intake.drain_queue(_read_keyword_queue(spark, args), args.table, args.checkpoint)


@_register_job(*_STREAM_OPTIONS, "results", *_SHOP_OPTIONS)
def ingest_queue(spark, args):
    """Append the products that match pending keyword messages."""
    results_df = read_source(spark, args.results)
    intake.ingest_queue(
        _read_keyword_queue(spark, args),
        results_df,
        args.table,
        args.checkpoint,
        _shop_from_args(args),
    )


@_register_job(*_STREAM_OPTIONS, *_SERVICE_OPTIONS)
def answer_queue(spark, args):
    """Fetch results for pending keyword messages and update the search results table."""
    answers.answer_queue(
        _read_keyword_queue(spark, args),
        _build_service_connection(args, page_attempts=args.attempts),
        args.table,
        args.checkpoint,
    )


@_register_job(*_STREAM_OPTIONS)
def throttle_queue(spark, args):
    """Throttle each queued search to at most once per hour."""
    throttle.throttle_queue(
        _read_keyword_queue(spark, args), args.table, args.checkpoint
    )


@_register_job(*_STREAM_OPTIONS)
def track_hourly_load(spark, args):
    """Update the queue's hourly metrics."""
    monitors.track_hourly_load(
        _read_keyword_queue(spark, args), args.table, args.checkpoint
    )


@_register_job(*_STREAM_OPTIONS, "output")
def track_bursts(spark, args):
    """Process pending messages and export all bursts detected so far."""
    monitors.track_bursts(
        _read_keyword_queue(spark, args), args.table, args.checkpoint
    ).write.parquet(args.output)


@_register_job(*_STREAM_OPTIONS, "results_inbox")
def track_latency(spark, args):
    """Update the response latency of each queued request."""
    results_df = read_inbox(spark, args.results_inbox, "search_results")
    latency.track_latency(
        _read_keyword_queue(spark, args), results_df, args.table, args.checkpoint
    )


@_register_job(*_STREAM_OPTIONS)
def track_latest_listings(spark, args):
    """Update each product's latest listing from incoming results."""
    results_df = read_inbox(spark, args.inbox, "search_results")
    listings.track_latest_listings(results_df, args.table, args.checkpoint)


@_register_job(*_STREAM_OPTIONS, "stored")
def alert_price_drops(spark, args):
    """Append an alert for each incoming listing priced well below the product's stored price."""
    results_df = read_inbox(spark, args.inbox, "search_results")
    stored_df = read_source(spark, args.stored)
    listings.alert_price_drops(results_df, stored_df, args.table, args.checkpoint)


@_register_job(*_STREAM_OPTIONS)
def track_word_counts(spark, args):
    """Update the word counts from incoming lines."""
    words.track_word_counts(
        read_inbox(spark, args.inbox, "text_lines"), args.table, args.checkpoint
    )


@_register_job("inbox", "images", "prefix", "quarantine", "checkpoint")
def pack_arriving_images(spark, args):
    """Pack images from incoming manifest lines into additional shards."""
    lines_df = read_inbox(spark, args.inbox, "manifest_lines")
    images.pack_arriving_images(
        lines_df, args.images, args.prefix, args.quarantine, args.checkpoint
    )


@_register_job("name", "data", "output")
def report(spark, args):
    """Run a report on a data directory."""
    _REPORTS_BY_NAME[args.name](spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadbay")
    parser.add_argument(
        "--warehouse",
        help="the folder in which named tables are kept; by default Spark's",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            flag = "--" + option.replace("_", "-")
            spec = _OPTIONS[option]
            subparser.add_argument(flag, required="default" not in spec, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = {"spark.sql.warehouse.dir": args.warehouse} if args.warehouse else None
    args.job(get_session(f"loadbay {args.job.__name__}", spark_conf), args)
