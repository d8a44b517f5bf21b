"""Run one corpus operator: ``python -m loadbay.llm --help``.

A report applies an operator to a data folder. The other commands take your own rules, or keep a ledger
or an index from one run to the next. All inputs and outputs are Parquet.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.llm import phrase_index, reports, secret_scan, url_filter
from loadbay.session import get_session

_REPORTS = (
    reports.page_texts,
    reports.url_verdicts,
    reports.document_quality,
    reports.language_model_scores,
    reports.exact_duplicate_groups,
    reports.near_duplicate_components,
    reports.benchmark_contamination,
    reports.document_secrets,
    reports.document_personal_data,
    reports.packed_pieces,
)


def scan_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """The secrets in every version of every file; only what the ledger lacks is scanned."""
    versions = spark.read.parquet(args.versions)
    secret_scan.scan_history(versions, args.keys.split(","), args.ledger).write.parquet(
        args.output
    )


def judge_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """The rule of an allow and block list that decides on each page."""
    pages = spark.read.parquet(args.pages)
    rules = spark.read.parquet(args.rules)
    url_filter.judge_urls(pages, rules, args.default).write.parquet(args.output)


def build_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """A positional index of documents, for any number of later searches."""
    phrase_index.build_index(spark.read.parquet(args.documents), args.output)


def find_phrases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Where phrases occur in the documents of an index."""
    phrases = spark.read.parquet(args.phrases).select(
        "query_id", phrase_index.tokenize_words(col("text")).alias("words")
    )
    phrase_index.find_phrases(
        phrase_index.read_index(spark, args.index), phrases, args.slop
    ).write.parquet(args.output)


def _write_report(
    report: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    args: argparse.Namespace,
) -> None:
    report(spark, args.data).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadbay.llm")
    commands = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")

    def add(function: Callable, **options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        command.set_defaults(run=function)
        for name, meaning in (
            options | {"output": "a new folder for the result"}
        ).items():
            command.add_argument(f"--{name}", required=True, help=meaning)
        return command

    for report in _REPORTS:
        add(report, data="a folder of <table>.parquet").set_defaults(
            run=partial(_write_report, report)
        )
    add(
        scan_history,
        versions="a table with text and the keys",
        keys="the columns that name a version, such as path,commit",
        ledger="the folder that records earlier scans; made if absent",
    )
    judging = add(
        judge_urls,
        pages="a table with page_id and url",
        rules="a table with verdict, host and path",
    )
    judging.add_argument(
        "--default",
        choices=("allow", "block"),
        default="allow",
        help="where no rule fits",
    )
    add(build_index, documents="a table with doc_id and text")
    finding = add(
        find_phrases,
        index="the output of build-index",
        phrases="a table with query_id and text",
    )
    finding.add_argument(
        "--slop",
        type=int,
        default=0,
        help="how many other words may stand within a phrase",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.run(get_session(f"loadbay {args.command}"), args)


if __name__ == "__main__":
    main()
