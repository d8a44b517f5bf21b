"""Incremental secret scanning over a history of file versions, using only column expressions.

Each version's content (its *blob*) is identified by its SHA-256. A ledger records which rule
versions each blob has been scanned with and their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, then joins all findings back to every path containing the blob. The
ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    lower,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from loadbay.llm.corpus import select_and_cast
from loadbay.llm.spans import find_matches, drop_nested_spans, make_span
from loadbay.operators.skew import lookup_join, prefilter_by_keys, ensure_parallelism
from loadbay.runtime import materialize, scratch_folder
from loadbay.sources.storage import make_folder, qualify_path

LEDGER_SCHEMA = "blob binary, scanned_with array<string>, findings array<struct<rule string, start int, end int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for matches of ``pattern`` that also match ``check``. ``base`` findings are always reported."""

    kind: str
    pattern: str
    check: str = ""
    base: bool = False

    @property
    def version(self) -> str:
        """Rule identifier that changes whenever ``kind``, ``pattern`` or ``check`` changes."""
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.check)).encode()).hexdigest()[:8]}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        check=r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    # Publicly documented key and token formats.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule(
        "service_token",
        r"(?=[gxsA])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
        r"\d",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,128}+:[^\s/@]{3,128}+@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*", r"\d"),
)


def scan_history(
    versions_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    ledger_path: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan each row's ``text`` and return its ``keys`` (e.g. path and commit), ``blob`` hash and secret ``spans``.

    Spans have ``start``, ``end``, ``kind`` and ``base``, and are sorted by start, then in the order of
    ``rules``. New scans are appended to the Parquet ledger at ``ledger_path``, which defaults to a
    temporary ledger scoped to this application. A failed run loses only its own scans.

    Null text is treated as empty. Every input row is returned, including those with null or duplicate keys.
    """
    spark = versions_df.sparkSession
    ledger_path = ledger_path or scratch_folder(spark, "ledger").uri
    make_folder(qualify_path(spark, ledger_path))

    column_types = dict(reversed(versions_df.dtypes))
    text = coalesce("text", lit(""))
    hashed_df = ensure_parallelism(
        select_and_cast(
            versions_df, **{key: column_types[key] for key in keys}, text="string"
        )
    ).select(
        struct(*keys).alias("place"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    blob_refs_df = materialize(hashed_df.drop("text"))
    pending_df = materialize(
        _find_unscanned_blobs(
            blob_refs_df, spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules
        )
    )
    if not pending_df.isEmpty():
        contents_df = prefilter_by_keys(
            hashed_df.drop("place"), pending_df, ["blob"]
        ).dropDuplicates(["blob"])
        findings = concat(*(_apply_rule(rule) for rule in rules)).alias("findings")
        scanned_df = contents_df.join(pending_df, "blob").select(
            "blob", "scanned_with", findings
        )
        scanned_df.write.mode("append").parquet(ledger_path)

    findings_df = _current_findings(
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules
    )
    return lookup_join(blob_refs_df, findings_df, ["blob"], "left").select(
        "place.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("spans", array()).alias("spans"),
    )


def _find_unscanned_blobs(
    blob_refs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that still need scanning, with their missing rule versions in ``scanned_with``."""
    scanned_rules_df = ledger_df.groupBy("blob").agg(
        flatten(collect_set("scanned_with")).alias("seen")
    )
    missing_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    blobs_df = (
        blob_refs_df.select("blob").distinct().join(scanned_rules_df, "blob", "left")
    )
    return blobs_df.select("blob", missing_versions.alias("scanned_with")).filter(
        "size(scanned_with) > 0"
    )


def _apply_rule(rule: Rule) -> Column:
    def build_finding(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )

    matches = find_matches(col("text"), rule.pattern)
    findings = transform(
        F.filter(matches, lambda match: match["value"].rlike(rule.check)), build_finding
    )
    return when(array_contains("scanned_with", rule.version), findings).otherwise(
        array()
    )


def _current_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the current rule versions, deduplicated across runs."""
    versions, kinds, base_flags = (
        lit([getattr(rule, name) for rule in rules])
        for name in ("version", "kind", "base")
    )
    finding = col("finding")
    rule_index = array_position(versions, finding["rule"]).cast("int") - 1
    return (
        ledger_df.select("blob", explode("findings").alias("finding"))
        .filter(rule_index >= 0)
        .groupBy("blob")
        .agg(
            drop_nested_spans(
                collect_set(
                    make_span(
                        finding, kinds[rule_index], rule_index, base_flags[rule_index]
                    )
                )
            ).alias("spans")
        )
    )
