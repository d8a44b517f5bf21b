"""Main-text extraction by diffing each page against the pages with the nearest URLs on the same host.

Pages with similar paths share a template, so lines that appear in both in the same order are treated as
boilerplate. Each page is parsed once. The search for partners (pages to diff against) runs over a host's
distinct pages using 64-bit hashes (codes) of its recurring lines, so it shuffles no text. The results are
joined to the buckets that store the parsed pages, so applying them shuffles no text either.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    first,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.alignment import lcs_indices
from loadbay.llm.corpus import select_and_cast
from loadbay.llm.html_lines import (
    IN_ARTICLE,
    IN_CHROME,
    IN_MAIN,
    IN_PROSE,
    is_declared_prose,
    text_lines,
)
from loadbay.llm.page_partners import find_nearest_non_duplicates
from loadbay.llm.text_arrays import iter_text_chunks
from loadbay.llm.urls import extract_host, extract_path
from loadbay.operators.skew import (
    bucket_join,
    find_hot_keys,
    lookup_join,
    ensure_parallelism,
)
from loadbay.runtime import (
    Batches,
    rows_to_batch,
    bucketed,
    materialize_with_cleanup,
    iter_chunks,
    map_batches,
    materialize,
    session_defaults,
)

_CHUNK_BYTES = 4 << 20
_PAGES_PER_BATCH = 256
# Number of consecutive pages that share a bucket, so that each parsing task writes only a few files.
_PAGES_PER_RUN = 2048
_MARKUP_FLAGS_MASK = IN_CHROME | IN_PROSE
# Near-duplicates differ by counters, dates and session ids, which are shorter than a sentence.
_SENTENCE_CHARS = 80
# Text found on this many pages is more likely a section template than multiple versions of one article.
_SECTION_PAGES = 10
_COMPACT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
}
# Without this, shuffle files from completed steps stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARSED_SCHEMA = "page_id long, url string, lines array<string>, marks array<tinyint>"
_MEMBER_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "page": pa.int64(),
        "page_id": pa.int64(),
        "path": pa.string(),
        "url": pa.string(),
        "codes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
        "need": pa.float64(),
    }
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "partner_id": pa.int64(),
        "n_partners": pa.int64(),
        "template": pa.list_(pa.int32()),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_partners": pa.int64(),
        "n_shared_lines": pa.int64(),
        "n_marked_lines": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame, min_own_share: float = 0.1) -> DataFrame:
    """Return the id, URL and main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Pages on a host with identical lines and markup are deduplicated to their first URL and get the same result.
    A candidate partner is skipped as a near-duplicate if the diff would leave less than ``min_own_share`` of the
    page's own text. Own text excludes lines common on the host, so a long template causes no false duplicates.

    The nearest non-duplicate is found on each side in URL order, at any distance, and ``partner_id`` is the one
    with the longest common path prefix. Lines in the two pages' longest common subsequence are removed, except
    for prose inside ``<article>`` or ``<main>``, since two articles can legitimately share a sentence.

    Menus, ads and footers often vary between pages, so for each remaining line the page is also aligned with
    the nearest page on the host that contains it. These additional partners never remove prose, declared or
    not. A recurring line that is also marked as a menu, ad or footer needs no partner to confirm it.
    ``n_partners`` counts all partners, and ``n_shared_lines`` counts all lines removed up to this point.

    Diffing cannot remove content unique to a page, such as comments. Lines that the markup places in such
    sections, or outside a declared article, are removed afterwards (``n_marked_lines``). The remaining lines
    are joined with blank lines.

    Null or empty HTML yields empty text. A page with no host or no partner is filtered by its markup alone.
    Duplicate input rows each produce an output row, and null ids pass through.
    """
    typed_pages = select_and_cast(pages, page_id="long", url="string", html="string")
    sources = typed_pages.select(
        "page_id", "url", coalesce("html", lit("")).alias("text")
    )
    keyed_pages = (
        map_batches(ensure_parallelism(sources), _parse_batches, _PARSED_SCHEMA)
        .withColumn("host", extract_host(col("url")))
        .withColumn("page", xxhash64("host", "lines", "marks"))
        .withColumn("run", floor(monotonically_increasing_id() / _PAGES_PER_RUN))
    )
    with session_defaults(
        pages.sparkSession, _COMPACT_PARQUET_CONF | _SHUFFLE_CLEANUP_CONF
    ), bucketed(keyed_pages, "run") as parsed:
        templates = materialize_with_cleanup(
            lambda: _detect_templates(_summarize_pages(parsed), min_own_share)
        )
        return materialize_with_cleanup(lambda: _extract_texts(parsed, templates))


def _extract_texts(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    return _flat_map_pages(
        bucket_join(parsed.drop("host"), templates, ["page"], "run"),
        _extract_page_text,
        _EXTRACTED_SCHEMA,
    )


def _parse_batches(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sources = chunk["text"].cast(pa.large_binary()).to_pylist()
        lines, marks = zip(
            *(text_lines(source.decode("utf-8-sig", "replace")) for source in sources)
        )
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "lines": pa.array(lines, pa.list_(pa.string())),
                "marks": pa.array(marks, pa.list_(pa.int8())),
            }
        )


def _summarize_pages(parsed: DataFrame) -> DataFrame:
    """Return the ``total`` non-chrome text size, ``site`` and ``recurring`` lines of each distinct page.

    ``site`` and each line's ``holders`` summarize sets of pages. Equal sets share a ``group`` key, so the
    search runs once per template rather than once per line.
    """

    def summarize_line(line: Column, idx: Column) -> Column:
        marks = col("marks")[idx]
        size = when(marks.bitwiseAND(IN_CHROME) == 0, length(line)).otherwise(0)
        fields = {"code": xxhash64("host", line), "size": size, "marks": marks}
        return struct(*(value.alias(name) for name, value in fields.items()))

    valid_pages = parsed.where((col("host") != "") & (F.size("marks") > 0))
    first_by_url = F.min(
        struct(extract_path(col("url")).alias("path"), "url", "page_id")
    )
    distinct_pages = materialize(
        valid_pages.withColumn("lines", transform("lines", summarize_line))
        .groupBy("host", "page")
        .agg(
            first_by_url.alias("first"),
            *(
                first(col("lines")[name]).alias(name)
                for name in ("code", "size", "marks")
            ),
        )
        .select("host", "page", "first.*", "code", "size", "marks")
    )
    paths_differ = (F.min(xxhash64("path")) != F.max(xxhash64("path"))).alias(
        "paths_differ"
    )
    group_stats = struct(
        bit_xor("page").alias("group"), count("*").alias("n_pages"), paths_differ
    )
    line_stats = group_stats.withField("unmarked", bool_or("unmarked"))
    line_groups = (
        _distinct_line_codes(distinct_pages)
        .groupBy("code")
        .agg(line_stats.alias("holders"))
    )
    shared_lines = materialize(line_groups.where("holders.n_pages > 1"))
    lines = distinct_pages.select(
        "page", posexplode(arrays_zip("code", "size", "marks")).alias("place", "line")
    )
    lines = lines.select("page", "place", "line.*")
    sites = materialize(
        distinct_pages.groupBy("host")
        .agg(group_stats.alias("site"))
        .where("site.n_pages > 1")
    )
    sorted_lines = sort_array(
        collect_list(struct("place", "code", "size", "marks", "holders"))
    )
    hot_keys = find_hot_keys(shared_lines, ["code"], "holders.n_pages")
    recurring = (
        lookup_join(lines, shared_lines, ["code"], hot=hot_keys)
        .groupBy("page")
        .agg(sorted_lines.alias("recurring"))
    )
    total_size = aggregate("size", lit(0).cast("long"), lambda acc, size: acc + size)
    return materialize(
        lookup_join(
            distinct_pages.select(
                "host", "page", "page_id", "path", "url", total_size.alias("total")
            ),
            sites,
            ["host"],
        )
        .drop("host")
        .join(recurring.hint("merge"), "page", "left")
        .withColumn("recurring", coalesce("recurring", F.array()))
    )


def _distinct_line_codes(pages: DataFrame) -> DataFrame:
    """Return one row per page and line hash (``code``), flagging whether the line occurs ``unmarked`` on that page."""

    def with_flag(codes: Column, unmarked: bool) -> Column:
        return transform(
            codes,
            lambda code: struct(code.alias("code"), lit(unmarked).alias("unmarked")),
        )

    unmarked_codes = array_distinct(
        F.filter(
            "code", lambda _, idx: col("marks")[idx].bitwiseAND(_MARKUP_FLAGS_MASK) == 0
        )
    )
    return pages.select(
        "page",
        "path",
        inline(
            concat(
                with_flag(unmarked_codes, True),
                with_flag(array_except("code", unmarked_codes), False),
            )
        ),
    )


def _detect_templates(summaries: DataFrame, share: float) -> DataFrame:
    def find_candidate_partners(
        pages: DataFrame, member_fn: Callable, output_col: str
    ) -> DataFrame:
        neighbors = find_nearest_non_duplicates(
            materialize(
                _flat_map_pages(pages, partial(member_fn, share=share), _MEMBER_SCHEMA)
            )
        )
        return neighbors.groupBy("page").agg(
            collect_list(struct("group", "side", "other.*")).alias(output_col)
        )

    with_nearest = materialize(
        summaries.join(
            find_candidate_partners(summaries, _site_member_rows, "nearest").hint(
                "merge"
            ),
            "page",
            "left",
        )
    )
    with_unmarked_lines = with_nearest.where(
        exists("recurring", lambda line: line["holders"]["unmarked"])
    )
    extra_candidates = materialize(
        find_candidate_partners(with_unmarked_lines, _line_member_rows, "further")
    )
    return _flat_map_pages(
        with_nearest.join(extra_candidates, "page", "left"),
        partial(_find_template_lines, share=share),
        _TEMPLATE_SCHEMA,
    )


def _flat_map_pages(
    pages: DataFrame, map_fn: Callable[[dict], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    def process_batches(batches: Batches) -> Batches:
        slices = (
            batch.slice(offset, _PAGES_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _PAGES_PER_BATCH)
        )
        results = (
            row
            for batch_slice in slices
            for page in _to_pylist(batch_slice.to_struct_array())
            for row in map_fn(page)
        )
        for rows in iter_chunks(
            results,
            lambda row: sum(
                8 * len(value) for value in row if isinstance(value, str | list)
            ),
        ):
            yield rows_to_batch(rows, schema)

    return map_batches(pages, process_batches, from_arrow_schema(schema))


def _to_pylist(array: pa.Array) -> list:
    """Convert column by column, which is faster than ``to_pylist`` on nested types. Null lists become empty lists."""
    if pa.types.is_struct(array.type):
        names = [field.name for field in array.type]
        return [dict(zip(names, row)) for row in zip(*map(_to_pylist, array.flatten()))]
    if pa.types.is_list(array.type):
        items = _to_pylist(array.flatten())
        ends = array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in pairwise([0, *ends])]
    return (
        array.to_numpy().tolist()
        if pa.types.is_integer(array.type) and not array.null_count
        else array.to_pylist()
    )


def _min_unique_size(page: dict, page_group: dict, share: float) -> float:
    """Return how much of ``page``'s text a candidate in ``page_group`` must lack to count as a non-duplicate.

    An article with many near-duplicates is as frequent as a template, so excluding common lines cannot lower the
    threshold below a sentence. Smaller differences count only if 3+ pages on differing paths never differ by more.
    """
    site = page["site"]

    def is_site_wide(line_group: dict) -> bool:
        return line_group["group"] == site["group"]

    def is_common(line_group: dict) -> bool:
        min_pages = min(
            site["n_pages"] // 2 + 1, max(page_group["n_pages"], _SECTION_PAGES)
        )
        return is_site_wide(line_group) or (
            _has_diverse_pages(line_group) and line_group["n_pages"] >= min_pages
        )

    def text_size_excluding(predicate: Callable[[dict], bool]) -> int:
        return page["total"] - sum(
            line["size"]
            for line in page["recurring"]
            if line["size"] and predicate(line["holders"])
        )

    max_unique_size = text_size_excluding(is_site_wide)
    lower_bound = (
        1
        if _has_diverse_pages(site) and max_unique_size < _SENTENCE_CHARS
        else _SENTENCE_CHARS
    )
    return min(
        share * page["total"], max(share * text_size_excluding(is_common), lower_bound)
    )


def _has_diverse_pages(page_group: dict) -> bool:
    """Return whether the group has more than two pages and more than one distinct URL path."""
    return page_group["n_pages"] > 2 and page_group["paths_differ"]


def _build_member_row(
    page: dict,
    page_group: dict,
    min_size: float | None,
    matched_codes: frozenset[int] = frozenset(),
) -> tuple:
    lines = page["recurring"]
    codes = [line["code"] for line in lines]
    sizes = [0 if line["code"] in matched_codes else line["size"] for line in lines]
    required_size = (
        None if min_size is None else min_size - _remaining_text_size(page, set(codes))
    )
    return (
        page_group["group"],
        page["page"],
        page["page_id"],
        page["path"],
        page["url"],
        codes,
        sizes,
        required_size,
    )


def _remaining_text_size(page: dict, codes: set[int]) -> int:
    return page["total"] - sum(
        line["size"] for line in page["recurring"] if line["code"] in codes
    )


def _site_member_rows(page: dict, share: float) -> Iterator[tuple]:
    yield _build_member_row(
        page, page["site"], _min_unique_size(page, page["site"], share)
    )


def _line_member_rows(page: dict, share: float) -> Iterator[tuple]:
    """Yield a member row per group sharing an unmarked line. Only groups with lines the partner lacks are searched."""
    nearest = _sort_by_distance(page, "nearest")
    matched_codes = frozenset(nearest[0]["codes"] if nearest else ())
    search_groups = {
        line["holders"]["group"] for line in _unmatched_lines(page, matched_codes)
    }
    line_groups = {
        line["holders"]["group"]: line["holders"]
        for line in page["recurring"]
        if line["holders"]["unmarked"]
    }
    for group, line_group in line_groups.items():
        yield _build_member_row(
            page,
            line_group,
            (
                _min_unique_size(page, line_group, share)
                if group in search_groups
                else None
            ),
            matched_codes,
        )


def _unmatched_lines(page: dict, matched_codes: frozenset[int]) -> list[dict]:
    return [
        line
        for line in page["recurring"]
        if not line["marks"] & _MARKUP_FLAGS_MASK and line["code"] not in matched_codes
    ]


def _sort_by_distance(page: dict, candidates_col: str) -> list[dict]:
    def distance(candidate: dict) -> tuple:
        return (
            -len(commonprefix([page["path"], candidate["path"]])),
            candidate["steps"],
            candidate["side"],
            candidate["group"],
        )

    return sorted(page[candidates_col], key=distance)


def _find_template_lines(page: dict, share: float) -> Iterator[tuple]:
    """Yield the page's primary partner, partner count and template line positions, if it has any partner."""
    lines = page["recurring"]
    codes = [line["code"] for line in lines]
    partners, template_indices, matched_codes = (
        _sort_by_distance(page, "nearest")[:1],
        set(),
        frozenset(),
    )
    if partners:
        template_indices = {
            idx
            for idx in lcs_indices(codes, partners[0]["codes"])
            if not is_declared_prose(lines[idx]["marks"])
        }
        matched_codes = frozenset(partners[0]["codes"])

    unmatched_by_group = {
        line["holders"]["group"]: line for line in _unmatched_lines(page, matched_codes)
    }
    for candidate in _sort_by_distance(page, "further"):
        line = unmatched_by_group[candidate["group"]]
        if line["code"] in matched_codes:
            continue
        if _remaining_text_size(
            page, merged_codes := matched_codes.union(candidate["codes"])
        ) >= _min_unique_size(page, line["holders"], share):
            partners.append(candidate)
            template_indices |= {
                idx
                for idx in lcs_indices(codes, candidate["codes"])
                if not lines[idx]["marks"] & IN_PROSE
            }
            matched_codes = merged_codes
    if partners:
        template_indices |= {
            idx for idx, line in enumerate(lines) if line["marks"] & IN_CHROME
        }
        yield page["page"], partners[0]["page_id"], len(partners), [
            lines[idx]["place"] for idx in sorted(template_indices)
        ]


def _extract_page_text(page: dict) -> Iterator[tuple]:
    lines = page["lines"]
    marks = page["marks"]
    template_indices = set(page["template"])
    non_template_indices = [
        idx for idx in range(len(lines)) if idx not in template_indices
    ]
    content_indices = [
        idx for idx in non_template_indices if not marks[idx] & IN_CHROME
    ]
    for landmark in (IN_MAIN, IN_ARTICLE):
        content_indices = [
            idx for idx in content_indices if marks[idx] & landmark
        ] or content_indices
    text = "\n\n".join(lines[idx] for idx in content_indices)
    counts = (
        page["n_partners"] or 0,
        len(template_indices),
        len(non_template_indices) - len(content_indices),
    )
    yield page["page_id"], page["url"], text, page["partner_id"], *counts
