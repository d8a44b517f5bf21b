"""Find each page's nearest non-duplicate on either side in URL order within its group.

Groups are range-partitioned into blocks. A search that reaches a block boundary probes the other blocks
that may contain a match. Runs of duplicates are skipped in one step, using the lines common to the whole run.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.key_ranges import KeyRanges
from loadbay.runtime import (
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    materialize,
    iter_rows,
)

_CODES_TYPE = pa.list_(pa.int64())
_PAGE_FIELDS = {
    "group": pa.int64(),
    "block": pa.int32(),
    "page": pa.int64(),
    "page_id": pa.int64(),
    "path": pa.string(),
}
_SEARCH_FIELDS = {
    "codes": _CODES_TYPE,
    "sizes": pa.list_(pa.int32()),
    "need": pa.float64(),
}
_MEMBER_SCHEMA = pa.schema(
    _PAGE_FIELDS | _SEARCH_FIELDS | {"side": pa.int32(), "steps": pa.int64()}
)
_PART_SUMMARY_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "block": pa.int32(),
        "n_pages": pa.int64(),
        "common": _CODES_TYPE,
        "first": _CODES_TYPE,
    }
)


class _Member(NamedTuple):
    """A page in its own block, a cross-block probe (``side`` set) or a match (``side`` set, no ``block``)."""

    group: int
    block: int | None
    page: int
    page_id: int | None
    path: str
    codes: list[int]
    sizes: list[int] | None
    need: float | None
    side: int | None
    steps: int | None

    def differs_from(self, codes: frozenset[int]) -> bool:
        return (
            sum(size for code, size in zip(self.codes, self.sizes) if code not in codes)
            >= self.need
        )

    def answer(self, other: "_Member", side: int, steps: int) -> "_Member":
        return _Member(
            self.group,
            None,
            self.page,
            other.page_id,
            other.path,
            other.codes,
            None,
            None,
            side,
            steps,
        )


_Parts = Iterator[list[_Member]]


def find_nearest_non_duplicates(members: DataFrame) -> DataFrame:
    """Return the nearest non-duplicate, ``other``, for each ``group``, ``page`` and ``side`` (-1 or 1).

    ``other`` is a struct of ``steps``, ``page_id``, ``path`` and ``codes``.

    ``members`` is scanned several times. It must have ``group``, ``page``, ``page_id``, ``path`` and ``url``, plus
    line hashes (``codes``) and ``sizes``. A candidate is a non-duplicate if the sizes of the lines it lacks sum to
    at least ``need``. A member with a null ``need`` can be matched by others, but no search is run for it.
    """
    sort_cols = (
        F.hex("group"),
        "path",
        "url",
        col("page_id").cast("string"),
        F.hex("page"),
    )
    sort_key = concat_ws("\0", *sort_cols).cast("binary")
    ranges = KeyRanges(members.select(sort_key.alias("key")))
    block_members = members.withColumns(
        {
            "block": ranges.block_of(sort_key),
            "side": lit(None).cast("int"),
            "steps": lit(None).cast("long"),
        }
    ).select(*_MEMBER_SCHEMA.names, "url")

    def map_blocks(
        df: DataFrame, work: Callable[[_Parts], Iterator[tuple]], schema: pa.Schema
    ) -> DataFrame:
        sorted_df = (
            ranges.deal(df)
            .sortWithinPartitions("block", sort_key)
            .select(*_MEMBER_SCHEMA.names)
        )
        return map_batches(
            sorted_df,
            partial(_map_parts, work=work, schema=schema),
            from_arrow_schema(schema),
        )

    summaries_by_group = defaultdict(list)
    for group, block, n_pages, common_codes, first_codes in sorted(
        map_blocks(
            block_members, _summarize_boundary_parts, _PART_SUMMARY_SCHEMA
        ).collect()
    ):
        summaries_by_group[group].append(
            (block, n_pages, frozenset(common_codes), frozenset(first_codes))
        )
    split_groups = {
        group: summaries
        for group, summaries in summaries_by_group.items()
        if len(summaries) > 1
    }
    local_search = partial(
        _search_local_block,
        cut=members.sparkSession.sparkContext.broadcast(split_groups),
    )
    local_results = materialize(map_blocks(block_members, local_search, _MEMBER_SCHEMA))

    neighbor = struct("steps", "page_id", "path", "codes")
    local_matches = local_results.where(isnull("block")).select(
        "group", "page", "side", neighbor.alias("other")
    )
    if not split_groups:
        return local_matches
    candidates = block_members.where(col("group").isin(list(split_groups)))
    probes = local_results.where(isnotnull("block"))
    cross_block_matches = map_blocks(
        candidates.unionByName(probes, allowMissingColumns=True),
        _resolve_cross_block_probes,
        _MEMBER_SCHEMA,
    )
    return local_matches.unionByName(
        materialize(
            cross_block_matches.groupBy("group", "page", "side").agg(
                F.min(neighbor).alias("other")
            )
        )
    )


def _map_parts(
    batches: Batches, work: Callable[[_Parts], Iterator[tuple]], schema: pa.Schema
) -> Batches:
    parts = groupby(
        map(_Member._make, iter_rows(batches)), attrgetter("group", "block")
    )
    results = work(list(part) for _, part in parts)
    for rows in iter_chunks(
        results,
        lambda row: sum(32 * len(value) for value in row if isinstance(value, list)),
    ):
        yield rows_to_batch(rows, schema)


def _summarize_boundary_parts(parts: _Parts) -> Iterator[tuple]:
    """Summarize the first and last group of each block, the only ones that can span multiple blocks."""
    boundary_summaries = defaultdict(list)
    for first, *rest in parts:
        common_codes = set(first.codes).intersection(*(member.codes for member in rest))
        boundary_summaries[first.block][1:] = [
            (first.group, first.block, 1 + len(rest), list(common_codes), first.codes)
        ]
    for summaries in boundary_summaries.values():
        yield from summaries


def _search_local_block(parts: _Parts, cut: Broadcast) -> Iterator[_Member]:
    for local_pages in parts:
        tree = _CommonLinesTree(local_pages)
        for idx, page in enumerate(local_pages):
            for side in () if page.need is None else (-1, 1):
                match_idx = tree.first_non_copy(page, idx + side, side)
                if 0 <= match_idx < len(local_pages):
                    yield page.answer(
                        local_pages[match_idx], side, abs(match_idx - idx)
                    )
                else:
                    yield from _build_cross_block_probes(
                        page, side, abs(match_idx - idx), cut.value.get(page.group, [])
                    )


def _build_cross_block_probes(
    page: _Member, side: int, steps: int, summaries: list[tuple]
) -> Iterator[_Member]:
    """Yield a probe for each block that may contain a non-duplicate, stopping at the first known to contain one."""
    for block, n_pages, common_codes, first_codes in summaries[::side]:
        if (block - page.block) * side > 0:
            if page.differs_from(common_codes):
                yield page._replace(block=block, side=side, steps=steps)
                if page.differs_from(first_codes):
                    return
            steps += n_pages


def _resolve_cross_block_probes(parts: _Parts) -> Iterator[_Member]:
    for members in parts:
        local_pages = [member for member in members if not member.side]
        tree = _CommonLinesTree(local_pages)
        for probe in filter(attrgetter("side"), members):
            start = 0 if probe.side > 0 else len(local_pages) - 1
            match_idx = tree.first_non_copy(probe, start, probe.side)
            if 0 <= match_idx < len(local_pages):
                yield probe.answer(
                    local_pages[match_idx],
                    probe.side,
                    probe.steps + abs(match_idx - start),
                )


class _CommonLinesTree:
    """Segment tree of the line hashes common to each aligned run of 1, 2, 4, ... pages, computed on demand."""

    def __init__(self, pages: list[_Member]):
        self._pages, self._known = pages, {}

    def first_non_copy(self, page: _Member, idx: int, side: int) -> int:
        """Return the index of the first non-duplicate from ``idx`` towards ``side``, or one past that end if none."""
        level = 0
        while 0 <= idx < len(self._pages):
            node = idx >> level
            if not page.differs_from(self._common(level, node)):
                idx = (node + 1) << level if side > 0 else (node << level) - 1
                level += 1
            elif level:
                level -= 1
            else:
                break
        return min(idx, len(self._pages))

    def _common(self, level: int, node: int) -> frozenset[int]:
        if not level:
            return frozenset(self._pages[node].codes)
        if (level, node) not in self._known:
            right_child = min(2 * node + 1, (len(self._pages) - 1) >> (level - 1))
            self._known[level, node] = self._common(level - 1, 2 * node) & self._common(
                level - 1, right_child
            )
        return self._known[level, node]
