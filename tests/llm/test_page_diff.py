"""All inline HTML pages in this module are synthetic test data."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from loadbay.llm import key_ranges
from loadbay.llm.alignment import lcs_indices
from loadbay.llm.html_lines import text_lines
from loadbay.llm.page_diff import extract_main_text
from loadbay.llm.page_partners import find_nearest_non_duplicates
from loadbay.llm.reports import page_texts
from tests.llm.support import generate_text, with_clashing_columns
from tests.support.compare import to_multiset, read_dataset_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<body><div>The Daily {section}</div><div>Home | About</div>{body}<div>All rights kept by {section}</div>"


def extract_page_texts(spark, rows) -> dict:
    return {
        row.page_id: row.text
        for row in extract_main_text(
            spark.createDataFrame(rows, PAGES_SCHEMA)
        ).collect()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for line in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if line == candidate else max(prev_row[j + 1], row[j])
            )
    indices = sorted(lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == row[-1]
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<title>t</title><p>a &amp; b&#33;\n <b>c</b>d<br>e<p>f",
            ["a & b! cd e", "f"],
        ),
        (
            '<script>s = "</p>"</script><style>p{}</style><!-- c -->x<div hidden>y</div>',
            ["x"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("a < b</i></div><![odd]><p>c &lt;p&gt;", ["a < b", "c <p>"]),
        ('<p>kept <span class="ad">advert</span>too', ["kept too"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("kept" + "<a " * 200_000, ["kept"]),
        (f"a&#{'9' * 5000};b &amp", ["a\ufffdb &"]),
    ],
    ids=[
        "inline",
        "invisible",
        "unclosed",
        "malformed",
        "inline advert",
        "deep",
        "cut off",
        "references",
    ],
)
def test_extracts_text_lines_from_html(source, lines):
    assert text_lines(source)[0] == lines


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_dataset_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert to_multiset(
        page_texts(spark, sample_dir).select("page_id", "url", "text", "n_chars")
    ) == to_multiset(expected)


def test_diffing_alone_removes_section_templates_across_blocks(spark, monkeypatch):
    rows = [
        (
            n,
            f"https://site{n % 2}.example/{section}/{n}",
            unmarked_page(section, generate_text(n, 20), generate_text(-n - 1, 25)),
        )
        for n, section in enumerate(["news", "shop", "wiki"] * 60)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    single_block_result = to_multiset(extract_main_text(pages_df))
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 8)
    assert to_multiset(extract_main_text(pages_df)) == single_block_result
    assert extract_page_texts(spark, rows) == {
        n: f"{generate_text(n, 20)}\n\n{generate_text(-n - 1, 25)}" for n, _, _ in rows
    }


def rotating_pages(n_pages: int, period: int) -> list[tuple]:
    return [
        (
            n,
            f"http://a.example/{n:04}",
            unmarked_page("news", f"Offer {n % period}", generate_text(n, 30)),
        )
        for n in range(n_pages)
    ]


@pytest.mark.parametrize(("n_pages", "period"), [(25, 7), (400, 7), (400, 150)])
def test_removes_unmarked_ads_regardless_of_rotation_period(
    spark, monkeypatch, n_pages, period
):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 8)
    result_df = extract_main_text(
        spark.createDataFrame(rotating_pages(n_pages, period), PAGES_SCHEMA)
    )
    columns = ["page_id", "text", "n_partners", "n_shared_lines", "n_marked_lines"]
    assert to_multiset(result_df.select(columns)) == to_multiset(
        (n, generate_text(n, 30), 2, 4, 0) for n in range(n_pages)
    )


def test_neighbor_search_skips_long_runs_of_duplicates(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 8)
    lines_by_url = {
        f"http://a.example/story?sid={n}": [generate_text(1)] for n in range(1000)
    }
    lines_by_url |= {
        f"http://b.example/story/{n}": [generate_text(1), f"Read {n} times"]
        for n in range(1000)
    }
    lines_by_url |= {
        f"http://c.example/story?sid={n}": [generate_text(1), f"Read {n} times"]
        for n in range(1000)
    }
    lines_by_url |= dict.fromkeys(
        ["http://a.example/tale", "http://b.example/tale", "http://c.example/fable"],
        [generate_text(2)],
    )
    rows = [
        (n, url, unmarked_page("news", *lines))
        for n, (url, lines) in enumerate(lines_by_url.items())
    ]
    assert extract_page_texts(spark, rows) == {
        n: "\n\n".join(lines) for n, lines in enumerate(lines_by_url.values())
    }


def test_blockwise_neighbor_search_matches_linear_scan(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 8)
    rng = random.Random(3)
    line_hashes = [
        [line_hash for line_hash in range(6) if rng.random() < 0.97] for _ in range(600)
    ]
    min_diff_sizes = [float(rng.randint(0, 3)) for _ in line_hashes]
    expected = []
    for n, page_hashes in enumerate(line_hashes):
        for side, candidates in ((-1, range(n - 1, -1, -1)), (1, range(n + 1, 600))):
            matches = [
                m
                for m in candidates
                if m // 500 == n // 500
                and len(set(page_hashes) - set(line_hashes[m])) >= min_diff_sizes[n]
            ]
            expected += [(n, side, m, abs(m - n)) for m in matches[:1]]
    pages_df = spark.createDataFrame(
        [
            (
                n // 500,
                n,
                n,
                f"/{n:04}",
                "",
                page_hashes,
                [1] * len(page_hashes),
                min_diff_sizes[n],
            )
            for n, page_hashes in enumerate(line_hashes)
        ],
        "group long, page long, page_id long, path string, url string,"
        " codes array<long>, sizes array<int>, need double",
    )
    assert to_multiset(
        find_nearest_non_duplicates(pages_df).select(
            "page", "side", "other.page_id", "other.steps"
        )
    ) == to_multiset(expected)


def test_finds_single_neighbor_across_block_boundary(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 8)
    rows = [
        (
            n,
            f"http://a.example/{n:04}",
            unmarked_page("news", f"Offer {n // 14} {n % 7}", generate_text(n, 30)),
        )
        for n in range(280)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        (n, generate_text(n, 30)) for n in range(280)
    )


def test_keeps_paragraph_quoted_by_non_adjacent_page(spark):
    rows = rotating_pages(9, period=4)
    for n in (0, 4):
        rows[n] = (*rows[n][:2], f"{rows[n][2]}<p>A quotation.</p>")
    texts_by_id = extract_page_texts(spark, rows)
    assert [texts_by_id[n] for n in (0, 4)] == [
        f"{generate_text(n, 30)}\n\nA quotation." for n in (0, 4)
    ]


def test_does_not_diff_against_duplicates_or_other_hosts(spark):
    rows = [
        (1, "http://a.example/story", unmarked_page("news", generate_text(1))),
        (
            2,
            "http://a.example/story?ref=feed",
            unmarked_page("news", generate_text(1), "Read 7 times"),
        ),
        (3, "http://a.example/tale", unmarked_page("news", generate_text(2))),
        (4, "http://b.example/tale", "<div>Home | About</div>"),
    ]
    assert extract_page_texts(spark, rows) == {
        1: generate_text(1),
        2: f"{generate_text(1)}\n\nRead 7 times",
        3: generate_text(2),
        4: "Home | About",
    }


def long_template_page(section: int, *paragraphs: str) -> str:
    """Build a page with over 2,000 characters of unmarked boilerplate, including one duplicate line."""
    template = [generate_text(1000 * section + n, 20) for n in range(24)]
    return "".join(
        f"<div>{line}</div>"
        for line in [*template[:12], *paragraphs, *template[12:], template[0]]
    )


def test_extracts_short_article_from_long_template(spark):
    content_by_url = {
        f"http://pair.example/{n}": (1, [generate_text(n, 25)]) for n in range(2)
    }
    content_by_url |= {
        f"http://query.example/?id={n}": (1, [generate_text(n, 25)]) for n in range(5)
    }
    content_by_url |= {
        f"http://tiny.example/{n}": (1, [generate_text(n, 3)]) for n in range(5)
    }
    content_by_url |= {
        f"http://sections.example/{n % 3}/{n}": (1 + n % 3, [generate_text(n, 25)])
        for n in range(36)
    }
    content_by_url |= {
        f"http://copies.example/{n % 3}?sid={n}": (
            1,
            [generate_text(n % 3, 25), f"Read {n} times"],
        )
        for n in range(36)
    }
    rows = [
        (n, url, long_template_page(section, *lines))
        for n, (url, (section, lines)) in enumerate(content_by_url.items())
    ]
    assert extract_page_texts(spark, rows) == {
        n: "\n\n".join(lines) for n, (_, lines) in enumerate(content_by_url.values())
    }


def test_near_duplicates_are_not_treated_as_short_articles(spark):
    lines_by_url = {
        f"http://alone.example/story?sid={n}": [generate_text(0), f"Read {n} times"]
        for n in range(20)
    }
    lines_by_url |= {
        f"http://pair.example/story/{n}": [generate_text(0), f"Read {n} times"]
        for n in range(2)
    }
    lines_by_url |= {
        f"http://versions.example/story/{n}": [
            generate_text(0, 600),
            generate_text(n + 1, 20),
        ]
        for n in range(3)
    }
    lines_by_url |= {
        f"http://versions.example/tale/{n}": [generate_text(n + 10)] for n in range(5)
    }
    texts_by_id = extract_page_texts(
        spark,
        [
            (n, url, unmarked_page("news", *lines))
            for n, (url, lines) in enumerate(lines_by_url.items())
        ],
    )
    assert all(
        "\n\n".join(lines) in texts_by_id[n]
        for n, lines in enumerate(lines_by_url.values())
    )


def test_keeps_shared_article_text_and_removes_dynamic_boilerplate(spark):
    def build_page(n: int) -> str:
        return (
            f"<header>Site {n}</header><nav>Menu {n}</nav><div class='topAd'>Advert {n}</div><main class='has-sidebar'>"
            f"<article><header><h1>Title {n}</h1></header><p>A stock phrase.<p>{generate_text(n)}</p><div>Print this</div>"
            f"<form>Search {n}</form><section id='comments'><article><p>Comment {n}</article></section></article>"
            f"<div>Teaser {n}</div></main><aside>Side {n}</aside><footer>End {n}</footer>"
        )

    rows = [(n, f"http://a.example/{n}", build_page(n)) for n in (1, 2)]
    assert extract_page_texts(spark, rows) == {
        n: f"Title {n}\n\nA stock phrase.\n\n{generate_text(n)}" for n in (1, 2)
    }


def test_keeps_articles_inside_layout_wrappers_and_removes_long_comments(spark):
    article_html = f"<h1>Title</h1><p>{generate_text(1)}</p>"
    rows = [
        (
            1,
            None,
            f"<form><div class='page sidebar-left'><div id='sidebar'>Side</div>{article_html}</div></form>",
        ),
        (
            2,
            None,
            f"<div class='header'><h1>Site</h1></div><article class='post comments-open'>{article_html}</article>",
        ),
        (
            3,
            None,
            f"<div>{article_html}</div><div class='comments'><p>{generate_text(2, 900)}</div>",
        ),
    ]
    assert extract_page_texts(spark, rows) == dict.fromkeys(
        (1, 2, 3), f"Title\n\n{generate_text(1)}"
    )


def test_parsed_text_is_never_shuffled(spark, monkeypatch, capsys, as_on_a_cluster):
    original_write = DataFrameWriter.parquet
    databases_before = to_multiset(spark.sql("SHOW DATABASES"))

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = rotating_pages(25, period=7) * 2
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    result_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search(r"\blines#", columns)
    ]
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        (n, generate_text(n, 30)) for n, _, _ in rows
    )
    assert to_multiset(spark.sql("SHOW DATABASES")) == databases_before


def test_edge_case_rows(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example/", None),
        (3, "nonsense", ""),
        (None, "http://b.example/", "<p>twice"),
        (None, "http://b.example/", "<p>twice"),
        (4, "http://c.example/1", unmarked_page("news", *many_lines)),
        (5, "http://c.example/2", unmarked_page("news", generate_text(5))),
    ]
    result_df = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    ).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        [
            (1, "no url"),
            (2, ""),
            (3, ""),
            (None, "twice"),
            (None, "twice"),
            (4, "\n\n".join(many_lines)),
            (5, generate_text(5)),
        ]
    )


def test_empty_table(spark):
    assert extract_page_texts(spark, []) == {}
