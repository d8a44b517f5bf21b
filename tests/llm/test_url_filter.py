import random

from loadbay.llm import key_ranges
from loadbay.llm.reports import URL_RULES, url_verdicts
from loadbay.llm.url_filter import judge_urls, create_rules_df
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support.compare import to_multiset

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert to_multiset(url_verdicts(spark, sample_dir)) == to_multiset(
        run_reference_sql(sample_dir, "url_verdicts")
    )


def test_nested_rules_across_blocks_match_brute_force(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(key_ranges, "SAMPLES_PER_BLOCK", 4)
    rng = random.Random(7)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(
                ["a", "b", "a-b", "é", ""], [5, 3, 1, 1, 0.3], k=rng.randint(1, 4)
            )
        )
        return host, "/" + "".join(rng.choices("x/!\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(250)
    ]
    pages = [generate_host_and_path() for _ in range(900)]
    expected = []
    for n, (host, path) in enumerate(pages):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "review", None))
        expected.append((n, host, path, rule, verdict))
    urls_df = spark.createDataFrame(
        [(n, f"http://{host}{path}?q") for n, (host, path) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    assert to_multiset(
        judge_urls(
            urls_df, spark.createDataFrame(rules, RULES_SCHEMA), default="review"
        )
    ) == to_multiset(expected)


def test_edge_case_rows(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com?next=http://b.com/de/": ("a.com", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.com/de/\n"
        + "x" * 100_000: ("É.com", "/de/\n" + "x" * 100_000, "com/de/", "block"),
    }
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    invalid_rules_df = spark.createDataFrame(
        [(None, "org", "/"), ("block", None, "/"), ("block", "com", "#")], RULES_SCHEMA
    )
    result_df = judge_urls(
        pages_df, create_rules_df(spark, URL_RULES).union(invalid_rules_df)
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, *row) for row in cases.values()] * 2
    )


def test_empty_tables(spark):
    pages_df = spark.createDataFrame([(1, "http://a.org/")], PAGES_SCHEMA)
    rules_df = create_rules_df(spark, URL_RULES)
    assert judge_urls(pages_df.limit(0), rules_df).collect() == []
    assert to_multiset(judge_urls(pages_df, rules_df.limit(0))) == to_multiset(
        [(1, "a.org", "/", None, "allow")]
    )
