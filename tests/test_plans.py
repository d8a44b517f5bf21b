"""Tests for the physical plans Spark generates for large inputs."""

import re

import pytest

from loadbay.operators import skew
from loadbay.operators.responses import ResponseValidator, summarize_responses
from loadbay.operators.words import observe_text_metrics, tokenize
from loadbay.plans.images import examples, product_pictures
from loadbay.plans.keywords import phrases, redundancy
from loadbay.plans.people import feed
from loadbay.plans.products import catalog, gate, ingest, reach, upsert
from loadbay.plans.text import vocabulary
from loadbay.sources.datasets import read_dataset, read_searches
from tests.support.compare import to_multiset
from tests.support.products import item, create_keywords_df, create_results_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(report):
        report(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        catalog.product_catalog,
        examples.encode_item_examples,
        feed.conform_person_feed,
        gate.gate_keyword_batches,
        gate.gate_lost_products,
        gate.slice_ingest_report,
        ingest.search_hits,
        phrases.keyword_suggestions,
        phrases.keyword_title_relevance,
        product_pictures.missing_product_images,
        upsert.product_table_diff,
        vocabulary.product_word_counts,
    ],
)
def test_reports_run_in_jvm_use_equi_joins_and_prune_unused_item_fields(
    plan_of, report
):
    plan = plan_of(report)
    assert not re.findall("Python|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.findall("ReadSchema: .*detail_page_link", plan)


def test_slice_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(slice_index,1)" in plan_of(ingest.slice_keywords)


def test_top_phrases_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(phrases.keyword_suggestions)
    )


@pytest.mark.parametrize("n_products", [30, 60])
def test_bigram_partition_count_scales_with_listing_count(
    spark, plan_of, monkeypatch, n_products
):
    monkeypatch.setattr(phrases, "LISTINGS_PER_TASK", 10)
    items = [
        item(f"P{n}", title=title)
        for n in range(n_products)
        for title in ("Red hat, red hat", "big red hat")
    ]
    suggestions_df = phrases.suggest_phrases(
        create_keywords_df(spark, "hat red"), create_results_df(spark, hats=items)
    )
    plan = plan_of(lambda *_: suggestions_df)
    assert re.search(
        rf"hashpartitioning\(search_index#\d+, asin#\d+, {len(items) // 10}\)", plan
    )
    assert not re.search(r"hashpartitioning\(.*phrase#.*asin#", plan)
    assert to_multiset(suggestions_df) == to_multiset(
        [("All", 1, "big red", n_products), ("All", 2, "red hat", n_products)]
    )


@pytest.mark.parametrize(("copies", "is_worth_it"), [(1, False), (4, True)])
def test_titles_are_shuffled_for_deduplication_only_when_duplicates_are_common(
    spark, capsys, copies, is_worth_it
):
    results_df = create_results_df(spark, hats=[item("A")] * copies)
    suggestions_df = phrases.suggest_phrases(
        create_keywords_df(spark, "red hat"), results_df
    )
    assert to_multiset(suggestions_df) == to_multiset([("All", 1, "title a", 1)])
    suggestions_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert bool(re.search(r"hashpartitioning\(.*title#", final_plan)) == is_worth_it


def test_only_hot_product_titles_are_shuffled_twice(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 40)
    items = [
        *(item(f"P{n}") for n in range(500)),
        *(item("hot", title=f"hat {n}") for n in range(100)),
    ]
    titles_df = create_results_df(spark, hats=items).select(
        "search_index", "item.asin", "item.title"
    )
    regular_asins, hot_asins = (
        [row.asin for row in df.collect()]
        for df in phrases._split_hot_products(titles_df, len(items))
    )
    assert sorted(regular_asins + hot_asins) == sorted(
        listing["asin"] for listing in items
    )
    assert "hot" not in regular_asins and len(regular_asins) > 450


@pytest.mark.parametrize("copies", [1, 4])
@pytest.mark.parametrize("rows_per_part", [1, 5, 2_000])
def test_product_is_counted_once_per_bigram_despite_duplicates_and_skew(
    spark, monkeypatch, rows_per_part, copies
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", rows_per_part)
    titles_by_asin = {
        "renamed": ["Red hat, red hat", "big red hat", "wool", None],
        "hot": [f"red {n} hat" for n in range(20)],
        "mute": [None, "", "42"],
        "": ["old hat"],
        None: ["red hat", "no code"],
    }
    items = [
        None,
        *(
            item(asin, title=title)
            for asin, titles in titles_by_asin.items()
            for title in titles
        ),
    ]
    keywords_df = create_keywords_df(spark, "BIG red", None)
    suggestions_df = phrases.suggest_phrases(
        keywords_df, create_results_df(spark, hats=items * copies)
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [("All", 1, "red hat", 2), ("All", 2, "hat red", 1), ("All", 3, "old hat", 1)]
    )


def test_empty_results_produce_no_suggestions(spark):
    assert phrases.suggest_phrases(
        create_keywords_df(spark, "red hat"), create_results_df(spark)
    ).isEmpty()


def test_search_overlap_uses_integer_ids_instead_of_string_keys(plan_of):
    plan = plan_of(redundancy.overlapping_searches)
    types = re.findall(r"[<,](element|small|large):(\w+)", plan)
    assert set(types) == {
        ("element", "bigint"),
        ("small", "bigint"),
        ("large", "bigint"),
    }


def test_tokens_keep_asin_only_for_hot_or_multi_text_products(spark, monkeypatch):
    tokenizer_inputs = []
    monkeypatch.setattr(
        vocabulary, "tokenize", lambda df: tokenizer_inputs.append(df) or tokenize(df)
    )
    items = [
        *[item("plain")] * 2,
        item("renamed"),
        item("renamed", title="other"),
        *[item("hot")] * 20,
    ]
    vocabulary.count_product_words(
        create_keywords_df(spark, "hats"), create_results_df(spark, hats=items)
    )
    assert {row.asin for row in tokenizer_inputs[0].collect()} - {None} == {
        "renamed",
        "hot",
    }


def test_features_are_shuffled_as_string_instead_of_array(plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(vocabulary.product_word_counts)
    )
    assert set(re.findall(r"(\w*features)#", "".join(exchange_inputs))) == {
        "in_features"
    }


def test_text_metrics_are_observed_after_the_last_shuffle(plan_of):
    """Metrics observed before a shuffle would double-count re-executed tasks."""
    plan = plan_of(
        lambda spark, data_dir: observe_text_metrics(
            read_dataset(spark, data_dir, "text_lines")
        )[0]
    )
    assert plan.index("CollectMetrics") < plan.index("Exchange")


def test_approx_slice_overlap_joins_only_sketches(plan_of):
    assert "search_results" not in plan_of(reach.approx_slice_overlap)


def test_response_summary_uses_single_column_pruned_scan(plan_of):
    plan = plan_of(
        lambda spark, data_dir: summarize_responses(
            read_dataset(spark, data_dir, "search_results")
        )
    )
    assert re.findall("ReadSchema: .*(item:.*)>", plan) == [
        "item:struct<l_image:struct<url:string>>"
    ]


@pytest.mark.parametrize(
    "report",
    [ingest.product_preview, gate.gate_lost_products, gate.slice_ingest_report],
)
def test_results_are_scanned_once_after_summary(plan_of, report):
    assert len(re.findall("ReadSchema: .*item:", plan_of(report))) == 1


def test_rejected_requests_are_computed_from_summary_only(plan_of):
    def get_rejected_requests(spark, data_dir):
        keywords_df, results_df = read_searches(spark, data_dir)
        return ResponseValidator(results_df).rejected(keywords_df)

    assert "item:" not in plan_of(get_rejected_requests)


def test_broadcasting_requests_shuffles_only_high_fanout_responses(spark, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    validator = ResponseValidator(
        create_results_df(
            spark, hot=[item(f"H{n}") for n in range(100)], cold=[item("C")]
        )
    )
    assert "hashpartitioning" not in plan_of(
        lambda *_: validator.hits(create_keywords_df(spark, "hot", "cold", "cold"))
    )

    hits_df = validator.hits(create_keywords_df(spark, *["hot"] * 20, "cold", "cold"))
    partition_counts_df = (
        hits_df.selectExpr("keywords", "spark_partition_id()")
        .distinct()
        .groupBy("keywords")
        .count()
    )
    assert dict(partition_counts_df.collect()) == {"hot": 4, "cold": 1}
    assert hits_df.count() == 2002
