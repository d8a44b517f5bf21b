"""Test that sketches stay within their error bounds and models outperform their baselines on held-out rows."""

import math
import re
from collections import Counter
from itertools import combinations
from statistics import mean, median
from zlib import crc32

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadbay.plans.models.departments import classify_departments, department_classifier
from loadbay.plans.models.image_labels import image_label_classifier
from loadbay.plans.models.price_model import estimate_prices, price_estimator
from loadbay.plans.products.prices import approx_price_quantiles
from loadbay.plans.products.reach import (
    approx_distinct_products,
    approx_slice_overlap,
    daily_sketches,
    rolling_reach,
    slice_overlap,
)
from loadbay.plans.text.vocabulary import approx_frequent_words, frequent_words
from loadbay.sources.datasets import read_dataset
from tests.support.compare import read_dataset_rows, fetch_sql_rows
from tests.support.formats import parse_manifest_line, decode_png_pixels
from tests.support.products import item, create_keywords_df, create_results_df


def test_daily_and_weekly_distinct_counts_are_within_error_bounds(spark, data_dir):
    query = """SELECT search_index, fetched_at::DATE, list(item.asin)
                FROM search_results WHERE item.asin NOT NULL GROUP BY 1, 2"""
    daily_asins = {
        (department, day): set(asins)
        for department, day, asins in fetch_sql_rows(data_dir, query)
    }
    rows = approx_distinct_products(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_asins)
    for department, day, *estimates in rows:
        window_sets = [
            asins
            for (d, other_day), asins in daily_asins.items()
            if d == department and 0 <= (day - other_day).days < 7
        ]
        for estimate, exact in zip(
            estimates,
            (len(daily_asins[department, day]), len(set().union(*window_sets))),
        ):
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_slice_overlap_matches_exact_counts(spark, data_dir):
    query = """SELECT slice_index, list(item.asin)
               FROM search_keywords JOIN search_results USING (keywords, search_index)
               WHERE slice_index NOT NULL AND item.asin NOT NULL GROUP BY 1"""
    slices = {index: set(asins) for index, asins in fetch_sql_rows(data_dir, query)}
    assert sorted(approx_slice_overlap(spark, data_dir).collect()) == [
        (a, b, len(slices[a] | slices[b]), len(slices[a] & slices[b]))
        for a, b in combinations(sorted(slices), 2)
    ]


def test_sketches_are_within_error_bounds_at_high_cardinality(spark):
    results_df = spark.range(600_000).selectExpr(
        "if(id < 300000, 'a', 'b') AS keywords",
        "'All' AS search_index",
        "named_struct('asin', string(id % 500000)) AS item",
        "timestamp_seconds(86400 * (id div 300000)) AS fetched_at",
    )
    first_day, second_day = sorted(rolling_reach(daily_sketches(results_df)).collect())
    assert (
        abs(first_day.day_products - 300_000) < 9_000
        and abs(second_day.week_products - 500_000) < 15_000
    )
    [overlap] = slice_overlap(
        create_keywords_df(spark, "a", "b", slices=[1, 2]), results_df
    ).collect()
    assert (
        abs(overlap.n_either - 500_000) < 10_000
        and abs(overlap.n_both - 100_000) < 10_000
    )


def test_price_quantiles_are_within_rank_error_bounds(spark, data_dir):
    query = """SELECT search_index, item.price.currency_code, list_sort(list(TRY_CAST(item.price.amount AS BIGINT)))
                FROM search_results WHERE regexp_full_match(item.price.amount, '[0-9]{1,15}') GROUP BY 1, 2"""
    prices_by_group = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, query)}
    rows = approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_prices for row in rows} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, cents in enumerate(prices_by_group[row[:2]], start=1)
                if cents == estimate
            ]
            assert (
                min(abs(rank - quantile * row.n_prices) for rank in ranks)
                <= 0.005 * row.n_prices + 1
            )


def assert_frequent_words(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.word: row.estimate for row in rows}
    assert {row.total_words for row in rows} == {total}
    assert {word for word, n in exact_counts.items() if n >= total / 1_000} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact_counts[word] >= total / 2_000 >= abs(estimate - exact_counts[word])


def test_frequent_word_counts_are_within_error_bounds(spark, data_dir):
    text = "\n".join(row["line"] for row in read_dataset_rows(data_dir, "text_lines"))
    assert_frequent_words(
        approx_frequent_words(spark, data_dir).collect(),
        Counter(re.findall("[A-Za-z']+", text)),
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id_expr = "CASE WHEN id % 10 = 0 THEN id % 1000 WHEN id % 10 = 1 THEN id % 2010 ELSE id END"
    word_expr = f"translate(string({word_id_expr}), '0123456789', 'abcdefghij')"
    lines_df = spark.range(400_000, numPartitions=5).selectExpr(f"{word_expr} AS line")
    assert_frequent_words(
        frequent_words(lines_df).collect(),
        Counter(lines_df.toArrow()["line"].to_pylist()),
    )


def accuracy(rows, label_col):
    assert all(row.held_out == (crc32(row[0].encode()) % 5 == 0) for row in rows)
    assert {row.predicted for row in rows} <= {
        row[label_col] for row in rows if not row.held_out
    } - {None}
    return mean(
        row.predicted == row[label_col]
        for row in rows
        if row.held_out and row[label_col] is not None
    )


def test_department_classifier_accuracy_on_held_out_products(spark, sample_dir):
    assert (
        accuracy(department_classifier(spark, sample_dir).collect(), "department")
        >= 0.8
    )


def test_image_label_classifier_accuracy_on_held_out_images(spark, sample_dir):
    rows = image_label_classifier(spark, sample_dir).collect()
    entries = {
        parse_manifest_line(row["line"])
        for row in read_dataset_rows(sample_dir, "manifest_lines")
    }
    decodable_files = [
        row["filename"]
        for row in read_dataset_rows(sample_dir, "image_files")
        if decode_png_pixels(row["content"])
    ]
    labels_by_file = {
        name: [label for n, label in entries if n == name and label in range(10)]
        for name in decodable_files
    }
    assert dict(row[:2] for row in rows) == {
        name: x[0] if len(x) == 1 else None for name, x in labels_by_file.items()
    }
    assert accuracy(rows, "label") >= 0.8


def test_price_estimator_outperforms_median_baseline_on_held_out_products(
    spark, sample_dir
):
    rows = price_estimator(spark, sample_dir).collect()
    assert all(0 < row.predicted_cents < math.inf for row in rows)
    baseline_cents = median(row.cents for row in rows if row.cents and not row.held_out)
    held_out_rows = [row for row in rows if row.cents and row.held_out]
    model_error = mean(
        abs(math.log(row.predicted_cents / row.cents)) for row in held_out_rows
    )
    assert model_error <= 0.65 * mean(
        abs(math.log(baseline_cents / row.cents)) for row in held_out_rows
    )


def test_models_return_one_row_per_titled_product(spark, awkward_dir):
    query = """SELECT item.asin, min(TRY_CAST(item.price.amount AS BIGINT)) FILTER (item.price.currency_code = 'USD'
                      AND regexp_full_match(item.price.amount, '[0-9]{1,15}') AND trim(item.price.amount, '0') <> '')
                  FROM search_results WHERE item.asin NOT NULL GROUP BY 1 HAVING count(item.title) > 0"""
    expected = sorted(fetch_sql_rows(awkward_dir, query))
    assert (
        sorted(row[:2] for row in price_estimator(spark, awkward_dir).collect())
        == expected
    )
    predictions = department_classifier(spark, awkward_dir).collect()
    assert sorted(row.asin for row in predictions) == [asin for asin, _ in expected]


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir):
    results_df = read_dataset(spark, awkward_dir, "search_results")
    is_held_out = F.crc32(col("item.asin").cast("binary")) % 5 == 0
    relabelled_df = results_df.withColumn(
        "search_index", when(is_held_out, "Toys").otherwise(col("search_index"))
    )
    repriced_df = results_df.withColumn(
        "item",
        when(is_held_out, col("item").withField("price.amount", lit("1"))).otherwise(
            col("item")
        ),
    )

    def get_predictions(df):
        return {row.asin: row[-1] for row in df.collect()}

    assert get_predictions(classify_departments(relabelled_df)) == get_predictions(
        classify_departments(results_df)
    )
    before = get_predictions(estimate_prices(results_df))
    after = get_predictions(estimate_prices(repriced_df))
    assert all(math.isclose(before[asin], after[asin], rel_tol=1e-4) for asin in before)


def test_constant_training_label_is_predicted_for_all_rows(spark):
    results_df = create_results_df(
        spark, a=[item("A", "250"), item("B"), item("C", "250", title="")]
    )
    results_df = results_df.withColumn("search_index", lit("Shoes"))
    assert {row.predicted for row in classify_departments(results_df).collect()} == {
        "Shoes"
    }
    assert all(
        math.isclose(row.predicted_cents, 250)
        for row in estimate_prices(results_df).collect()
    )
