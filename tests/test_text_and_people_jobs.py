import pytest
from pyspark.sql.types import StructType

from loadbay.errors import LoadRejectedError
from loadbay.operators.json_records import conform_json
from loadbay.plans.people.load import load_ids, load_json_lines, load_seeded
from loadbay.plans.text.vocabulary import count_product_words
from loadbay.plans.text.word_count import count_file_words
from loadbay.schemas import PERSON_SCHEMA
from loadbay.sources.tables import quarantine_table_name, table_schema
from tests.support.compare import to_multiset
from tests.support.folders import write_files
from tests.support.products import item, create_keywords_df, create_results_df


def test_word_count_writes_counts_and_reports_metrics(spark, tmp_path):
    def run_word_count(text):
        write_files(tmp_path, {"in.txt": text.encode()})
        metrics = count_file_words(spark, f"{tmp_path}/*.txt", f"{tmp_path}/out/counts")
        output_lines = [
            line
            for shard in tmp_path.glob("out/counts-*")
            for line in shard.read_text().splitlines()
        ]
        return sorted(output_lines), tuple(metrics.values())

    assert run_word_count(
        "The cat, the CAT.\ndon't stop ''\n\n\t \xa0\n123 456\ncafé x2y\nthe cat"
    ) == (
        [
            "'': 1",
            "CAT: 1",
            "The: 1",
            "caf: 1",
            "cat: 2",
            "don't: 1",
            "stop: 1",
            "the: 2",
            "x: 1",
            "y: 1",
        ],
        (12, 34, 2, 1, 5, 34 / 12, 2),
    )
    assert run_word_count("\n123") == ([], (0, 0, 1, None, None, None, None))
    assert run_word_count("123") == ([], (0, 0, 0, None, None, None, None))


def test_product_word_counts_deduplicate_products_across_listings(
    spark, as_on_a_cluster
):
    plain_item = item("plain", title="red red hat", features=["red", None, "wool"])
    keywords_df = create_keywords_df(
        spark, "twice", "twice", "once", "hot", "spoilt", None
    )
    results_df = create_results_df(
        spark,
        twice=[
            plain_item,
            item("renamed", title="red hat"),
            item(None, title="red cap"),
        ],
        once=[
            plain_item,
            plain_item,
            item("renamed", title=None, features=["hat"]),
            item("mute", title="", features=[]),
        ],
        hot=[item("hot", title=f"wool {n}") for n in range(40)],
        spoilt=[item("plain", title="lost"), None],
    )
    expected = [
        ("red", 12, 4, 2),
        ("hat", 6, 1, 2),
        ("wool", 40, 4, 2),
        ("cap", 2, 0, 0),
    ]
    assert to_multiset(
        count_product_words(keywords_df, results_df).drop("search_index")
    ) == to_multiset(expected)
    assert count_product_words(keywords_df, create_results_df(spark)).isEmpty()


def test_seeded_loads_create_and_replace_the_table(spark, table):
    load_seeded(spark, 5, table)
    load_seeded(spark, 1, table)
    assert table_schema(spark, table) == PERSON_SCHEMA
    expected_person = (
        "kind1",
        "fullName1",
        10,
        "male",
        (100, 100_000),
        ["child11", "child12", "child13"],
    )
    assert to_multiset(spark.table(table)) == to_multiset([expected_person])


def test_invalid_ids_are_quarantined_or_fail_in_strict_mode(spark, table):
    ids_df = spark.createDataFrame(
        zip([" 2", None, "1.0", "92233720368548"]), "record_id string"
    )
    load_ids(ids_df, table)
    expected_reasons = {
        None: "missing",
        "1.0": "not_an_integer",
        "92233720368548": "out_of_range",
    }
    assert dict(spark.table(quarantine_table_name(table)).collect()) == expected_reasons
    with pytest.raises(LoadRejectedError, match="1.0"):
        load_ids(ids_df.filter("record_id = '1.0'"), table, strict=True)
    assert to_multiset(spark.table(table).select("fullName", "age")) == to_multiset(
        [("fullName 2", 20)]
    )


def test_invalid_json_lines_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path, table
):
    write_files(
        tmp_path,
        {
            "a.jsonl": b'{"fullName": "Ann"}\n\n{"age": 1}',
            "b.jsonl": b'{"fullName": "Bo"}\n[]',
        },
    )
    load_json_lines(spark, f"{tmp_path}/a.jsonl", table)
    expected_rejects = [
        ("a.jsonl", "", "not_object"),
        ("a.jsonl", '{"age": 1}', "missing_required"),
    ]
    assert to_multiset(spark.table(quarantine_table_name(table))) == to_multiset(
        expected_rejects
    )
    with pytest.raises(LoadRejectedError, match="b.jsonl"):
        load_json_lines(spark, f"{tmp_path}/b.jsonl", table, strict=True)
    assert to_multiset(spark.table(table)) == to_multiset(
        [(None, "Ann", None, None, None, [])]
    )


def test_conform_json_enforces_json_spec_and_schema(spark):
    # The malformed lines are synthetic test data.
    valid_json = '{"fullName": "a"}'
    malformed = [
        valid_json + suffix
        for suffix in (" x", "]", "}", ",", ",1", ",1]", valid_json, " // note")
    ]
    malformed += [
        '{"fullName": "a",}',
        "{'fullName': 'a'}",
        '{"fullName": "a\tb"}',
        '{"age": 01}',
        '{"age": NaN}',
    ]
    expected = dict.fromkeys(malformed, "not_object") | {
        f" {valid_json}\t": "ok",
        '{"full\\u004eame": "a", "age": -0}': "ok",
        '{"fullName": 1, "fullName": "a"}': "ok",
        '{"fullName": "a", "age": 1e2}': "bad_type",
        '{"children": [null, 1]}': "bad_type",
        '{"children": [null]}': "missing_required",
        '{"age": true, "phoneNumber": {"x": null}}': "unknown_field",
    }
    validated_df = conform_json(
        spark.createDataFrame(zip(expected), "payload string"), PERSON_SCHEMA
    )
    assert dict(validated_df.select("payload", "verdict").collect()) == expected


def test_conform_json_validates_custom_schema(spark):
    schema = StructType.fromDDL("points array<struct<x: double, seen: boolean>>")
    lines = [
        '{"points": [{"x": 1, "seen": true}, null, {"x": 0.5}]}',
        '{"points": [{"x": "1"}]}',
    ]
    valid_row, invalid_row = conform_json(
        spark.createDataFrame(zip(lines), "payload string"), schema
    ).collect()
    assert (valid_row.verdict, invalid_row.verdict) == ("ok", "bad_type")
    assert valid_row.record.points == [(1.0, True), None, (0.5, None)]


def test_duplicate_json_keys_use_last_value_with_default_session_config(
    spark, without_json_setting, table, tmp_path
):
    line = '{"fullName": 1, "fullName": "Ann"}'
    validated_df = conform_json(
        spark.createDataFrame([(line,), ("[]",)], "payload string"), PERSON_SCHEMA
    )
    assert to_multiset(
        validated_df.union(validated_df).select("verdict")
    ) == to_multiset([("ok",), ("not_object",)] * 2)
    (tmp_path / "a.jsonl").write_text(line)
    load_json_lines(spark, f"{tmp_path}/a.jsonl", table)
    assert to_multiset(spark.table(table).select("fullName")) == to_multiset([("Ann",)])
