"""Tests for parsing raw vendor responses. All payloads, including malformed ones, are synthetic."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

from factorloom.operators import responses
from factorloom.plans.ingest import flatten_responses
from factorloom.sources.tables import RATIO_RESPONSES
from tests.support import append_parquet_file, make_df, collect_sorted_tuples


def parse_payloads(spark, *payloads):
    responses_df = make_df(spark, RATIO_RESPONSES.schema, list(enumerate(payloads)))
    return responses.parse_responses(responses_df)


def record(ratios, ticker='"A"', year="2024", quarter="1"):
    return f'{{"ticker": {ticker}, "year": {year}, "quarter": {quarter}, "ratios": {ratios}}}'


def collect_ratio_values(spark, ratios):
    leaves_df = responses.explode_ratio_leaves(
        parse_payloads(spark, f"[{record(ratios)}]")
    )
    return collect_sorted_tuples(leaves_df, "ratio_name", "ratio_value")


def test_rejects_payloads_that_are_not_valid_json_arrays(spark):
    valid_payload = f"[{record('{"x": 1}')}]"
    parsed_df = parse_payloads(
        spark,
        None,
        "",
        valid_payload[:-1],
        valid_payload + "]",
        "<html>",
        "[NaN]",
        '{"error": 1}',
        "[]",
    )
    reasons = ["empty"] * 2 + ["invalid JSON"] * 4 + ["not an array"]
    assert collect_sorted_tuples(responses.get_failed_responses(parsed_df)) == list(
        enumerate(reasons)
    )
    assert responses.explode_ratio_leaves(parsed_df).isEmpty()


def test_emits_one_row_per_leaf_with_null_for_non_numeric_values(spark):
    ratios = """{
        "VALUATIONratios": {"PriceToEarning": 7}, "Bank": {"Tier.1": 0.5, "Empty": {}},
        "text": "3", "flag": true, "list": [{"a": 1}], "none": null, "huge": 1e999, "Ü": -0.25
    }"""
    assert dict(collect_ratio_values(spark, ratios)) == {
        "pe": 7.0,
        "bank_tier_1": 0.5,
        "ü": -0.25,
        **dict.fromkeys(["text", "flag", "list", "none", "huge"]),
    }


def test_parses_deeply_nested_ratios_and_duplicate_keys(spark):
    nested_json = '{"a": ' * 1200 + "1" + "}" * 1200
    assert collect_ratio_values(spark, nested_json) == [("_".join("a" * 1200), 1.0)]
    assert collect_ratio_values(spark, r'{"x": 2, "x": 1, "\ud800": 3}') == [
        ("?", 3.0),
        ("x", 1.0),
        ("x", 2.0),
    ]


def test_mistyped_keys_become_null_and_record_indexes_are_preserved(spark):
    mistyped_record = record('{"x": 1}', ticker="5", year='"2024"', quarter="true")
    parsed_df = parse_payloads(
        spark, f"[1, null, {mistyped_record}, {record('null', year='99999999999')}]"
    )
    assert collect_sorted_tuples(responses.explode_ratio_leaves(parsed_df)) == [
        (0, 2, None, None, None, "x", 1.0)
    ]
    assert collect_sorted_tuples(
        responses.filter_invalid_records(parsed_df), "record_index"
    ) == [(2,), (3,)]


def test_earliest_report_uses_only_first_record_and_first_duplicate_key(spark):
    first_ratios = """{
        "pe": 9, "ValuationRatios.PriceToEarning": 9, "currentRatio": 1, "CurrentRatio": 2,
        "valuationRatios": {"pricetobook": 3}, "ValuationRatios": {"PriceToEarning": 9}
    }"""
    later_record = record('{"ValuationRatios": {"PriceToEarning": 8}}')
    parsed_df = parse_payloads(
        spark, f"[{record(first_ratios)}, {later_record}]", f"[{later_record}]"
    )
    reports_df = responses.get_earliest_reports(parsed_df)
    assert collect_sorted_tuples(
        reports_df, "response_id", "pe", "pb", "currentratio"
    ) == [(0, None, 3.0, 1.0)]


def test_pivot_creates_one_column_per_ratio_name(spark):
    parsed_df = parse_payloads(
        spark, f"[{record('{"b": 1, "Ticker": 2}')}, {record('{"a": {"b": 3}}')}]"
    )
    (pivoted_df,) = responses.pivot_ratio_tables(parsed_df)
    assert pivoted_df.columns[5:] == ["a_b", "b", "ratio_ticker"]
    assert [row[5:] for row in collect_sorted_tuples(pivoted_df)] == [
        (None, 1.0, 2.0),
        (3.0, None, None),
    ]


def test_pivot_keeps_first_duplicate_key_and_supports_arbitrary_names(spark):
    ratios = r'{"x": 1, "X": 2, "n": null, "N": 3, "}\"`{": 4, "": 5}'
    (pivoted_df,) = responses.pivot_ratio_tables(
        parse_payloads(spark, f"[{record(ratios)}]")
    )
    ratio_values = dict(list(pivoted_df.first().asDict().items())[5:])
    assert ratio_values == {"x": 1.0, "n": None, '}"`{': 4.0, "ratio_": 5.0}


def test_each_pivot_table_has_all_records_and_reads_only_its_partition(spark, capsys):
    ratios = ['{"e": 5, "c": 3, "C": 9, "a\\n,": 1}', '{"d": 4, "b": 2}', "null"]
    pivoted_dfs = list(
        responses.pivot_ratio_tables(
            parse_payloads(spark, f"[{','.join(map(record, ratios))}]"), 2
        )
    )
    assert [df.columns[5:] for df in pivoted_dfs] == [["a\n,", "b"], ["c", "d"], ["e"]]
    assert [[row[5:] for row in collect_sorted_tuples(df)] for df in pivoted_dfs] == [
        [(1.0, None), (None, 2.0), (None, None)],
        [(3.0, None), (None, 4.0), (None, None)],
        [(5.0,), (None,), (None,)],
    ]
    pivoted_dfs[2].explain()
    assert re.search(r"PartitionFilters: .*table_no#\d+ = 2", capsys.readouterr().out)
    (keys_only_df,) = responses.pivot_ratio_tables(
        parse_payloads(spark, f"[{record('{}')}]")
    )
    assert collect_sorted_tuples(keys_only_df) == [(0, 0, "A", 2024, 1)]


def test_flatten_preserves_all_leaves_and_columns_with_10001_ratio_names(spark, folder):
    ratios = {f"r{n}": n / 7 for n in range(10_001)}
    responses_path = append_parquet_file(
        RATIO_RESPONSES, folder, [(1, f"[{record(json.dumps(ratios))}]")]
    )
    leaves_df = flatten_responses(spark, responses_path, f"{folder}/out")
    assert dict(collect_sorted_tuples(leaves_df, "ratio_name", "ratio_value")) == ratios
    rows = [
        pq.read_table(path).to_pylist()[0] for path in Path(folder).glob("out/ratios*")
    ]
    assert dict(item for row in rows for item in list(row.items())[5:]) == ratios


def test_audit_reports_ratio_moved_to_unmapped_path(spark):
    ratios = ['{"a": 1, "A": 2}', '{"a": "n/a", "b": 1}', '{"new": {"a": 1}}', "null"]
    responses_df = make_df(
        spark, RATIO_RESPONSES.schema, [(1, f"[{','.join(map(record, ratios))}]")]
    )
    ratio_map = {"a": "pe", "b": "pe", "unseen": "pb"}
    assert collect_sorted_tuples(
        responses.audit_ratio_map(
            responses.parse_responses(responses_df, {}), ratio_map
        )
    ) == [
        ("a", "pe", 2, 1, 1, 0.5),
        ("b", "pe", 1, 1, 1, 0.5),
        ("new_a", None, 1, 1, 1, None),
        ("unseen", "pb", 0, 0, 0, 0.0),
    ]
