"""Tests for parsing the payload shapes a model might return. Malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from docfacts.operators import records
from docfacts.operators.outcomes import filter_succeeded
from docfacts.schemas import (
    FILING_SCHEMA,
    MENTION_SCHEMA,
    RISK_CATEGORIES,
    to_json_schema,
)
from tests.support import make_df, tuples


def create_results_df(spark, *payloads):
    rows = [(f"p{i:02d}", "dir/a.pdf", [payload]) for i, payload in enumerate(payloads)]
    return make_df(
        spark, "parse_id STRING, file_url STRING, structured_data ARRAY<STRING>", rows
    )


def parse_field_values(spark, name, json_values):
    parsed_df = records.parse_records(
        create_results_df(spark, *(f'{{"{name}": {text}}}' for text in json_values))
    )
    return [value for (value,) in tuples(parsed_df, name)]


def test_payload_must_be_single_valid_json_value(spark):
    malformed = [
        None,
        "",
        " ",
        "{x",
        '{"a": 1} thanks',
        'Sure: {"a": 1}',
        "{} {}",
        "1,2",
        "1]",
        "[1",
    ]
    malformed += [
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        "01",
        '"a\tb"',
        "// c\n{}",
        "tru",
        '{},"x"]',
    ]
    normalized_df = records.normalize_payloads(create_results_df(spark, *malformed))
    expected = [("unparseable", None, None, payload) for payload in malformed]
    assert (
        tuples(normalized_df, "outcome", "n_fields", "record_json", "detail")
        == expected
    )


def test_normalizes_payload_shapes(spark):
    non_record_payloads = [
        "[]",
        "3",
        "null",
        '"{}"',
        '[3, {"a": 1}]',
        '[[{"a": 1}]]',
        "[null]",
    ]
    cases = {
        ' {"a": null, "A": 1, "a": 2}\n': ("object", {"a": 2, "A": 1}),
        '[{"a": {"b": [1.5, "é"]}}, {"c": 1}]': ("list", {"a": {"b": [1.5, "é"]}}),
        "{}": ("object", {}),
        "[{}]": ("list", {}),
        **dict.fromkeys(non_record_payloads, ("empty", {})),
    }
    rows = tuples(
        records.normalize_payloads(create_results_df(spark, *cases)),
        "outcome",
        "record_json",
        "n_fields",
    )
    assert [(outcome, json.loads(text)) for outcome, text, _ in rows] == list(
        cases.values()
    )
    assert [count for *_, count in rows] == [
        len(record) for _, record in cases.values()
    ]


def test_reads_only_first_item(spark):
    df = make_df(
        spark, "structured_data ARRAY<STRING>", [(None,), ([],), (["{x", "{}"],)]
    )
    assert tuples(records.normalize_payloads(df), "outcome", "n_items") == [
        ("no_result", 0),
        ("no_result", 0),
        ("unparseable", 2),
    ]


@pytest.mark.parametrize(
    "name, fitting, unfit",
    [
        (
            "fiscal_year",
            {
                '" 2025"': " 2025",
                '""': "",
                "2025": "2025",
                "-1": "-1",
                "true": "true",
                "9" * 30: "9" * 30,
            },
            ["2025.0", "2e3", "null", '["2025"]', "{}"],
        ),
        (
            "num_ai_risk_mentions",
            {"3": 3, "-3": -3, '"007"': 7, "2147483647": 2**31 - 1},
            [
                "3.0",
                '"-3"',
                '" 3"',
                '"3\\n"',
                '""',
                '"٣"',
                "2147483648",
                '"2147483648"',
                "true",
                "[3]",
            ],
        ),
        (
            "regulatory_ai_risk",
            {"true": True, "false": False, '"true"': True, '"false"': False},
            ['"True"', '"yes"', "1", "0", '"true "', "null", "[true]"],
        ),
    ],
)
def test_values_are_coerced_or_set_to_null(spark, name, fitting, unfit):
    assert parse_field_values(spark, name, [*fitting, *unfit]) == [
        *fitting.values()
    ] + [None] * len(unfit)


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    payload = '{"ticker": "A", "Company_Name": "x", "ticker": "B", "notes": {"filing_type": "y"}}'
    parsed_df = records.parse_records(create_results_df(spark, payload))
    assert tuples(parsed_df, "ticker", "company_name", "filing_type") == [
        ("B", None, None)
    ]


def test_parses_records_with_custom_schema(spark):
    schema = StructType.fromDDL(
        "day DATE, price DOUBLE, tags ARRAY<STRING>, size STRUCT<n: BIGINT>"
    )
    payload = (
        '{"day": "2025-02-30", "price": 1.5, "tags": ["a", 1, {}], "size": {"n": "12"}}'
    )
    parsed_df = records.parse_records(create_results_df(spark, payload), schema)
    assert tuples(parsed_df, *schema.names) == [
        (None, 1.5, ["a", "1", None], {"n": 12})
    ]


def test_each_array_element_becomes_a_mention_row(spark):
    json_values = [
        '[{"citation": 4, "x": 1}, null, "see above", {"citation": 4}]',
        '"none"',
        "{}",
        "null",
        "[]",
    ]
    parsed_df = records.parse_records(
        create_results_df(spark, *(f'{{"ai_risk_mentions": {x}}}' for x in json_values))
    )
    assert tuples(
        records.mention_rows(parsed_df), "mention_index", "citation", "source_file"
    ) == [
        (0, "4", "a.pdf"),
        (1, None, "a.pdf"),
        (2, None, "a.pdf"),
        (3, "4", "a.pdf"),
    ]
    assert (
        tuples(records.filing_rows(parsed_df), "ai_risk_mentions")[1:] == [("[]",)] * 4
    )


def test_mentions_round_trip_through_json(spark):
    text = 'a "b" \\ \r\n\x00 é 😀 \u2028'
    mention = dict.fromkeys(MENTION_SCHEMA.names) | {
        "risk_description": text,
        "citation": "",
    }
    parsed_df = records.parse_records(
        create_results_df(spark, json.dumps({"ai_risk_mentions": [mention]}))
    )
    filings_df = records.filing_rows(filter_succeeded(parsed_df))
    assert json.loads(filings_df.first().ai_risk_mentions) == [mention]
    for deserialize in (records.reread_records, records.salvage_records):
        assert tuples(deserialize(filings_df), "ai_risk_mentions") == [([mention],)]


def test_stored_mentions_are_counted_only_for_valid_json_arrays(spark):
    cases = {"[]": 0, " [1, null, [2, 3]] ": 3} | dict.fromkeys(
        ["[1] x", "['a']", '"[1]"', "{}", None]
    )
    filings_df = make_df(spark, "ai_risk_mentions STRING", [(text,) for text in cases])
    assert tuples(records.with_listed_mentions(filings_df)) == list(cases.items())


def test_json_schema_matches_spark_schema():
    schema = to_json_schema(FILING_SCHEMA)
    mention_schema = schema["properties"]["ai_risk_mentions"]["items"]
    assert "ticker" in schema["required"] and "fiscal_quarter" not in schema["required"]
    assert schema["properties"]["regulatory_ai_risk"]["default"] is False
    assert mention_schema["properties"]["risk_category"]["enum"] == list(
        RISK_CATEGORIES
    )
