"""Tests for numbers and strings that exceed the default parser's limits, using synthetic model responses."""

from pyspark.sql import functions as F

from docfacts.operators.records import normalize_payloads, parse_records
from tests.support import bag, make_df, tuples


def create_results_df(spark, payloads):
    return make_df(
        spark, "structured_data ARRAY<STRING>", [([payload],) for payload in payloads]
    )


def test_long_integers_parse_as_strings_and_long_floats_as_null(spark):
    integers = ["9" * 39, "-" + "7" * 1100, "1000000000000000001"]
    numbers = [*integers, "1000000000000000001.0", "1000000000000000001e0"]
    payloads = [
        f'{{"ticker":{n},"num_ai_risk_mentions":{n},"company_name":"\\"{n}"}}'
        for n in numbers
    ]
    actual = tuples(
        parse_records(create_results_df(spark, payloads)),
        "ticker",
        "num_ai_risk_mentions",
        "company_name",
    )
    assert actual == [(n if n in integers else None, None, f'"{n}') for n in numbers]


def test_long_numbers_are_preserved_and_invalid_json_is_still_rejected(spark):
    digits = "1" * 1100
    valid = f'{{"a":[-1,{digits},{digits}.5]}}'
    invalid = [f"{{{digits}: 1}}", f"[0{digits}]", f"[{digits}.]", f"{digits} {digits}"]
    actual = tuples(
        normalize_payloads(create_results_df(spark, [valid, *invalid])),
        "outcome",
        "record_json",
    )
    assert actual == [("object", valid)] + [("unparseable", None)] * len(invalid)


def test_very_long_strings_are_parsed_strictly_without_truncation(spark):
    templates = [
        '{"ticker":"A","ticker":"@"}',
        '{"ticker":"@"} done',
        "{'ticker':'@'}",
        '{"ticker":"@","a":NaN}',
    ]
    payload = F.replace(
        F.col("structured_data")[0], F.lit("@"), F.repeat("filler", 21_000_000)
    )
    df = (
        create_results_df(spark, templates)
        .repartition(len(templates))
        .withColumn("filler", F.explode(F.array(F.lit("x"))))
    )
    parsed_df = parse_records(df.select(F.array(payload).alias("structured_data")))
    actual_df = parsed_df.select(F.length("ticker").alias("n_chars"), "reason")
    assert bag(actual_df) == bag([(21_000_000, None)] + [(None, "unparseable")] * 3)
