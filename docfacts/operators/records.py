"""Parse raw extractor JSON into typed records and convert them to filings and mentions table rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docfacts.functions import json_values, urls
from docfacts.functions.binding import built_once, with_column_no_pushdown
from docfacts.schemas import (
    FILING_SCHEMA,
    FILING_CONTEXT_FIELDS,
    MENTION_SCHEMA,
    MENTION_ROW_SCHEMA,
    required_fields,
)

NO_RESULT = "no_result"
UNPARSEABLE = "unparseable"

_MENTION_LIST_TYPE = FILING_SCHEMA["ai_risk_mentions"].dataType


def has_payload() -> Column:
    """Return whether ``structured_data`` is non-null and non-empty."""
    return F.coalesce(F.size("structured_data") > 0, F.lit(False))


def parse_payloads(results: DataFrame) -> DataFrame:
    """Parse the first item of ``structured_data`` into ``payload``, ignoring any later items.

    On failure, ``reason`` is ``no_result`` or ``unparseable`` and ``detail`` holds the raw text.
    """
    raw_df = results.withColumn("detail", F.get("structured_data", 0))
    is_invalid = F.col("payload").isNull()
    return json_values.with_parsed_json(raw_df, "payload", "detail").withColumns(
        {
            "reason": F.when(~has_payload(), NO_RESULT).when(is_invalid, UNPARSEABLE),
            "detail": F.when(is_invalid, F.col("detail")),
        }
    )


def payload_record(payload: Column) -> Column:
    """Return the payload's first item if it is an array, otherwise the payload itself."""
    return F.coalesce(json_values.first_item(payload), payload)


def normalize_payloads(results: DataFrame) -> DataFrame:
    """Normalize each result to a single JSON object and report its original shape.

    A valid payload that is neither an object nor an array starting with one becomes an empty record.
    """
    payload = F.col("payload")
    record = F.col("record")
    fields = F.col("fields")
    parsed_df = parse_payloads(results).withColumn("record", payload_record(payload))
    parsed_df = parsed_df.withColumn("fields", json_values.object_fields(record))
    is_parsed = F.col("reason").isNull()
    record_json = F.when(fields.isNull(), "{}").otherwise(
        json_values.variant_to_json(record)
    )
    shape = (
        F.when(fields.isNull(), "empty")
        .when(json_values.first_item(payload).isNotNull(), "list")
        .otherwise("object")
    )
    return parsed_df.select(
        *(name for name in results.columns if name != "structured_data"),
        F.coalesce("reason", shape).alias("outcome"),
        F.coalesce(F.array_size("structured_data"), F.lit(0)).alias("n_items"),
        F.when(is_parsed, F.when(fields.isNull(), 0).otherwise(F.size(fields))).alias(
            "n_fields"
        ),
        F.when(is_parsed, record_json).alias("record_json"),
        "reason",
        "detail",
    )


def parse_records(results: DataFrame, schema: StructType = FILING_SCHEMA) -> DataFrame:
    """Replace ``structured_data`` with the typed fields of ``schema``, plus ``reason`` and ``detail``.

    Values that are missing or cannot be cast become null. Defaults are not applied.
    """
    raw_fields = json_values.raw_fields(payload_record(F.col("payload")), schema)
    parsed_df = with_column_no_pushdown(parse_payloads(results), "record", raw_fields)
    passthrough_columns = [
        name for name in results.columns if name != "structured_data"
    ]
    return parsed_df.select(
        *passthrough_columns, *_typed_fields(schema), "reason", "detail"
    )


@built_once
def _typed_fields(schema: StructType) -> list[Column]:
    return json_values.cast_fields(F.col("record"), schema)


def parse_extraction_results(results: DataFrame) -> DataFrame:
    """Return one filing record or parse failure for each distinct result that has a payload.

    Deduplication runs after parsing, so only the fields used downstream are shuffled.
    """
    return parse_records(results.filter(has_payload())).dropDuplicates(["parse_id"])


def mentions_or_empty() -> Column:
    """Return a record's mentions, or an empty array if they are null."""
    return F.coalesce("ai_risk_mentions", F.array())


def filing_rows(records: DataFrame) -> DataFrame:
    """Convert records to filings table rows, adding the file name and serializing mentions to JSON."""
    return records.withColumns(
        {
            "source_file": urls.file_name(F.col("file_url")),
            "ai_risk_mentions": json_values.to_json_with_nulls(mentions_or_empty()),
        }
    )


def mention_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode records into mentions table rows, one per mention."""
    if "source_file" not in records.columns:
        records = records.withColumn("source_file", urls.file_name(F.col("file_url")))
    exploded_df = records.select(
        *extra_columns,
        *FILING_CONTEXT_FIELDS,
        "file_url",
        F.posexplode(mentions_or_empty()).alias("mention_index", "mention"),
    )
    return exploded_df.select("*", "mention.*").select(
        *extra_columns, *MENTION_ROW_SCHEMA.names
    )


def reread_records(filings: DataFrame) -> DataFrame:
    """Convert filing rows back to records. Expects JSON written by ``filing_rows``."""
    mentions = F.from_json(
        "ai_risk_mentions", _MENTION_LIST_TYPE, json_values.STRICT_JSON_OPTIONS
    )
    return filings.withColumn("ai_risk_mentions", mentions)


def salvage_records(filings: DataFrame) -> DataFrame:
    """Parse filing rows of unknown origin into records. Malformed or non-array JSON yields no mentions."""
    parsed_df = json_values.with_parsed_json(
        filings, "ai_risk_mentions", "ai_risk_mentions"
    )
    return parsed_df.withColumn(
        "ai_risk_mentions",
        json_values.cast_variant(F.col("ai_risk_mentions"), _MENTION_LIST_TYPE),
    )


def with_listed_mentions(filings: DataFrame) -> DataFrame:
    """Add ``listed_mentions``: the length of the mentions JSON array, or null if it is not a valid array."""
    parsed_df = json_values.with_parsed_json(filings, "_list", "ai_risk_mentions")
    mention_count = F.array_size(json_values.array_items(F.col("_list")))
    return parsed_df.select(*filings.columns, mention_count.alias("listed_mentions"))


def serialize_mentions(records: DataFrame) -> DataFrame:
    """Convert records to filing rows, adding counts of mentions and of null mention fields."""

    def add_null_count(acc: Column, mention: Column) -> Column:
        return sum(
            (mention[name].isNull().cast("int") for name in MENTION_SCHEMA.names), acc
        )

    counts = {
        "listed_mentions": F.size(mentions_or_empty()),
        "null_values": F.aggregate(mentions_or_empty(), F.lit(0), add_null_count),
    }
    return filing_rows(records.withColumns(counts))


def with_defaults(records: DataFrame, schema: StructType = FILING_SCHEMA) -> DataFrame:
    """Fill null fields with the defaults declared in the schema metadata."""
    fields_with_defaults = (f for f in schema if "default_value" in f.metadata)
    return records.withColumns(
        {
            f.name: F.coalesce(f.name, F.lit(f.metadata["default_value"]))
            for f in fields_with_defaults
        }
    )


def conform_records(records: DataFrame) -> DataFrame:
    """Apply schema defaults and add ``missing_fields``, ``bad_mentions`` and ``is_valid``."""

    def is_invalid_mention(mention: Column) -> Column:
        violations = [
            mention[name].isNull() for name in required_fields(MENTION_SCHEMA)
        ]
        violations += [
            ~mention[f.name].isin(f.metadata["choices"])
            for f in MENTION_SCHEMA
            if "choices" in f.metadata
        ]
        return reduce(operator.or_, violations)

    missing_fields = [
        F.when(F.col(name).isNull(), name) for name in required_fields(FILING_SCHEMA)
    ]
    validation_columns = {
        "missing_fields": F.concat_ws(",", *missing_fields),
        "bad_mentions": F.size(F.filter(mentions_or_empty(), is_invalid_mention)),
    }
    is_valid = (F.col("missing_fields") == "") & (F.col("bad_mentions") == 0)
    return (
        with_defaults(records)
        .withColumns(validation_columns)
        .withColumn("is_valid", is_valid)
    )
