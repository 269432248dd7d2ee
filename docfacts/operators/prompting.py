"""Classify and extract with the caller's language model: a ``Model`` from prompts to replies.

A text that is longer than the model can take is asked about in several prompts, and the answers are
merged, so nothing is cut off. A reply that cannot be used fails only its own page or document.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from docfacts.functions import json_values
from docfacts.functions.binding import with_column_no_pushdown
from docfacts.functions.text import chunk_by_chars
from docfacts.operators.joins import broadcast_lookup_join
from docfacts.operators.lexicons import PageClass
from docfacts.operators.pages import explode_pages, select_page_numbers
from docfacts.operators.partitions import shuffle_partitions
from docfacts.operators.plugins import Model, apply_model
from docfacts.operators.records import UNPARSEABLE, payload_record
from docfacts.schemas import BIOGRAPHY_SCHEMA, FILING_SCHEMA, field, to_json_schema
from docfacts.sources.scratch import materialize

MODEL_FAILED = "model_failed"
SCHEMA_MISMATCH = "off_schema"

# The most document text that goes into one prompt, in characters.
MAX_PROMPT_CHARS = 24_000

# What encloses the document in a prompt.
DOCUMENT_START = "<document>\n"
DOCUMENT_END = "\n</document>"

# The first fenced block of JSON, wherever it stands in a reply that is not JSON itself.
_CODE_FENCE = r"(?s)\A(?!\s*+[\[{])(?>.*?```(?i:json)?\s*+(?=[\[{]))(.*?[\]}])\s*+```.*"


def classify_with_model(
    pages: DataFrame,
    classes: Sequence[PageClass],
    model: Model,
    max_chars: int = MAX_PROMPT_CHARS,
) -> DataFrame:
    """Ask which classes, known only by name and description, each page belongs to.

    The result has one row per page: ``(file_url, page_number, page_classes, reason, detail)``.
    Names that the model invents are dropped.
    """
    menu = "\n".join(f"- {each.name}: {each.description}" for each in classes)
    instruction = f"Which of these classes does the page belong to? It may be several or none.\n{menu}"
    schema = StructType(
        [field("page_classes", ArrayType(StringType()), "Names of the classes")]
    )
    keys = ["file_url", "page_number"]
    answers = prompt_and_merge(
        _split_text_into_parts(pages, keys, "page_text", max_chars),
        keys,
        instruction,
        schema,
        model,
    )
    known = F.lit([each.name for each in classes]).cast("array<string>")
    return answers.withColumn("page_classes", F.array_intersect(known, "page_classes"))


def select_pages_with_model(
    documents: DataFrame,
    page_class: PageClass,
    model: Model,
    max_chars: int = MAX_PROMPT_CHARS,
) -> DataFrame:
    """Cut documents down to the pages that the model gives the class.

    A document with a page that could not be judged fails as a whole, rather than be half read.
    """
    member = F.array_contains("page_classes", page_class.name)
    verdicts = (
        classify_with_model(explode_pages(documents), [page_class], model, max_chars)
        .groupBy("file_url")
        .agg(
            F.collect_list(F.when(member, F.col("page_number"))).alias("numbers"),
            F.max(F.struct("reason", "detail")).alias("failure"),
        )
    )
    failures = {
        name: F.coalesce(name, f"failure.{name}") for name in ("reason", "detail")
    }
    judged = broadcast_lookup_join(
        documents, materialize(verdicts, "verdicts"), ["file_url"]
    )
    return select_page_numbers(judged.withColumns(failures).drop("failure"), "numbers")


def extract_filings_with_model(
    documents: DataFrame, model: Model, max_chars: int = MAX_PROMPT_CHARS
) -> DataFrame:
    """One filing record per document, from the pages that it still has. Failures pass through."""
    instruction = "Extract the filing's details and every risk related to AI that these pages name."
    records = prompt_and_merge(
        _pack_pages_into_parts(documents, max_chars),
        ["file_url"],
        instruction,
        FILING_SCHEMA,
        model,
    )
    unread = documents.filter(F.col("reason").isNotNull()).select(
        "file_url", "reason", "detail"
    )
    return records.unionByName(unread, allowMissingColumns=True)


def extract_biographies_with_model(
    articles: DataFrame, model: Model, max_chars: int = MAX_PROMPT_CHARS
) -> DataFrame:
    """Birth date, highlights and key events from the prose of each ``(url, body_text)`` that has any."""
    instruction = "Extract the facts about the subject of this encyclopedia article."
    parts = _split_text_into_parts(articles, ["url"], "body_text", max_chars)
    return prompt_and_merge(parts, ["url"], instruction, BIOGRAPHY_SCHEMA, model)


def prompt_and_merge(
    parts: DataFrame,
    keys: list[str],
    instruction: str,
    schema: StructType,
    model: Model,
) -> DataFrame:
    """Prompt once per row ``(*keys, part, text)`` and merge the replies into one record per key.

    Lists are concatenated in order, counts added and flags combined with "or"; any other field takes
    its first value. If a part fails, its key gets a ``reason``, a ``detail`` and null fields. A reply
    fails unless it is a JSON object with a value of the right type for at least one field.
    """
    preamble = (
        f"{instruction}\nReply with one JSON object of this schema, and nothing else:\n"
        f"{json.dumps(to_json_schema(schema))}\n\n{DOCUMENT_START}"
    )
    prompt = F.concat(F.lit(preamble), "text", F.lit(DOCUMENT_END))
    # Prompts are small but slow: judged by their bytes, they would be coalesced into a few long tasks.
    spread = parts.repartition(shuffle_partitions(parts), *keys, "part")
    replies = apply_model(spread, prompt, model, "string")
    replies = replies.withColumn(
        "unfenced", F.regexp_replace("output", _CODE_FENCE, "$1")
    )
    replies = json_values.with_parsed_json(replies, "payload", "unfenced")
    record = payload_record(F.col("payload"))
    replies = with_column_no_pushdown(
        replies, "record", json_values.cast_variant(record, schema)
    )
    is_blank = F.coalesce(
        *(F.when(F.col("record")[name].isNotNull(), 1) for name in schema.names)
    ).isNull()
    failure = (
        F.when(F.col("error").isNotNull(), _failure_struct(MODEL_FAILED, "error"))
        .when(
            json_values.object_fields(record).isNull(),
            _failure_struct(UNPARSEABLE, "output"),
        )
        .when(is_blank, _failure_struct(SCHEMA_MISMATCH, "output"))
    )
    merged = (_merge_field(f).alias(f.name) for f in schema)
    gathered = replies.groupBy(*keys).agg(*merged, F.min(failure).alias("_failure"))
    complete = F.col("_failure").isNull()
    fields = (F.when(complete, F.col(f"`{name}`")).alias(name) for name in schema.names)
    return gathered.select(*keys, *fields, "_failure.*")


def _failure_struct(reason: str, detail: str) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.col(detail).alias("detail"))


def _merge_field(declared: StructField) -> Column:
    """The aggregate of one field of the ``record`` of every part. Only the items of lists are gathered."""
    value = F.col("record")[declared.name]
    if isinstance(declared.dataType, ArrayType):
        given = F.when(F.size(value) > 0, F.struct("part", value.alias("items")))
        return F.flatten(F.sort_array(F.collect_list(given))["items"])
    if isinstance(declared.dataType, BooleanType):
        return F.max(value)
    if declared.metadata.get("additive"):
        return F.try_sum(value).try_cast(declared.dataType)
    return F.min_by(value, F.when(value.isNotNull(), F.col("part")))


def _split_text_into_parts(
    rows: DataFrame, keys: list[str], text: str, max_chars: int
) -> DataFrame:
    return rows.select(
        *keys,
        F.posexplode(chunk_by_chars(F.col(text), max_chars)).alias("part", "text"),
    )


def _pack_pages_into_parts(documents: DataFrame, max_chars: int) -> DataFrame:
    """Pack a document's pages, each under its number, into parts of at most ``max_chars``, within its row."""

    def marked_pieces(page: Column) -> Column:
        pieces = chunk_by_chars(
            page["page_text"], max_chars - len("[Page 2147483647]\n\n")
        )
        return F.transform(
            pieces,
            lambda piece: F.format_string(
                "[Page %d]\n%s\n", page["page_number"], piece
            ),
        )

    def add(parts: Column, piece: Column) -> Column:
        fits = F.length(parts["open"]) + F.length(piece) <= max_chars
        closed = F.when(fits, parts["closed"]).otherwise(
            F.concat(parts["closed"], F.array(parts["open"]))
        )
        return F.struct(
            closed.alias("closed"),
            F.concat_ws("", F.when(fits, parts["open"]), piece).alias("open"),
        )

    packed = F.aggregate(
        F.flatten(F.transform("pages", marked_pieces)),
        F.struct(
            F.array().cast("array<string>").alias("closed"), F.lit("").alias("open")
        ),
        add,
        lambda parts: F.array_remove(
            F.concat(parts["closed"], F.array(parts["open"])), ""
        ),
    )
    return documents.select("file_url", F.posexplode(packed).alias("part", "text"))
