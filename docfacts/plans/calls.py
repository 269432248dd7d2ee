"""Send prompts to a model that may be rate-limited or unavailable, and log every call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.operators.outcomes import filter_failed
from docfacts.operators.partitions import shuffle_partitions
from docfacts.operators.plugins import ANSWERED, Model, apply_model
from docfacts.plans.quarantine import QUARANTINE, append_if_absent
from docfacts.sources.tables import Table, TableSpec

CALLS = TableSpec(
    "calls",
    "file_url STRING, page_number INT, attempts INT, outcome STRING, http_status INT, reply_text STRING,"
    " reason STRING, detail STRING",
)


def run_page_prompts(
    pages: DataFrame, prompt: Column, model: Model, location: str
) -> DataFrame:
    """Call the model with retries for each ``(file_url, page_number)`` and log the calls at ``location``.

    Logs one row per page. Pages that were rejected or exhausted their retries are also quarantined.
    """
    repartitioned_pages = pages.repartition(
        shuffle_partitions(pages), "file_url", "page_number"
    )
    is_answered = F.col("outcome") == ANSWERED
    outcomes = apply_model(
        repartitioned_pages, prompt, model, "string", account=True
    ).withColumns(
        {
            "http_status": F.when(is_answered, 200).otherwise(F.col("http_status")),
            "reply_text": F.col("output"),
            "reason": F.when(~is_answered, F.col("outcome")),
            "detail": F.when(
                ~is_answered, F.format_string("page %d: %s", "page_number", "error")
            ),
        }
    )
    calls_table = Table.create(pages.sparkSession, location, CALLS)
    logged_calls = calls_table.read_load(calls_table.append(outcomes))
    append_if_absent(
        Table.create(pages.sparkSession, location, QUARANTINE),
        filter_failed(logged_calls),
    )
    return logged_calls.drop("reason", "detail")
