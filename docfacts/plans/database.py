"""The filings and mentions tables of one database, with its quarantine."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docfacts.operators.records import filing_rows, mention_rows, reread_records
from docfacts.plans.parallel import run_concurrently
from docfacts.plans.quarantine import QUARANTINE, SKIPPED
from docfacts.schemas import FILING_ROW_SCHEMA, MENTION_ROW_SCHEMA
from docfacts.sources.tables import MERGE, TableWrite, Table, TableSpec, new_run_id

FILINGS = TableSpec("ai_risk_filings", FILING_ROW_SCHEMA, merge_key=("file_url",))

# Sorted rather than partitioned by year: the year is free text, and a partition column would turn
# its empty strings into nulls.
MENTIONS = TableSpec(
    "ai_risks",
    MENTION_ROW_SCHEMA,
    merge_key=("file_url",),
    sort_by=("fiscal_year", "risk_category"),
)

# A filings table that also records which extraction result each row came from.
VERSIONED_FILINGS = replace(
    FILINGS,
    schema=StructType(list(FILING_ROW_SCHEMA))
    .add("parse_id", "string")
    .add("finished_at", "timestamp"),
)

# Marks the writes to the filings table that owe a write to the mentions table.
_RECORDS_RUN = "records."


class FilingsDatabase:
    """Keeps the two tables in step, although no transaction spans them.

    Filings are written first, and their mentions are derived from the rows as stored. A run that
    stops in between is completed by ``finish_interrupted``, which every write calls first. So the
    tables agree even if the extractor would answer differently on a retry.
    """

    def __init__(self, spark: SparkSession, location: str):
        """Open an existing database."""
        self.spark = spark
        self.location = location
        self.tables = [
            Table(spark, location, spec.name)
            for spec in (FILINGS, MENTIONS, QUARANTINE)
        ]
        self.filings, self.mentions, self.quarantine = self.tables

    @classmethod
    def create(cls, spark: SparkSession, location: str, filings: TableSpec = FILINGS):
        """Create the tables that are absent, leave the others alone, and open the database."""
        for spec in (filings, MENTIONS, QUARANTINE):
            Table.create(spark, location, spec)
        return cls(spark, location)

    @cached_property
    def skipped(self) -> Table:
        """The documents that were read but held nothing to load. It is created when first needed."""
        return Table.create(self.spark, self.location, SKIPPED)

    def import_rows(self, filings: DataFrame, mentions: DataFrame) -> None:
        """Append finished rows from elsewhere to both tables, as they are."""
        self.finish_interrupted()
        run_concurrently(
            self.spark,
            lambda: self.filings.append(filings),
            lambda: self.mentions.append(mentions),
        )

    def append(self, records: DataFrame, run_id: str | None = None) -> TableWrite:
        """Add filing records and their mentions. A URL that is already stored gets further rows."""
        self.finish_interrupted()
        load = self.filings.append(
            filing_rows(records), _RECORDS_RUN + (run_id or new_run_id())
        )
        self.write_mentions(load)
        return load

    def upsert(self, records: DataFrame, run_id: str | None = None) -> TableWrite:
        """Replace all filing and mention rows of the records' URLs by those of the records."""
        self.finish_interrupted()
        run_id = _RECORDS_RUN + (run_id or new_run_id())
        load = self.filings.merge(filing_rows(records), records, run_id)
        self.write_mentions(load)
        return load

    def finish_interrupted(self) -> None:
        """Write the mentions that the last write of filings still owes, if any."""
        for load in self.filings.loads()[-1:]:
            if load.run_id.startswith(_RECORDS_RUN) and not self.mentions.find_load(
                load.run_id
            ):
                self.write_mentions(load)

    def write_mentions(self, load: TableWrite) -> None:
        """Bring the mentions table in step with one write to the filings table."""
        stored = self.filings.read_load(load)
        rows = mention_rows(reread_records(stored))
        if load.mode == MERGE:
            self.mentions.merge(rows, stored, load.run_id)
        else:
            self.mentions.append(rows, load.run_id)

    def mentions_of(self, load: TableWrite) -> DataFrame:
        """The mention rows that were written together with one write of filings."""
        return self.mentions.read_load(self.mentions.find_load(load.run_id))
