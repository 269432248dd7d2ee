"""Parquet tables that are written one whole partition folder at a time.

Plain Parquet has neither transactions nor ``MERGE``, so every write becomes a new partition::

    <database>/<table>/_table.json                    schema and layout
    <database>/<table>/load=0000000007-append-<run>/  one Spark write; committed once _SUCCESS exists
    <database>/<table>/_begun/7/                      invalidates an open table's cached listing

Files are never modified or deleted. An interrupted write is therefore invisible, a DataFrame is a
snapshot of the table at read time, and a write that repeats a ``run_id`` is skipped. Concurrent
writers are not supported.
"""

import json
import re
import uuid
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docfacts.operators.joins import fits_broadcast
from docfacts.operators.partitions import is_small
from docfacts.sources import files

APPEND = "append"
MERGE = "merge"
REWRITE = "rewrite"

# A table must have more writes than this to be considered fragmented.
MIN_FRAGMENTS = 100

_COMPACTION = "compaction."
_DEFINITION = "_table.json"
_RUN_ID = r"[A-Za-z0-9_.-]+"
_LOAD_FOLDER = re.compile(
    rf"load=([0-9]{{10}})-({APPEND}|{MERGE}|{REWRITE})-({_RUN_ID})"
)

# Tombstone flag: in a merge, a flagged row carries no data and deletes earlier rows with the same key.
_RETIRES = "_retires"


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


class TableNotFoundError(LookupError):
    """Raised when the table does not exist at the given location."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout.

    ``merge_key`` lists the columns ``merge`` matches on; uniqueness is not enforced. Each file
    is sorted by ``sort_by``, so Parquet statistics enable data skipping for filters on those columns.
    """

    name: str
    schema: StructType | str
    merge_key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableWrite:
    """Metadata for a single write to a table."""

    number: int
    mode: str
    run_id: str
    path: str


class Table:
    """An existing table, opened by database location and name."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = name.lower()
        self.path = f"{database}/{self.name}"
        if not files.exists(spark, f"{self.path}/{_DEFINITION}"):
            raise TableNotFoundError(f"no table {self.name} in {database}")
        definition = json.loads(files.read_text(spark, f"{self.path}/{_DEFINITION}"))
        self.schema = StructType.fromJson(definition["schema"])
        self.merge_key: list[str] = definition["merge_key"]
        self.sort_by: list[str] = definition["sort_by"]
        self._listed: list[TableWrite] = []

    @classmethod
    def create(cls, spark: SparkSession, database: str, spec: TableSpec) -> "Table":
        """Create the table if it does not exist. An existing table is opened unchanged."""
        path = f"{database}/{spec.name.lower()}/{_DEFINITION}"
        if not files.exists(spark, path):
            schema = (
                StructType.fromDDL(spec.schema)
                if isinstance(spec.schema, str)
                else spec.schema
            )
            layout = {"merge_key": spec.merge_key, "sort_by": spec.sort_by}
            files.write_text(
                spark, path, json.dumps({"schema": schema.jsonValue(), **layout})
            )
        return cls(spark, database, spec.name)

    def loads(self) -> list[TableWrite]:
        """Return the committed writes in the current snapshot: the last rewrite and all later writes."""
        loads = []
        for load in filter(self._completed, reversed(self._attempts())):
            loads.append(load)
            if load.mode == REWRITE:
                break
        return loads[::-1]

    def find_load(self, run_id: str) -> TableWrite | None:
        """Return the committed write for ``run_id``, if any."""
        attempts = (load for load in self._attempts() if load.run_id == run_id)
        return next(filter(self._completed, attempts), None)

    def unused_folders(self) -> list[str]:
        """List the folders of failed and superseded writes, which a retention job may delete.

        The latest non-compaction write is always excluded, since a replay of its run must find it.
        """
        attempts, retained = self._list(), self.loads()
        latest_number = retained[-1].number if retained else 0
        data_writes = (
            load
            for load in reversed(attempts)
            if not load.run_id.startswith(_COMPACTION)
        )
        retained += islice(filter(self._completed, data_writes), 1)
        return [
            load.path
            for load in attempts
            if load.number < latest_number and load not in retained
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        loads = self.loads()
        df = self._scan(loads).filter(F.col(_RETIRES).isNull())
        if merges := [load for load in loads[1:] if load.mode == MERGE]:
            tombstones_df = (
                self._scan(merges)
                .filter(F.col(_RETIRES))
                .select(*self.merge_key, "load")
            )
            join_conditions = [
                df[name].eqNullSafe(tombstones_df[name]) for name in self.merge_key
            ]
            join_conditions.append(df["load"] < tombstones_df["load"])
            # Above the broadcast limit both sides are shuffled, and Spark splits any skewed partitions.
            if not is_small(df) and fits_broadcast(tombstones_df):
                tombstones_df = F.broadcast(tombstones_df)
            df = df.join(tombstones_df, join_conditions, "left_anti")
        return df.select(*self.schema.names)

    def read_load(self, load: TableWrite) -> DataFrame:
        """Read the rows added by a single write."""
        return (
            self._scan([load])
            .filter(F.col(_RETIRES).isNull())
            .select(*self.schema.names)
        )

    def plain_files(self) -> list[str]:
        """Return the current snapshot's data files if it is a single append or rewrite, else an empty list."""
        loads = self.loads()
        if len(loads) != 1 or loads[0].mode == MERGE:
            return []
        return self.read_load(loads[0]).inputFiles()

    def append(self, df: DataFrame, run_id: str | None = None) -> TableWrite:
        """Append the rows atomically."""
        return self._write(self._conform(df), APPEND, run_id)

    def merge(
        self, df: DataFrame, keys_df: DataFrame, run_id: str | None = None
    ) -> TableWrite:
        """Delete every existing row whose merge key is in ``keys_df``, and insert ``df``.

        Only the changes are written, regardless of table size. Readers apply them with an anti-join
        (merge-on-read) until the next ``rewrite`` or ``compact``.
        """
        if not self.merge_key:
            raise ValueError(f"table {self.name} has no merge key")
        changes_df = self._conform(df)
        if self._attempts():
            tombstones_df = (
                keys_df.select(*self.merge_key)
                .distinct()
                .withColumn(_RETIRES, F.lit(True))
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(changes_df, MERGE, run_id)

    def rewrite(self, df: DataFrame, run_id: str | None = None) -> TableWrite:
        """Replace all rows. Readers see the old rows until the write commits."""
        return self._write(self._conform(df), REWRITE, run_id)

    def compact(self) -> TableWrite:
        """Compact all writes into one with well-sized files, leaving the older folders unused."""
        return self.rewrite(self.read().hint("rebalance"), _COMPACTION + new_run_id())

    def compact_if_fragmented(self) -> None:
        """Compact once the write count exceeds ``MIN_FRAGMENTS`` and the last compaction's file count.

        The amortized cost is about one rewritten file per write, regardless of table size.
        """
        loads = self.loads()
        if len(loads) > MIN_FRAGMENTS and len(loads) > len(
            self.read_load(loads[0]).inputFiles()
        ):
            self.compact()

    def _attempts(self) -> list[TableWrite]:
        """Return all writes, committed or not. The cache is refreshed only after an external or failed write."""
        if not self._listed or files.exists(
            self.spark, self._mark(self._listed[-1].number + 1)
        ):
            self._listed = self._list()
        return self._listed

    def _mark(self, load_number: int) -> str:
        return f"{self.path}/_begun/{load_number}"

    def _list(self) -> list[TableWrite]:
        matches = map(_LOAD_FOLDER.fullmatch, files.list_names(self.spark, self.path))
        return [
            TableWrite(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _completed(self, load: TableWrite) -> bool:
        return files.exists(self.spark, f"{load.path}/_SUCCESS")

    def _scan(self, loads: list[TableWrite]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_RETIRES, "boolean").add("load", "string")
        )
        if not loads:
            return self.spark.range(0).select().to(schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(load.path for load in loads))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _write(self, df: DataFrame, mode: str, run_id: str | None) -> TableWrite:
        run_id = run_id or new_run_id()
        if not re.fullmatch(_RUN_ID, run_id):
            raise ValueError(f"run id {run_id!r} cannot be part of a folder name")
        if existing_load := self.find_load(run_id):
            return existing_load
        attempts = self._attempts()
        load_number = attempts[-1].number + 1 if attempts else 1
        load = TableWrite(
            load_number,
            mode,
            run_id,
            f"{self.path}/load={load_number:010d}-{mode}-{run_id}",
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        files.make_folder(self.spark, self._mark(load_number))
        writer.parquet(load.path)
        self._listed = [*attempts, load]
        return load
