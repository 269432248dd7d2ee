"""Read and write JSON records: one object per row, with keys in column order and explicit nulls."""

from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docfacts.functions.json_values import STRICT_JSON_OPTIONS, to_json_with_nulls


def record_json(columns: list[str]) -> Column:
    """Serialize the given columns to a JSON object with lowercase keys."""
    return to_json_with_nulls(
        F.struct(*(F.col(f"`{name}`").alias(name.lower()) for name in columns))
    )


def write_json_records(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new folder as JSON Lines."""
    renamed_df = df.toDF(*(name.lower() for name in df.columns))
    renamed_df.write.option("ignoreNullFields", "false").json(folder)


def read_json_records(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read exported JSON records, failing on malformed records instead of returning null rows."""
    return spark.read.schema(schema).options(**STRICT_JSON_OPTIONS).json(folder)


def print_json_array(df: DataFrame, file: TextIO | None = None) -> None:
    """Print a DataFrame as a single JSON array, fetching one partition at a time to the driver."""
    print(end="[", file=file)
    for index, (record,) in enumerate(
        df.select(record_json(df.columns)).toLocalIterator()
    ):
        print("," if index else "", end=record, file=file)
    print("]", file=file)
