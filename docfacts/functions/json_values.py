"""Parse model-generated JSON with strict syntax validation and lenient type coercion.

Values are parsed into ``VARIANT``, which preserves whether ``3`` was a number or a string;
``from_json`` does not, and also accepts single quotes and trailing text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from docfacts.functions import dates
from docfacts.functions.binding import built_once, let, with_column_no_pushdown

# Options for reading JSON written by this library: fail on malformed records, but allow long strings.
STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}

# The variant parser rejects strings above this limit. Larger inputs fall back to the slower JSON
# reader, with options that make it equally strict.
_MAX_VARIANT_STRING = 20_000_000
_LARGE_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Variant types that can be coerced to a string.
_STRING_CASTABLE_TYPES = ["STRING", "BOOLEAN", "BIGINT"]

# Variants round or reject very long numbers, so these are parsed as strings prefixed with this marker.
_LONG_NUMBER_MARKER = "docfacts-long-number-6f1c9e52:"
_NUMBER_CHAR = "[-+.eE0-9]"
_LONG_NUMBER = rf"(?={_NUMBER_CHAR}{{19}})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?!{_NUMBER_CHAR}|\s*+:)"
_UP_TO_LONG_NUMBER = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_NUMBER}){_NUMBER_CHAR}++)*+)({_LONG_NUMBER})'


def with_parsed_json(df: DataFrame, name: str, source: str) -> DataFrame:
    """Add a variant column parsed from ``source``, null unless it contains exactly one JSON value.

    For duplicate keys, the last value is kept. Spark only supports this through a session setting,
    which this function enables; otherwise, objects with duplicate keys would be rejected.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_no_pushdown(df, name, _parse_json(source))


@built_once
def _parse_json(source: str) -> Column:
    # The parser ignores anything after the first value. Wrap the input as [text, sentinel]: the
    # sentinel is parsed as the second element only if the text contains exactly one value.
    sentinel = F.xxhash64(source).cast("string")
    marked = F.regexp_replace(
        source, _UP_TO_LONG_NUMBER, f'$1"{_LONG_NUMBER_MARKER}$2"'
    )
    text = F.when(F.col(source).rlike("[0-9]{19}"), marked).otherwise(F.col(source))
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_large = F.octet_length(source) > _MAX_VARIANT_STRING
    large_input_fallback = F.when(
        is_large, F.from_json(wrapped, "array<variant>", _LARGE_JSON_OPTIONS)
    )

    def unwrap(pair: Column) -> Column:
        is_single_value = (F.size(pair) == 2) & (
            F.get(pair, 1).try_cast("string") == sentinel
        )
        return F.when(is_single_value, F.get(pair, 0))

    return let(
        large_input_fallback.otherwise(array_items(F.try_parse_json(wrapped))), unwrap
    )


def array_items(value: Column) -> Column:
    """Return the elements of a variant array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def object_fields(value: Column) -> Column:
    """Return a variant object as a map, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def first_item(value: Column) -> Column:
    """Return the first element of a variant array, or null if it is empty or not an array."""
    return F.try_variant_get(value, "$[0]", "variant")


def raw_fields(value: Column, schema: StructType) -> Column:
    """Extract the schema's fields from a variant object as a struct of variants; null for non-objects."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema.names)
    return F.try_variant_get(value, "$", f"struct<{fields_ddl}>")


def cast_fields(raw: Column, schema: StructType) -> list[Column]:
    """Cast each field of a ``raw_fields`` struct to a column with the name and type from the schema."""
    return [cast_variant(raw[f.name], f.dataType).alias(f.name) for f in schema]


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Incompatible values become null instead of raising.

    Integers and booleans can be coerced to strings, digit strings to integers, and the strings
    ``true`` and ``false`` to booleans. Struct fields are matched to object keys by exact name;
    a non-object value yields a struct whose fields are all null.
    """
    if isinstance(data_type, StructType):
        return let(
            raw_fields(value, data_type),
            lambda raw: F.struct(*cast_fields(raw, data_type)),
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            array_items(value), lambda item: cast_variant(item, data_type.elementType)
        )

    raw_text = value.try_cast("string")
    text = F.replace(raw_text, F.lit(_LONG_NUMBER_MARKER))
    number_type = F.when(text.rlike(r"\A-?[0-9]++\z"), "BIGINT").otherwise("DOUBLE")
    variant_type = F.when(
        raw_text.startswith(_LONG_NUMBER_MARKER), number_type
    ).otherwise(F.schema_of_variant(value))
    match data_type:
        case StringType():
            return F.when(variant_type.isin(_STRING_CASTABLE_TYPES), text)
        case BooleanType():
            return F.when(text == "true", True).when(text == "false", False)
        case IntegralType():
            is_digit_string = (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
            return F.when(
                (variant_type == "BIGINT") | is_digit_string, text.try_cast(data_type)
            )
        case FractionalType():
            return F.when(
                text.rlike(r"\A-?[0-9][0-9.eE+-]*\z"), text.try_cast(data_type)
            )
        case DateType():
            return dates.parse_date(text, dates.ISO)
    raise TypeError(f"records cannot hold {data_type.simpleString()}")


def variant_to_json(value: Column) -> Column:
    """Serialize a variant from ``with_parsed_json`` back to JSON."""
    return F.regexp_replace(
        F.to_json(value), f'"{_LONG_NUMBER_MARKER}({_NUMBER_CHAR}++)"', "$1"
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
