"""The records that extractors return, and the tables that hold them.

A record is declared once, as a ``StructType`` whose field metadata carries descriptions, defaults
and vocabularies. Table layouts, validation and the JSON Schema given to models all derive from it.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

RISK_PAGE_CLASS = "risk_factors"

# The category vocabulary. Where categories tie, the earlier one wins.
RISK_CATEGORIES = (
    "Operational",
    "Regulatory",
    "Competitive",
    "Ethical",
    "Security",
    "Liability",
)

# Declared lengths of the mention columns, in code points. They are audited, never enforced.
MENTION_COLUMN_LENGTHS = {
    "company_name": 100,
    "ticker": 10,
    "fiscal_year": 4,
    "fiscal_quarter": 10,
    "source_file": 500,
    "risk_category": 50,
    "risk_description": 16777216,
    "severity_indicator": 20,
    "citation": 100,
}

_TEXT, _FLAG = StringType(), BooleanType()


def field(
    name: str,
    data_type: DataType,
    description: str,
    *,
    required: bool = False,
    default: bool | int | str | None = None,
    choices: Sequence[str] = (),
    additive: bool = False,
) -> StructField:
    """Declare one field of a record. It stays nullable: rules are checked, not assumed.

    An ``additive`` field is a count, to be summed when a document is extracted in parts.
    """
    metadata: dict = {
        "description": description,
        "required": required,
        "additive": additive,
    }
    if default is not None:
        metadata["default_value"] = default
    if choices:
        metadata["choices"] = list(choices)
    return StructField(name, data_type, metadata=metadata)


MENTION_SCHEMA = StructType(
    [
        field(
            "risk_category",
            _TEXT,
            "Kind of risk",
            required=True,
            choices=RISK_CATEGORIES,
        ),
        field(
            "risk_description",
            _TEXT,
            "What the filing says about the risk",
            required=True,
        ),
        field("severity_indicator", _TEXT, "How grave the filing calls it, if it does"),
        field("citation", _TEXT, "The page it stands on, like 'p. 12'", required=True),
    ]
)

FILING_SCHEMA = StructType(
    [
        field("company_name", _TEXT, "Name of the filer", required=True),
        field("ticker", _TEXT, "Its trading symbol", required=True),
        field("filing_type", _TEXT, "The form, like 10-K or 10-Q", required=True),
        field("filing_date", _TEXT, "Date of filing, as written", required=True),
        field("fiscal_year", _TEXT, "Fiscal year reported on", required=True),
        field("fiscal_quarter", _TEXT, "Q1 to Q4; none in an annual report"),
        field(
            "ai_risk_mentioned", _FLAG, "Whether any AI risk is named", required=True
        ),
        field(
            "ai_risk_mentions",
            ArrayType(MENTION_SCHEMA),
            "Every AI risk, in reading order",
        ),
        field(
            "num_ai_risk_mentions", IntegerType(), "How many", default=0, additive=True
        ),
        field(
            "ai_strategy_mentioned", _FLAG, "AI is part of the strategy", default=False
        ),
        field(
            "ai_investment_mentioned", _FLAG, "The filer invests in AI", default=False
        ),
        field(
            "ai_competition_mentioned",
            _FLAG,
            "A competitive AI risk is named",
            default=False,
        ),
        field(
            "regulatory_ai_risk", _FLAG, "A regulatory AI risk is named", default=False
        ),
    ]
)

KEY_EVENT_SCHEMA = StructType(
    [
        field("event_year", IntegerType(), "The year, if one is given"),
        field("event_text", _TEXT, "What happened", required=True),
    ]
)

BIOGRAPHY_SCHEMA = StructType(
    [
        field("birth_date", DateType(), "The subject's date of birth"),
        field("highlights", ArrayType(_TEXT), "Highlights of the subject's career"),
        field(
            "key_events",
            ArrayType(KEY_EVENT_SCHEMA),
            "Key events of the subject's life, in order",
        ),
    ]
)

HEADER_FIELDS = FILING_SCHEMA.names[:6]

# A filing's fields without its list of mentions.
FILING_SCALAR_FIELDS = [
    name for name in FILING_SCHEMA.names if name != "ai_risk_mentions"
]

# What each row of the mentions table repeats from its filing, besides the URL.
FILING_CONTEXT_FIELDS = [
    "company_name",
    "ticker",
    "fiscal_year",
    "fiscal_quarter",
    "source_file",
]

# One row per load of a filing. The list of mentions is kept as JSON text.
FILING_ROW_SCHEMA = StructType(
    [
        StructField(f.name, f.dataType if f.name in FILING_SCALAR_FIELDS else _TEXT)
        for f in FILING_SCHEMA
    ]
    + [StructField("source_file", _TEXT), StructField("file_url", _TEXT)]
)

# One row per loaded mention.
MENTION_ROW_SCHEMA = StructType(
    [
        StructField(name, _TEXT)
        for name in [*FILING_CONTEXT_FIELDS, *MENTION_SCHEMA.names, "file_url"]
    ]
    + [StructField("mention_index", IntegerType())]
)


def required_fields(record: StructType) -> list[str]:
    """The names of the fields that a valid record must fill, in declared order."""
    return [f.name for f in record if f.metadata.get("required")]


def to_json_schema(data_type: DataType) -> dict:
    """Describe a record type as JSON Schema, the form in which models are told what to return."""
    match data_type:
        case StructType():
            return {
                "type": "object",
                "properties": {f.name: _property_schema(f) for f in data_type},
                "required": required_fields(data_type),
            }
        case ArrayType():
            return {"type": "array", "items": to_json_schema(data_type.elementType)}
        case StringType():
            return {"type": "string"}
        case DateType():
            return {"type": "string", "format": "date"}
        case BooleanType():
            return {"type": "boolean"}
        case IntegralType():
            return {"type": "integer"}
        case FractionalType():
            return {"type": "number"}
    raise TypeError(f"records cannot hold {data_type.simpleString()}")


def _property_schema(declared: StructField) -> dict:
    keywords = {
        "description": "description",
        "default_value": "default",
        "choices": "enum",
    }
    notes = {
        keywords[key]: value
        for key, value in declared.metadata.items()
        if key in keywords
    }
    return to_json_schema(declared.dataType) | notes
