"""Independent DuckDB SQL reference queries for ``queries.records``."""

CATEGORIES = (
    "('Operational', 'Regulatory', 'Competitive', 'Ethical', 'Security', 'Liability')"
)

# Length of a filing row's JSON array of mentions.
LISTED_MENTIONS = """
    CASE WHEN NOT json_valid(ai_risk_mentions) THEN NULL
         WHEN json_type(ai_risk_mentions) = 'ARRAY' THEN json_array_length(ai_risk_mentions)::INT END
"""


def _text_field_sql(json_column: str, key: str) -> str:
    return f"""
        CASE WHEN json_type({json_column}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
             THEN json_extract_string({json_column}, '$.{key}') END AS {key}
    """


def _boolean_field_sql(key: str) -> str:
    return f"""
        CASE json_extract_string(record, '$.{key}')
             WHEN 'true' THEN true WHEN 'false' THEN false END AS {key}
    """


def explode_mentions_sql(source: str, columns: str) -> str:
    """Build SQL that selects ``columns`` and the mention fields per ``ai_risk_mentions`` element."""
    return f"""
        SELECT {columns}, {_text_field_sql("item", "risk_category")}, {_text_field_sql("item", "risk_description")},
               {_text_field_sql("item", "severity_indicator")}, {_text_field_sql("item", "citation")}
        FROM (
            SELECT * EXCLUDE (items, ai_risk_mentions), unnest(items) AS item,
                   (generate_subscripts(items, 1) - 1)::INT AS mention_index
            FROM (
                SELECT *, CASE WHEN json_valid(ai_risk_mentions)
                               THEN json_extract(ai_risk_mentions, '$[*]') END AS items
                FROM {source}
            )
        )
    """


NORMALIZED_RECORDS = """
    WITH judged AS (
        SELECT DISTINCT parse_id, file_url, structured_data[1] AS payload,
               coalesce(len(structured_data), 0)::INT AS n_items,
               CASE WHEN n_items = 0 THEN 'no_result'
                    WHEN payload IS NULL OR NOT json_valid(payload) THEN 'unparseable'
                    WHEN json_type(payload) = 'OBJECT' THEN 'object'
                    WHEN json_type(payload, '$[0]') = 'OBJECT' THEN 'list'
                    ELSE 'empty' END AS outcome
        FROM extraction_results
    )
    SELECT parse_id, file_url, outcome, n_items,
           len(list_distinct(json_keys(record_json)))::INT AS n_fields, record_json
    FROM (
        SELECT *, CASE outcome WHEN 'object' THEN payload
                               WHEN 'list' THEN json_extract(payload, '$[0]')::VARCHAR
                               WHEN 'empty' THEN '{}' END AS record_json
        FROM judged
    )
"""

_TYPED_RECORDS = f"""
    SELECT parse_id, file_url, string_split(file_url, '/')[-1] AS source_file,
           {_text_field_sql("record", "company_name")}, {_text_field_sql("record", "ticker")},
           {_text_field_sql("record", "filing_type")}, {_text_field_sql("record", "filing_date")},
           {_text_field_sql("record", "fiscal_year")}, {_text_field_sql("record", "fiscal_quarter")},
           {_boolean_field_sql("ai_risk_mentioned")},
           CASE WHEN regexp_full_match(reported, '-?[0-9]+|"[0-9]+"')
                THEN try_cast(trim(reported, '"') AS INT) END AS num_ai_risk_mentions,
           {_boolean_field_sql("ai_strategy_mentioned")}, {_boolean_field_sql("ai_investment_mentioned")},
           {_boolean_field_sql("ai_competition_mentioned")}, {_boolean_field_sql("regulatory_ai_risk")},
           json_extract(record, '$.ai_risk_mentions') AS ai_risk_mentions
    FROM (
        SELECT parse_id, file_url, record_json AS record,
               json_extract(record_json, '$.num_ai_risk_mentions')::VARCHAR AS reported
        FROM ({NORMALIZED_RECORDS})
        WHERE record_json IS NOT NULL
    )
"""

PROJECT_FILINGS = f"SELECT * EXCLUDE (ai_risk_mentions) FROM ({_TYPED_RECORDS})"

FLATTEN_MENTIONS = explode_mentions_sql(
    f"({_TYPED_RECORDS})",
    "parse_id, mention_index, file_url, source_file, company_name, ticker, fiscal_year,"
    " fiscal_quarter",
)

MENTION_LISTS = f"""
    WITH lists AS (
        SELECT parse_id, count(*) AS n,
               list(struct_pack(risk_category, risk_description, severity_indicator, citation)
                    ORDER BY mention_index) AS items,
               4 * count(*) - count(risk_category) - count(risk_description)
                   - count(severity_indicator) - count(citation) AS n_nulls
        FROM ({FLATTEN_MENTIONS})
        GROUP BY parse_id
    )
    SELECT parse_id, file_url, coalesce(to_json(items)::VARCHAR, '[]') AS ai_risk_mentions,
           coalesce(n, 0)::INT AS listed_mentions, coalesce(n_nulls, 0)::INT AS null_values
    FROM ({PROJECT_FILINGS}) LEFT JOIN lists USING (parse_id)
"""

CONFORM_RECORDS = f"""
    WITH faulty AS (
        SELECT parse_id, count(*) AS n
        FROM ({FLATTEN_MENTIONS})
        WHERE risk_description IS NULL OR citation IS NULL OR risk_category IS NULL
           OR risk_category NOT IN {CATEGORIES}
        GROUP BY parse_id
    )
    SELECT parse_id, file_url, coalesce(num_ai_risk_mentions, 0) AS num_ai_risk_mentions,
           ai_strategy_mentioned IS TRUE AS ai_strategy_mentioned,
           ai_investment_mentioned IS TRUE AS ai_investment_mentioned,
           ai_competition_mentioned IS TRUE AS ai_competition_mentioned,
           regulatory_ai_risk IS TRUE AS regulatory_ai_risk,
           concat_ws(',', if(company_name IS NULL, 'company_name', NULL),
                     if(ticker IS NULL, 'ticker', NULL),
                     if(filing_type IS NULL, 'filing_type', NULL),
                     if(filing_date IS NULL, 'filing_date', NULL),
                     if(fiscal_year IS NULL, 'fiscal_year', NULL),
                     if(ai_risk_mentioned IS NULL, 'ai_risk_mentioned', NULL)) AS missing_fields,
           coalesce(n, 0)::INT AS bad_mentions,
           missing_fields = '' AND n IS NULL AS is_valid
    FROM ({PROJECT_FILINGS}) LEFT JOIN faulty USING (parse_id)
"""
