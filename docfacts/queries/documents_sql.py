"""Independent DuckDB SQL reference implementations of ``queries.documents``."""

DISTINCT_DOCUMENTS = """
    SELECT DISTINCT request_id, received_at, channel, file_url
    FROM ingest_requests, unnest(document_urls) AS listed(file_url)
    WHERE file_url IS NOT NULL
"""

DOCUMENT_SCAN = """
    WITH demand AS (
        SELECT file_url, count(*) AS times_requested
        FROM (SELECT DISTINCT * FROM ingest_requests), unnest(document_urls) AS listed(file_url)
        WHERE file_url IS NOT NULL
        GROUP BY file_url
    )
    SELECT file_url, times_requested, modified_at IS NOT NULL AS found,
           octet_length(content) AS n_bytes,
           CASE WHEN content IS NULL THEN NULL
                WHEN hex(content) LIKE '255044462D%' THEN 'pdf'
                WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
                WHEN try(decode(content)) IS NOT NULL THEN 'text'
                ELSE 'other' END AS file_format
    FROM demand LEFT JOIN filing_files USING (file_url)
"""

SOURCE_FILE_NAMES = """
    SELECT *, count(*) OVER (PARTITION BY source_file) AS n_sharing
    FROM (SELECT file_url, string_split(file_url, '/')[-1] AS source_file FROM filing_files)
"""

QUARANTINE_FAILURES = f"""
    SELECT request_id, file_url, received_at,
           CASE WHEN modified_at IS NULL THEN 'not_found'
                WHEN content IS NULL THEN 'no_content'
                ELSE 'not_utf8' END AS reason
    FROM ({DISTINCT_DOCUMENTS}) LEFT JOIN filing_files USING (file_url)
    WHERE try(decode(content)) IS NULL
"""

DOCUMENT_PAGES = r"""
    SELECT file_url, page_number::INT AS page_number, page_text, length(page_text)::INT AS n_chars
    FROM (
        SELECT file_url, generate_subscripts(pieces, 1) AS page_number, unnest(pieces) AS page_text
        FROM (
            SELECT file_url, string_split(try(decode(content)), chr(12)) AS pieces FROM filing_files
        )
    )
    WHERE NOT regexp_full_match(page_text, '[ \t\r\n]*')
"""


def _contains_term_sql(text: str) -> str:
    def ascii_lower(expr: str) -> str:
        return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

    pattern = (
        f"'(^|[^a-z0-9])' || regexp_escape({ascii_lower('term')}) || '($|[^a-z0-9])'"
    )
    return f"""
        CASE WHEN term <> '' AND contains(lower({text}), lower(term))
             THEN regexp_matches({ascii_lower(text)}, {pattern}) ELSE false END
    """


CLASSIFY_PAGES = f"""
    WITH found AS (
        SELECT file_url, page_number, list(DISTINCT lexicon) AS present
        FROM ({DOCUMENT_PAGES}) JOIN lexicon_terms ON {_contains_term_sql("page_text")}
        GROUP BY ALL
    )
    SELECT file_url, page_number, page_class
    FROM found JOIN page_class_specs
      ON len(lexicons) > 0 AND list_count(lexicons) = len(lexicons)
     AND list_has_all(present, lexicons)
"""

SELECT_CLASS_PAGES = f"""
    SELECT file_url, page_number, page_text
    FROM ({DOCUMENT_PAGES}) JOIN ({CLASSIFY_PAGES}) USING (file_url, page_number)
    WHERE page_class = 'risk_factors'
"""

# One row per successful classification, class and page number.
CLASSIFIED_PAGES = """
    SELECT DISTINCT parse_id, request_id, file_url, finished_at, entry.page_class, page_number
    FROM classify_results, unnest(page_classes) AS entries(entry),
         unnest(entry.page_numbers) AS numbers(page_number)
    WHERE error_message IS NULL AND page_number IS NOT NULL
"""

PAGE_RANGES = f"""
    SELECT parse_id, request_id, file_url,
           string_agg(page_number, ',' ORDER BY page_number) AS page_range, count(*)::INT AS n_pages
    FROM ({CLASSIFIED_PAGES})
    WHERE page_class = 'risk_factors'
    GROUP BY ALL
"""

SKIPPED_DOCUMENTS = f"""
    SELECT DISTINCT parse_id, request_id, file_url,
           CASE WHEN coalesce(len(page_classes), 0) = 0 THEN 'no_classes'
                WHEN list_contains([e.page_class FOR e IN page_classes], 'risk_factors')
                THEN 'no_pages'
                ELSE 'other_classes' END AS reason
    FROM classify_results ANTI JOIN ({PAGE_RANGES}) USING (parse_id)
    WHERE error_message IS NULL
"""

RESTRICT_PAGES = f"""
    SELECT parse_id, file_url, page_number, page_text
    FROM ({CLASSIFIED_PAGES}) JOIN ({DOCUMENT_PAGES}) USING (file_url, page_number)
    WHERE page_class = 'risk_factors'
"""

# Sentences on risk pages that match at least one term, with the matching lexicons and labels.
_SENTENCES = rf"""
    WITH cut AS (
        SELECT file_url, page_number,
               regexp_split_to_array(
                   regexp_replace(page_text, '([.!?])[ \t]', '\1' || chr(10), 'g'), '[\r\n]'
               ) AS pieces
        FROM risk_pages
    ),
    sentences AS (
        SELECT file_url, page_number, generate_subscripts(pieces, 1) AS place,
               trim(unnest(pieces), ' ' || chr(9)) AS sentence
        FROM cut
    )
    SELECT file_url, page_number, place, sentence, list(lexicon) AS present,
           first(label ORDER BY term_id) FILTER (lexicon = 'category') AS risk_category,
           first(label ORDER BY term_id) FILTER (lexicon = 'severity') AS severity_indicator
    FROM sentences JOIN lexicon_terms ON {_contains_term_sql("sentence")}
    GROUP BY ALL
"""

EXTRACT_MENTIONS = f"""
    WITH risk_pages AS ({SELECT_CLASS_PAGES})
    SELECT file_url,
           (row_number() OVER (PARTITION BY file_url ORDER BY page_number, place) - 1)::INT
               AS mention_index,
           risk_category, sentence AS risk_description, severity_indicator,
           'p. ' || page_number AS citation
    FROM ({_SENTENCES})
    WHERE list_has_all(present, ['ai', 'risk'])
"""

# Parses the first header line per file from the "searched" CTE.
_HEADERS = r"""
    WITH lines AS (
        SELECT file_url, page_number, generate_subscripts(pieces, 1) AS place,
               string_split(unnest(pieces), ';') AS parts
        FROM (SELECT *, regexp_split_to_array(page_text, '[\r\n]') AS pieces FROM searched)
    )
    SELECT file_url,
           regexp_replace(parts[1], ' \([^()]+\)$', '') AS company_name,
           regexp_extract(parts[1], '\(([^()]+)\)$', 1) AS ticker,
           parts[2][7:] AS filing_type, parts[3][8:] AS filing_date,
           parts[4][4:7] AS fiscal_year, nullif(parts[4][9:], '') AS fiscal_quarter,
           page_number AS header_page
    FROM lines
    WHERE len(parts) = 4 AND regexp_full_match(parts[1], '.+ \([^()]+\)')
      AND parts[2] LIKE ' Form _%' AND parts[3] LIKE ' Filed _%'
      AND regexp_full_match(parts[4], ' FY[0-9]{4}( Q[1-4])?')
    QUALIFY row_number() OVER (PARTITION BY file_url ORDER BY page_number, place) = 1
"""

EXTRACT_FILINGS = f"""
    WITH risk_pages AS ({SELECT_CLASS_PAGES}),
    searched AS (FROM risk_pages),
    tallies AS (
        SELECT file_url,
               count(*) FILTER (is_mention) > 0 AS ai_risk_mentioned,
               (count(*) FILTER (is_mention))::INT AS num_ai_risk_mentions,
               count(*) FILTER (list_has_all(present, ['ai', 'strategy'])) > 0
                   AS ai_strategy_mentioned,
               count(*) FILTER (list_has_all(present, ['ai', 'investment'])) > 0
                   AS ai_investment_mentioned,
               count(*) FILTER (is_mention AND risk_category = 'Competitive') > 0
                   AS ai_competition_mentioned,
               count(*) FILTER (is_mention AND risk_category = 'Regulatory') > 0
                   AS regulatory_ai_risk
        FROM (SELECT DISTINCT file_url FROM risk_pages)
        LEFT JOIN (
            SELECT *, list_has_all(present, ['ai', 'risk']) AS is_mention FROM ({_SENTENCES})
        ) USING (file_url)
        GROUP BY file_url
    )
    SELECT tallies.file_url, headers.* EXCLUDE (file_url, header_page), tallies.* EXCLUDE (file_url)
    FROM tallies LEFT JOIN ({_HEADERS}) AS headers ON headers.file_url = tallies.file_url
"""

EXTRACT_HEADERS_WITH_COVER = f"""
    WITH searched AS (
        ({SELECT_CLASS_PAGES})
        UNION SELECT file_url, page_number, page_text FROM ({DOCUMENT_PAGES}) WHERE page_number = 1
    ),
    headers AS ({_HEADERS})
    SELECT plain.file_url, headers.* EXCLUDE (file_url),
           header_page IS NOT NULL AND plain.company_name IS NULL AS recovered
    FROM ({EXTRACT_FILINGS}) AS plain LEFT JOIN headers ON headers.file_url = plain.file_url
"""


def _labelled_value_sql(label: str) -> str:
    return f"""
        first(trim(line[{len(label) + 1}:], ' ') ORDER BY page_number, place)
        FILTER (starts_with(line, '{label}'))
    """


CUSTOM_SCHEMA_EXTRACTION = rf"""
    WITH selected AS (
        SELECT *, regexp_split_to_array(page_text, '[\r\n]') AS pieces
        FROM ({DOCUMENT_PAGES}) SEMI JOIN (
            FROM ({CLASSIFY_PAGES}) WHERE page_class IN ('cover_page', 'financial_statements')
        ) USING (file_url, page_number)
    ),
    raw AS (
        SELECT file_url, {_labelled_value_sql("Period end:")} AS ended,
               replace({_labelled_value_sql("Employees:")}, ',', '') AS staff,
               replace({_labelled_value_sql("Total revenue:")}, ',', '') AS revenue,
               {_labelled_value_sql("Auditor:")} AS audited
        FROM (
            SELECT file_url, page_number, generate_subscripts(pieces, 1) AS place,
                   unnest(pieces) AS line
            FROM selected
        )
        GROUP BY file_url
    )
    SELECT file_url,
           CASE WHEN regexp_full_match(ended, '\d\d\d\d-\d\d-\d\d')
                THEN try_cast(ended AS DATE) END AS period_end,
           CASE WHEN regexp_full_match(staff, '\d+') THEN try_cast(staff AS BIGINT) END AS employees,
           CASE WHEN regexp_full_match(revenue, '-?\d+(\.\d\d?)?')
                THEN try_cast(revenue AS DECIMAL(18, 2)) END AS total_revenue,
           nullif(audited, '') AS auditor,
           (list_count([ended, staff, revenue, audited]) - (period_end IS NOT NULL)::INT
               - (employees IS NOT NULL)::INT - (total_revenue IS NOT NULL)::INT
               - (auditor IS NOT NULL)::INT)::INT AS unfit_fields
    FROM raw
"""

# Matches the output of ``map_documents``, excluding the error messages.
WORD_COUNTS = r"""
    SELECT file_url, words IS NULL AS failed, len(words) AS n_words,
           len(list_distinct(words)) AS n_distinct_words
    FROM (
        SELECT file_url, regexp_extract_all(try(decode(content)), '[^\t-\r ]+') AS words
        FROM filing_files
    )
    WHERE words IS NULL OR len(words) > 0
"""
