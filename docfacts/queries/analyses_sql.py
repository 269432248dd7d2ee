"""Independent DuckDB reference queries for ``queries.analyses``."""

from docfacts.queries.records_sql import CATEGORIES

RISK_DISTRIBUTION = """
    SELECT risk_category, count(*) AS total_mentions,
           count(DISTINCT company_name) AS companies_mentioning
    FROM ai_risks
    WHERE risk_category IS NOT NULL
    GROUP BY ALL
    ORDER BY total_mentions DESC, risk_category
"""

OPERATIONAL_RISKS = """
    SELECT DISTINCT ON (company_name)
           company_name, ticker, risk_description, citation,
           length(risk_description) AS description_length
    FROM ai_risks
    WHERE risk_category = 'Operational'
    ORDER BY company_name, description_length DESC, risk_description, citation, ticker
"""

RISK_EVOLUTION = """
    SELECT company_name, ticker, fiscal_year, fiscal_quarter, risk_category, risk_description, citation
    FROM ai_risks
    WHERE fiscal_year = '2025'
    ORDER BY company_name, fiscal_quarter, ticker, risk_category, risk_description, citation
"""

RISK_TIMELINE = """
    SELECT fiscal_year, fiscal_quarter, count(DISTINCT source_file) AS num_filings,
           sum(num_ai_risk_mentions)::BIGINT AS total_risk_mentions,
           avg(num_ai_risk_mentions) AS avg_risk_mentions_per_filing,
           count(*) FILTER (regulatory_ai_risk) AS filings_with_regulatory_risk
    FROM ai_risk_filings
    GROUP BY 1, 2
    ORDER BY 1, 2
"""

RISK_PROFILES = """
    SELECT company_name, ticker, risk_category, count(*) AS frequency
    FROM ai_risks
    WHERE risk_category IS NOT NULL
    GROUP BY ALL
    ORDER BY company_name, frequency DESC, ticker, risk_category
"""

COMPANY_SUMMARY = """
    SELECT company_name, ticker, count(*) AS total_filings,
           avg(num_ai_risk_mentions) AS avg_risk_mentions,
           count(*) FILTER (regulatory_ai_risk) AS filings_with_regulatory_risk,
           count(*) FILTER (ai_competition_mentioned) AS filings_mentioning_competition,
           count(*) FILTER (ai_investment_mentioned) AS filings_mentioning_investment
    FROM ai_risk_filings
    GROUP BY ALL
    ORDER BY avg_risk_mentions DESC, company_name, ticker
"""

FILINGS_WITH_SECURITY_RISK = """
    SELECT filing_type, fiscal_year, count(*) AS filings, count(DISTINCT company_name) AS companies,
           max(num_ai_risk_mentions) AS max_reported
    FROM ai_risk_filings
    WHERE file_url IN (SELECT file_url FROM ai_risks WHERE risk_category = 'Security')
    GROUP BY ALL
"""

ALL_FILINGS = "SELECT * FROM ai_risk_filings"

MENTION_RECORDS = """
    SELECT file_url, mention_index, to_json(mention)::VARCHAR AS record_json FROM ai_risks AS mention
"""

TOP_RISKS_PER_COMPANY = """
    SELECT company_name,
           row_number() OVER (
               PARTITION BY company_name
               ORDER BY length(risk_description) DESC, risk_description, citation, ticker,
                        risk_category
           )::INT AS risk_rank,
           ticker, risk_category, risk_description, citation,
           length(risk_description) AS description_length
    FROM ai_risks
    QUALIFY risk_rank <= 3
"""

_DATED = "(FROM ai_risks WHERE regexp_full_match(fiscal_year, '[0-9]{4}'))"

EMERGING_RISKS = f"""
    WITH used AS (FROM {_DATED} WHERE company_name IS NOT NULL AND risk_category IS NOT NULL)
    SELECT company_name, risk_category, count(*) FILTER (fiscal_year = '2025') AS mentions,
           count(DISTINCT file_url) FILTER (fiscal_year = '2025') AS n_files,
           (SELECT count(DISTINCT fiscal_year) FROM used AS earlier
            WHERE earlier.company_name = used.company_name AND earlier.fiscal_year < '2025')
               AS earlier_years
    FROM used
    GROUP BY company_name, risk_category
    HAVING min(fiscal_year) = '2025'
"""

CATEGORY_TREND = f"""
    WITH yearly AS (
        SELECT fiscal_year, risk_category, count(*) AS mentions,
               count(DISTINCT company_name) AS companies
        FROM {_DATED}
        WHERE risk_category IS NOT NULL
        GROUP BY ALL
    )
    SELECT this.*,
           this.mentions / sum(this.mentions) OVER (PARTITION BY this.fiscal_year) AS share_of_year,
           coalesce(earlier.mentions, 0) AS previous_mentions,
           this.mentions / earlier.mentions - 1 AS growth
    FROM yearly AS this LEFT JOIN yearly AS earlier
      ON earlier.risk_category = this.risk_category
     AND try_cast(earlier.fiscal_year AS INT) = try_cast(this.fiscal_year AS INT) - 1
"""


def _normalize_text_sql(column: str) -> str:
    return rf"nullif(trim(regexp_replace(lower({column}), '[\t-\r ]+', ' ', 'g'), ' '), '')"


RISK_STATEMENT_CHANGES = f"""
    WITH sets AS (
        SELECT company_name, fiscal_year, list(DISTINCT wording) AS statements
        FROM (SELECT *, {_normalize_text_sql("risk_description")} AS wording FROM {_DATED})
        WHERE wording IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT this.company_name, this.fiscal_year, len(this.statements) AS n_now,
               len(earlier.statements) AS n_before,
               len(list_intersect(this.statements, earlier.statements)) AS n_kept
        FROM sets AS this JOIN sets AS earlier
          ON earlier.company_name = this.company_name
         AND try_cast(earlier.fiscal_year AS INT) = try_cast(this.fiscal_year AS INT) - 1
    )
    SELECT company_name, fiscal_year, n_now - n_kept AS n_added, n_kept,
           n_before - n_kept AS n_dropped
    FROM compared
"""

SHARED_RISK_LANGUAGE = f"""
    SELECT risk_statement, count(DISTINCT company) AS companies, count(*) AS mentions,
           min(dated) AS first_year, max(dated) AS last_year
    FROM (
        SELECT {_normalize_text_sql("risk_description")} AS risk_statement,
               {_normalize_text_sql("company_name")} AS company,
               if(regexp_full_match(fiscal_year, '[0-9]{{4}}'), fiscal_year, NULL) AS dated
        FROM ai_risks
    )
    WHERE risk_statement IS NOT NULL AND company IS NOT NULL
    GROUP BY ALL
    HAVING companies >= 3
"""

SEVERITY_ROLLUP = """
    SELECT (3 - bit_count(grouping(fiscal_year, risk_category, severity)))::INT AS detail_level,
           fiscal_year, risk_category, severity, count(*) AS mentions,
           count(DISTINCT company_name) AS companies
    FROM (
        SELECT *, coalesce(nullif(lower(trim(severity_indicator, ' ')), ''), 'unstated') AS severity
        FROM ai_risks
    )
    GROUP BY ROLLUP (fiscal_year, risk_category, severity)
"""

# All candidate pairs for ``reworded_risks``, which returns one pair per new description listed here.
REWORDING_CANDIDATES = r"""
    WITH texts AS (
        SELECT company_name, risk_description, min(fiscal_year) AS since,
               list_distinct(regexp_extract_all(lower(risk_description), '[\pL\p{Nd}]+')) AS tokens
        FROM ai_risks
        WHERE fiscal_year IN ('2024', '2025') AND risk_description IS NOT NULL
        GROUP BY company_name, risk_description
    )
    SELECT company_name, later.risk_description, earlier.risk_description AS earlier_description,
           len(list_intersect(later.tokens, earlier.tokens))
               / greatest(len(list_distinct(later.tokens || earlier.tokens)), 1) AS similarity
    FROM texts AS later JOIN texts AS earlier USING (company_name)
    WHERE later.since = '2025' AND earlier.since = '2024' AND similarity >= 0.7
"""

# Exact values of the counts that ``approx_risk_distribution`` estimates.
EXACT_DISTINCT_COUNTS = """
    SELECT risk_category, grouping(fiscal_year) = 1 AS all_years, fiscal_year,
           count(*) AS total_mentions, count(DISTINCT company_name) AS companies,
           count(DISTINCT risk_description) AS descriptions
    FROM ai_risks
    WHERE risk_category IS NOT NULL
    GROUP BY risk_category, ROLLUP (fiscal_year)
"""

COMPANY_RISK_MATRIX = f"""
    WITH entries AS (
        SELECT company_name, file_url, NULL AS category FROM ai_risk_filings
        UNION ALL
        SELECT company_name, NULL, if(risk_category IN {CATEGORIES}, risk_category, 'other')
        FROM ai_risks
    ),
    counts AS (
        SELECT company_name, count(DISTINCT file_url) AS n_filings,
               count(*) FILTER (category = 'Operational') AS n_operational,
               count(*) FILTER (category = 'Regulatory') AS n_regulatory,
               count(*) FILTER (category = 'Competitive') AS n_competitive,
               count(*) FILTER (category = 'Ethical') AS n_ethical,
               count(*) FILTER (category = 'Security') AS n_security,
               count(*) FILTER (category = 'Liability') AS n_liability,
               count(*) FILTER (category = 'other') AS n_other, count(category) AS total
        FROM entries
        WHERE company_name IS NOT NULL
        GROUP BY company_name
    )
    SELECT * EXCLUDE (total),
           CASE greatest(
                    n_operational, n_regulatory, n_competitive, n_ethical, n_security, n_liability
                )
                WHEN 0 THEN NULL
                WHEN n_operational THEN 'Operational' WHEN n_regulatory THEN 'Regulatory'
                WHEN n_competitive THEN 'Competitive' WHEN n_ethical THEN 'Ethical'
                WHEN n_security THEN 'Security' ELSE 'Liability' END AS leading_category,
           total / nullif(n_filings, 0) AS mentions_per_filing
    FROM counts
"""

MONTH_NAME = "(January|February|March|April|May|June|July|August|September|October|November|December)"

LATEST_FILING_PER_COMPANY = rf"""
    WITH dated AS (
        SELECT *, CASE WHEN regexp_full_match(
                           filing_date,
                           '\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}|{MONTH_NAME} \d\d?, \d{{4}}'
                       )
                       THEN try_strptime(filing_date, ['%Y-%m-%d', '%m/%d/%Y', '%B %d, %Y'])::DATE
                  END AS filed_on
        FROM ai_risk_filings
        WHERE company_name IS NOT NULL
    )
    SELECT company_name, filed_on, file_url, num_ai_risk_mentions,
           count(filed_on) OVER company AS dated_rows,
           count(*) OVER company - count(filed_on) OVER company AS undated_rows
    FROM dated
    WINDOW company AS (PARTITION BY company_name)
    QUALIFY filed_on IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY company_name ORDER BY filed_on DESC, file_url DESC, num_ai_risk_mentions DESC
    )
"""

COMPANY_IDENTITY = """
    WITH RECURSIVE uses AS (
        SELECT company_name, lower(trim(company_name, ' ')) AS plain,
               lower(trim(ticker, ' ')) AS symbol, count(*) AS n
        FROM ai_risk_filings
        WHERE plain <> ''
        GROUP BY ALL
    ),
    links AS (
        SELECT DISTINCT a.plain, b.plain AS other
        FROM uses AS a JOIN uses AS b USING (symbol)
        WHERE symbol NOT IN ('', 'n/a')
    ),
    reach AS (
        SELECT plain, plain AS other FROM uses
        UNION
        SELECT reach.plain, links.other FROM reach JOIN links ON links.plain = reach.other
    ),
    members AS (
        SELECT company_name, root, sum(n) AS n
        FROM uses JOIN (SELECT plain, min(other) AS root FROM reach GROUP BY plain) USING (plain)
        GROUP BY ALL
    )
    SELECT company_name,
           first(company_name) OVER (PARTITION BY root ORDER BY n DESC, company_name)
               AS canonical_name,
           count(*) OVER (PARTITION BY root) AS n_names,
           (sum(n) OVER (PARTITION BY root))::BIGINT AS total_filings
    FROM members
"""
