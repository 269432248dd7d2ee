"""Independent DuckDB SQL reference implementations of ``queries.knowledge``."""

from docfacts.queries.analyses_sql import MONTH_NAME

_TAG_END = r"(?:[\t-\r /][^>]*)?>"


def _element_sql(markup: str, name: str) -> str:
    pattern = f"(?is)<{name}{_TAG_END}(.*?)(?:</{name}{_TAG_END}|$)"
    return f"regexp_extract_all({markup}, '{pattern}', 1)[1]"


def _html_text_sql(markup: str) -> str:
    stripped = f"""
        regexp_replace(
            regexp_replace({markup}, '(?i)</?(a|b|i|em|strong|span|sup){_TAG_END}', '', 'g'),
            '<[^>]*>', ' ', 'g')
    """
    code_point = "try_cast(regexp_replace(piece[3:-2], '^[xX]', '0x') AS INT)"
    decoded = f"""
        CASE WHEN regexp_full_match(piece, '&#([0-9]+|[xX][0-9a-fA-F]+);')
                  AND {code_point} BETWEEN 1 AND 1114111 AND {code_point} NOT BETWEEN 55296 AND 57343
             THEN chr({code_point})
             ELSE CASE piece WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>'
                             WHEN '&quot;' THEN '"' WHEN '&nbsp;' THEN ' ' WHEN '&ndash;' THEN '–'
                             WHEN '&middot;' THEN '·' WHEN '&copy;' THEN '©' ELSE piece END END
    """
    tokens = f"regexp_extract_all({stripped}, '&#?[0-9a-zA-Z]+;|&|[^&]+')"
    joined = f"array_to_string(list_transform({tokens}, lambda piece: {decoded}), '')"
    return rf"trim(regexp_replace({joined}, '[\t-\r \xA0]+', ' ', 'g'), ' ')"


def _section_items_sql(heading: str) -> str:
    title = _html_text_sql(f"regexp_split_to_array(part, '(?i)</h2{_TAG_END}')[1]")
    sections = f"regexp_split_to_array(markup, '(?i)<h2{_TAG_END}')[2:]"
    section = (
        f"coalesce(list_filter({sections}, lambda part: {title} = '{heading}')[1], '')"
    )
    item_text = _html_text_sql(
        f"regexp_split_to_array(entry, '(?i)</?(li|ul){_TAG_END}')[1]"
    )
    entries = f"regexp_split_to_array({section}, '(?i)<li{_TAG_END}')[2:]"
    return f"list_filter(list_transform({entries}, lambda entry: {item_text}), lambda item: item <> '')"


_HIDDEN = "|".join(
    [
        "<!--.*?(-->|$)",
        *(f"<{tag}{_TAG_END}.*?(</{tag}{_TAG_END}|$)" for tag in ("script", "style")),
    ]
)

# Tokenize the page into tags and text, masking any "<" inside a tag as chr(1).
_MARKUP = f"""
    SELECT fetch_id, url, http_status,
           array_to_string(list_transform(
               regexp_extract_all(regexp_replace(html, '(?is){_HIDDEN}', '', 'g'), '<[^>]*>?|[^<]+'),
               lambda token: if(token LIKE '<%>', '<' || replace(token[2:], '<', chr(1)), token)
           ), '') AS markup
    FROM crawled_pages
    WHERE html IS NOT NULL
"""

CURRENT_FETCHES = """
    SELECT DISTINCT ON (url)
           url, fetch_id, fetched_at, redirect_to,
           regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1) AS path,
           CASE WHEN http_status = 200 AND html IS NOT NULL THEN 'live'
                WHEN http_status // 100 = 3 AND redirect_to IS NOT NULL THEN 'redirect'
                ELSE 'dead' END AS page_state
    FROM crawled_pages
    WHERE http_status < 500
    ORDER BY url, fetched_at DESC, fetch_id DESC
"""

WEB_SELECT_PAGES = f"""
    SELECT url, fetch_id, fetched_at, n_fetches
    FROM ({CURRENT_FETCHES})
    JOIN (SELECT url, count(*) AS n_fetches FROM crawled_pages GROUP BY url) USING (url)
    WHERE page_state = 'live' AND string_split(path, '/')[2] = 'actors'
"""

WEB_HTML_TO_TEXT = f"""
    SELECT fetch_id, url, {_html_text_sql(_element_sql("markup", "title"))} AS title,
           {_html_text_sql(_element_sql("markup", "article"))} AS body_text
    FROM ({_MARKUP})
"""

WEB_PAGE_LINKS = rf"""
    WITH anchors AS (
        SELECT fetch_id, url, regexp_extract(url, '^[^:/?#]+://[^/?#]*') AS site,
               unnest(regexp_extract_all(markup, '<[aA]\s[^>]*>')) AS tag
        FROM ({_MARKUP})
    ),
    links AS (
        SELECT *, regexp_replace(
                      regexp_extract(replace(tag, chr(1), '<'), '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2],
                      '(?s)[#?].*', ''
                  ) AS link
        FROM anchors
    )
    SELECT fetch_id, url, if(link LIKE '/%', site || link, link) AS target_url, count(*) AS n_links
    FROM links
    WHERE site <> '' AND (link LIKE '/%' AND link NOT LIKE '//%' OR starts_with(link, site || '/'))
    GROUP BY ALL
"""

_BORN_CELL = f"""
    list_filter(
        regexp_split_to_array(markup, '(?i)<th{_TAG_END}')[2:],
        lambda part: {_html_text_sql(f"regexp_split_to_array(part, '(?i)</th{_TAG_END}')[1]")} = 'Born'
    )[1]
"""

_DATE_AT_START = rf"^(\d{{4}}-\d\d-\d\d|\d\d? {MONTH_NAME} \d{{4}}|{MONTH_NAME} \d\d?, \d{{4}})(\D|$)"

WEB_EXTRACT_FACTS = f"""
    SELECT fetch_id, url, {_html_text_sql(_element_sql("markup", "h1"))} AS subject_name,
           try_strptime(
               regexp_extract({_html_text_sql(_element_sql(_BORN_CELL, "td"))}, '{_DATE_AT_START}', 1),
               ['%Y-%m-%d', '%d %B %Y', '%B %d, %Y']
           )::DATE AS birth_date,
           {_section_items_sql("Career highlights")} AS highlights
    FROM ({_MARKUP})
    WHERE http_status = 200
"""

WEB_KEY_EVENTS = f"""
    SELECT fetch_id, url, (place - 1)::INT AS event_index,
           try_cast(regexp_extract(item, '^([0-9]{{4}}):', 1) AS INT) AS event_year,
           if(event_year IS NULL, item, trim(item[6:], ' ')) AS event_text
    FROM (
        SELECT fetch_id, url, generate_subscripts(items, 1) AS place, unnest(items) AS item
        FROM (SELECT *, {_section_items_sql("Key events")} AS items FROM ({_MARKUP}))
        WHERE http_status = 200
    )
"""

CRAWL_PAGE_TYPE = f"""
    WITH RECURSIVE site AS ({CURRENT_FETCHES}),
    steps AS (
        FROM (
            SELECT site.url, target_url
            FROM site JOIN ({WEB_PAGE_LINKS}) USING (fetch_id) WHERE page_state = 'live'
            UNION
            SELECT url, redirect_to FROM site WHERE page_state = 'redirect'
        )
        WHERE regexp_matches(target_url, '^[^:/?#]+://[^/?#]*/actors/')
    ),
    reached(url, depth) USING KEY (url) AS (
        SELECT url, 0 FROM site WHERE page_state = 'live' AND starts_with(path, '/index/actors/')
        UNION ALL
        SELECT DISTINCT target_url, depth + 1
        FROM reached JOIN steps USING (url)
        WHERE target_url NOT IN (SELECT url FROM recurring.reached)
    )
    SELECT url, depth, coalesce(page_state, 'unfetched') AS page_state
    FROM reached LEFT JOIN site USING (url)
"""

RESOLVE_REDIRECTS = f"""
    WITH RECURSIVE site AS ({CURRENT_FETCHES}),
    redirects AS (SELECT url, redirect_to FROM site WHERE page_state = 'redirect'),
    walks AS (
        SELECT url, redirect_to AS final_url, [url] AS passed FROM redirects
        UNION ALL
        SELECT walks.url, redirect_to, list_append(passed, final_url)
        FROM walks JOIN redirects ON redirects.url = final_url
        WHERE NOT list_contains(passed, final_url)
    )
    SELECT url, final_url, len(passed)::INT AS hops,
           CASE WHEN final_url IS NULL THEN 'loop'
                WHEN final_url IN (SELECT url FROM site WHERE page_state = 'live') THEN 'live'
                ELSE 'broken' END AS outcome
    FROM redirects
    LEFT JOIN (FROM walks WHERE final_url NOT IN (SELECT url FROM redirects)) USING (url)
"""


def _chunks_sql(source: str, key: str, text: str) -> str:
    return rf"""
        SELECT {key}, i::INT AS chunk_index, array_to_string(chunk, ' ') AS chunk_text,
               len(chunk)::INT AS n_words
        FROM (
            SELECT {key}, unnest(numbers) AS i,
                   unnest(list_transform(numbers, lambda n: words[80 * n + 1:80 * n + 100])) AS chunk
            FROM (
                SELECT {key}, regexp_extract_all({text}, '[^\t-\r ]+') AS words,
                       range(greatest(ceil((len(words) - 20) / 80), 1)::BIGINT) AS numbers
                FROM {source}
            )
            WHERE len(words) > 0
        )
    """


TEXT_CHUNKS = _chunks_sql("documents", "doc_id", "text")

ARTICLE_CHUNKS = _chunks_sql(f"({WEB_HTML_TO_TEXT})", "fetch_id", "body_text")

LIVE_FACTS = f"""
    SELECT facts.*, coalesce(n, 0) AS n_events
    FROM ({WEB_EXTRACT_FACTS}) AS facts
    SEMI JOIN ({CURRENT_FETCHES}) USING (fetch_id)
    LEFT JOIN (SELECT fetch_id, count(*) AS n FROM ({WEB_KEY_EVENTS}) GROUP BY 1) USING (fetch_id)
"""

# Matches the output of ``build_knowledge_base``, excluding the embeddings.
CHUNKS_WITH_FACTS = f"""
    SELECT url, chunk_index, chunk_text, subject_name, birth_date,
           len(highlights)::INT AS n_highlights, n_events
    FROM ({LIVE_FACTS})
    SEMI JOIN ({WEB_SELECT_PAGES}) USING (fetch_id)
    LEFT JOIN ({ARTICLE_CHUNKS}) USING (fetch_id)
"""

_USABLE = """
    len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""

_SIMILARITIES = f"""
    SELECT question_id, passage_id, page_url, born_from, born_to,
           coalesce(question.page_type = passage.page_type, true) AS is_of_type,
           list_cosine_similarity(question.embedding::DOUBLE[], passage.embedding::DOUBLE[])
               AS similarity
    FROM (FROM kb_questions WHERE {_USABLE}) AS question,
         (FROM kb_passages WHERE {_USABLE}) AS passage
"""

_BEST_FIRST = "ORDER BY round(similarity, 9) DESC, passage_id"

KNOWLEDGE_SEARCH = f"""
    SELECT question_id, row_number() OVER (PARTITION BY question_id {_BEST_FIRST})::INT AS hit_rank,
           passage_id, page_url, similarity
    FROM ({_SIMILARITIES})
    QUALIFY hit_rank <= 10
"""

FILTERED_KNOWLEDGE_SEARCH = f"""
    WITH best AS (
        FROM ({_SIMILARITIES}) JOIN ({LIVE_FACTS}) ON url = page_url
        WHERE is_of_type AND (born_from IS NULL OR year(birth_date) >= born_from)
          AND (born_to IS NULL OR year(birth_date) <= born_to)
        QUALIFY row_number() OVER (PARTITION BY question_id, page_url {_BEST_FIRST}) = 1
    )
    SELECT question_id, row_number() OVER (PARTITION BY question_id {_BEST_FIRST})::INT AS hit_rank,
           page_url, passage_id, subject_name, birth_date, similarity
    FROM best
    QUALIFY hit_rank <= 5
"""

KEYWORD_SEARCH = r"""
    WITH collection AS (
        SELECT passage_id, regexp_extract_all(lower(passage_text), '[\pL\p{Nd}]+') AS tokens
        FROM kb_passages
        WHERE len(tokens) > 0
    ),
    postings AS (
        SELECT passage_id, token, size, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
        FROM (SELECT passage_id, len(tokens) AS size, unnest(tokens) AS token FROM collection)
        GROUP BY passage_id, token, size
    ),
    asked AS (
        SELECT DISTINCT question_id,
               unnest(regexp_extract_all(lower(question), '[\pL\p{Nd}]+')) AS token
        FROM kb_questions
    ),
    scored AS (
        SELECT question_id, passage_id,
               sum(ln(1 + (total - n + 0.5) / (n + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
        FROM asked JOIN postings USING (token),
             (SELECT count(*) AS total, avg(len(tokens)) AS mean_size FROM collection)
        GROUP BY ALL
    )
    SELECT question_id,
           row_number() OVER (
               PARTITION BY question_id ORDER BY round(score, 6) DESC, passage_id
           )::INT AS hit_rank,
           passage_id, score
    FROM scored
    QUALIFY hit_rank <= 10
"""
