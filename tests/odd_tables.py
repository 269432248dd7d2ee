"""Small synthetic input tables for tests, in which nearly every row is an edge case."""

import json
import random

import pyarrow.parquet as pq

from tests.support import timestamp_at, make_input_df

SITE = "https://example.org"

NAMES = [
    "Acme",
    "acme ",
    "Bolt",
    "bolt",
    "Ébène",
    "ébène",
    "😀",
    "～",
    "acm",
    "",
    " ",
    None,
]
TICKERS = ["ACM", " acm", "B", "N/A", "", None, None, None]
YEARS = ["2025", "2025", "2024", "2024", "2022", "0999", "FY2025", "2025 ", "", None]
CATEGORIES = [
    "Operational",
    "Regulatory",
    "Competitive",
    "Security",
    "operational",
    "x" * 51,
    "",
    None,
]
DESCRIPTIONS = [
    "AI risk.",
    "ai  RISK.\v",
    "AI risk!",
    "😀" * 8,
    "～" * 8,
    'a "b"\n\\',
    " ",
    "",
    None,
]
DATES = [
    "2025-03-07",
    "03/07/2025",
    "March 7, 2025",
    "2024-02-30",
    " 2026-01-01",
    "2019-12-31",
    None,
]
MENTION_JSON_VALUES = [
    '[{"citation": 3, "risk_category": "Ethical"}, null]',
    "[]",
    '[{"citation": 1.5}]',
    "{}",
    "[1",
    None,
]


def make_request(request_id, urls, minute=0, channel="http"):
    return request_id, timestamp_at(minute), channel, urls


def make_classification(
    parse_id, url, pages, minute=0, error=None, request_id=1, name="risk_factors"
):
    classes = None if error else [None, {"page_class": name, "page_numbers": pages}]
    return parse_id, request_id, url, timestamp_at(minute), error, classes


def make_extraction(parse_id, url, payload, minute=0, request_id=1):
    """Build an extraction result row. ``payload`` is either raw text or the number of mentions to generate."""
    if isinstance(payload, int):
        mentions = [
            {
                "risk_category": "Security",
                "risk_description": "AI risk.",
                "citation": f"Page{i + 1}",
            }
            for i in range(payload)
        ]
        payload = json.dumps({"company_name": parse_id, "ai_risk_mentions": mentions})
    return parse_id, request_id, url, timestamp_at(minute), [payload]


def fetch(fetch_id, path, minute, status=200, html=None, to=None):
    return fetch_id, SITE + path, timestamp_at(minute), status, to and SITE + to, html


def make_article_html(name, birth_date="7 March 1961", links=(), n_words=3):
    anchors = "".join(f'<a href="{link}"></a>' for link in links)
    return (
        f"<title>{name}</title><h1>{name}</h1><th>Born</th><td>{birth_date}</td>{anchors}"
        f"<article>{'word ' * n_words}</article><h2>Key events</h2><li>1999: met {name}<li>Later"
    )


def _make_document_tables():
    header = "Acme (ACM); Form 10-Q; Filed d; FY2025 Q1"
    contents = {
        "a/x": f"{header}\nEmployees: 1,2\f \fAI risk. A.I. rivals: a grave AI threat?\tAI plan\f".encode(),
        "b/x": f"AI\r\nrisk\r\n{header}\fEmployees: few\nAuditor:\nTotal revenue: -1.5\nAI risk.".encode(),
        "c/": b"AI risk.",
        "empty": b"",
        "latin": b"AI risk caf\xe9",
        "null": None,
    }
    urls = [*contents, "a/x", " a/x", "", None]
    edge_case_mentions = [
        None,
        {"risk_description": ""},
        {"risk_description": "AI", "citation": "p. " + "9" * 12},
    ]
    return {
        "filing_files": [
            (url, timestamp_at(0), None, content) for url, content in contents.items()
        ],
        "ingest_requests": [
            *[make_request(1, urls)] * 3,
            make_request(2, None, 60),
            make_request(3, [], 59.999, "HTTP"),
            make_request(4, [None], -1),
            make_request(5, ["a/x", "null"], 30),
        ],
        "classify_results": [
            *[make_classification("c1", "a/x", [3, 10, None, 2, 3, 0])] * 2,
            make_classification("c2", "a/x", None, 5, error="timed out"),
            make_classification("c3", "a/x", [1], 30, request_id=5),
            make_classification("c4", "b/x", None),
            make_classification("c5", "b/x", [1]),
            make_classification("c6", "c/", [1], name="Risk_Factors"),
            *[make_classification("c7", "null", None, error="")] * 2,
            make_classification("c8", "latin", [1], 61),
            make_classification("c9", "unrequested", [1], request_id=9),
            ("c10", 1, "empty", timestamp_at(0), None, []),
        ],
        "extraction_results": [
            *[make_extraction("e1", "a/x", 3, 60)] * 2,
            make_extraction("e2", "a/x", "[]", 90.001, request_id=5),
            make_extraction("e3", "b/x", 2),
            make_extraction(
                "e4",
                "b/x",
                json.dumps(
                    [{"fiscal_year": 2025, "ai_risk_mentions": edge_case_mentions}]
                ),
            ),
            make_extraction("e5", "latin", 1, 60),
            make_extraction("e6", "latin", None, 200),
            ("e7", 1, "c/", timestamp_at(-5), None),
            ("e8", 9, "unrequested", timestamp_at(1), []),
        ],
        "page_class_specs": [
            ("risk_factors", "", ["ai", "risk"]),
            ("cover_page", "", ["cover"]),
            ("without_lexicons", "", []),
            ("with_null", "", ["ai", None]),
        ],
        "lexicon_terms": [
            (9, "ai", "AI", None),
            (8, "ai", "ai", None),
            (7, "ai", "", None),
            (6, "risk", "risk", None),
            (5, "risk", "threat?", None),
            (4, "category", "rivals", "Regulatory"),
            (3, "category", "grave ai", "Competitive"),
            (2, "severity", "grave", None),
            (1, "strategy", "ai plan", None),
            (0, "cover", "employees:", None),
        ],
    }


def _make_filing_tables(rng):
    def sample_row(*column_values):
        return tuple(map(rng.choice, column_values))

    flags = [True, False, None]
    quarters = ["Q1", "", None]
    urls = ["a/x", *(f"old/{i}" for i in range(30))]
    filing_values = (
        NAMES,
        TICKERS,
        ["10-K", None],
        DATES,
        YEARS,
        quarters,
        flags,
        MENTION_JSON_VALUES,
        [0, 2, 2**31 - 1, None],
    )
    mention_values = (
        NAMES,
        TICKERS,
        YEARS,
        quarters,
        ["x", ""],
        CATEGORIES,
        DESCRIPTIONS,
        [" High", "", None],
    )
    filings = [
        sample_row(*filing_values, *[flags] * 4, ["x", "y", ""], urls[:25])
        for _ in range(50)
    ]
    mentions = [
        sample_row(*mention_values, ["p. 1", "", None], urls[:1] + urls[5:], [0, 2])
        for _ in range(300)
    ]
    return {
        "ai_risk_filings": filings + filings[:1] * 25,
        "ai_risks": mentions + mentions[:1] * 150,
    }


def _make_knowledge_tables(rng):
    def sample_vector():
        return [rng.gauss(0, 1) for _ in range(64)]

    base_vector = sample_vector()
    invalid_vectors = [None, [], [0.0] * 64, base_vector[:32], base_vector + [1.0]]
    invalid_vectors += [
        [value, *base_vector[1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    embeddings = [
        *invalid_vectors,
        *[base_vector, [2 * x for x in base_vector]] * 8,
        *(sample_vector() for _ in range(30)),
    ]
    paths = [
        "/actors/a",
        "/actors/b",
        "/actors/gone",
        "/actors/vague",
        "/places/p",
        "/actors/never",
    ]
    texts = ["Opera, OPERA and film", "film 1999", "café", "…", "", None]
    filters = [
        (None, None, None),
        ("actors", None, None),
        ("Actors", None, None),
        (None, 1961, 1961),
    ]
    filters += [("places", None, 1900), (None, 1962, None)]
    return {
        "crawled_pages": [
            fetch(
                1,
                "/index/actors/1",
                0,
                html=make_article_html("List", links=["/actors/old", "/places/p"]),
            ),
            fetch(2, "/actors/old", 0, 301, to="/actors/older"),
            fetch(3, "/actors/older", 0, 302, to="/actors/a"),
            fetch(4, "/actors/a", 5, html=make_article_html("Tied", n_words=500)),
            fetch(
                5,
                "/actors/a",
                5,
                html=make_article_html(
                    "A", links=[*paths, "/actors/loop#x"], n_words=101
                ),
            ),
            fetch(6, "/actors/a", 1, 404),
            fetch(7, "/actors/a", 9, 503, html="<title>Busy"),
            fetch(8, "/actors/a", 9, None),
            fetch(
                9,
                "/actors/gone",
                9,
                404,
                html=make_article_html("Gone", links=["/actors/hidden"]),
            ),
            fetch(10, "/actors/gone", 0, html=make_article_html("Revived")),
            fetch(11, "/actors/loop", 0, 301, to="/actors/loop"),
            fetch(12, "/actors/into_loop", 0, 301, to="/actors/loop"),
            fetch(13, "/actors/broken", 0, 301, to="/actors/never"),
            fetch(14, "/actors/nowhere", 0, 301),
            fetch(15, "/actors/b", 0, html=""),
            fetch(
                16,
                "/actors/vague",
                0,
                html=make_article_html("V", "about 1900", n_words=0),
            ),
            fetch(17, "/places/p", 0, html=make_article_html("P", "1066-10-14")),
            fetch(18, "/actors/never", 0, 500),
            fetch(19, "/actors/bodyless", 0),
            fetch(20, "/actors?page=2", 0, html=make_article_html("Query")),
            fetch(21, "", 0, html=make_article_html("Untyped")),
        ],
        "kb_passages": [
            (
                -i,
                SITE + (path := rng.choice(paths)),
                path.split("/")[1],
                rng.choice(texts),
                embedding,
            )
            for i, embedding in enumerate(embeddings)
        ],
        "kb_questions": [
            (
                i,
                ["OPERA opera film?", "Café", "unknown", ""][i % 4],
                *filters[i % 6],
                embedding,
            )
            for i, embedding in enumerate(embeddings[:35])
        ],
        "documents": list(
            enumerate(
                [None, "", " \v", "a\xa0b", *("w\n" * n for n in (100, 101, 101, 181))]
            )
        ),
    }


def write_edge_case_tables(spark, output_dir):
    rng = random.Random(0)
    for name, rows in (
        _make_document_tables() | _make_filing_tables(rng) | _make_knowledge_tables(rng)
    ).items():
        pq.write_table(
            make_input_df(spark, name, rows).toArrow(), f"{output_dir}/{name}.parquet"
        )
