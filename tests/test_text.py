"""Test term, sentence, chunk, date and URL functions against plain Python on random and edge-case input."""

import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from docfacts.functions import dates, formats, text, urls
from docfacts.operators.lexicons import PageClass, Rules, Term
from tests.support import evaluate_expression


def generate_random_texts(fragments, count, max_fragments, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def contains(input_text, term):
    text_bytes = input_text.encode().lower()
    term_bytes = term.encode().lower()
    return bool(term) and any(
        text_bytes.startswith(term_bytes, i)
        and not text_bytes[max(i - 1, 0) : i].isalnum()
        and not text_bytes[i + len(term_bytes) : i + len(term_bytes) + 1].isalnum()
        for i in range(len(text_bytes))
    )


def test_matches_overlapping_nested_and_punctuated_terms(spark):
    terms = [
        "a",
        "A b",
        "a b a",
        "ab",
        "b.",
        "b.a",
        "(a)",
        " a",
        "é",
        "É",
        "k",
        "a\\E",
        "",
        "😀",
        "+",
    ]
    rules = Rules((), tuple(Term(term, term) for term in terms))
    samples = generate_random_texts(
        [*"aAbB  .()éÉ1_+\n😀", "\N{KELVIN SIGN}", "\\E", "a b "], 2000, 9
    )

    def match_terms(col):
        return F.array(
            *(rules.has_term(rules.scan(col, terms), term) for term in terms)
        )

    expected = [[contains(sample, term) for term in terms] for sample in samples]
    assert evaluate_expression(spark, match_terms, samples) == expected


def test_label_uses_highest_priority_term_even_when_null(spark):
    term_labels = [("x", "X"), ("y", None), ("z", "Z"), ("w", "X")]
    rules = Rules((), tuple(Term("kind", term, label) for term, label in term_labels))
    labels = evaluate_expression(
        spark,
        lambda col: rules.label(rules.scan(col, ["kind"]), "kind"),
        ["z x", "z y", "w z", "w", ""],
    )
    assert labels == ["X", None, "Z", "X", None]


def test_classes_with_empty_null_or_unknown_lexicons_never_match(spark):
    lexicons = [
        ("a",),
        ("a", "a"),
        ("a", "b"),
        (),
        ("a", None),
        ("a", "unknown"),
        ("A",),
    ]
    classes = tuple(PageClass(str(names), "", names) for names in lexicons)
    rules = Rules(classes, (Term("a", "ai"), Term("b", "risk")))
    assert evaluate_expression(spark, rules.memberships, ["AI-based"]) == [
        [True, True] + [False] * 5
    ]


def test_matching_supports_thousands_of_terms(spark):
    rules = Rules(
        (PageClass("c", "", ("n",)),),
        tuple(Term("n", f"item {i}") for i in range(15_000)),
    )
    samples = ["see Item 14999.", "see item 15000"]
    assert evaluate_expression(
        spark, lambda col: rules.in_classes(col, "c"), samples
    ) == [True, False]


def test_splits_sentences(spark):
    samples = [*generate_random_texts("ab .!?\t\r\n\v\xa0", 2000, 14), "a.b" * 50_000]
    split_samples = (
        re.split(r"[\r\n]|(?<=[.!?])(?=[ \t])", sample) for sample in samples
    )
    expected = [
        [part.strip(" \t") for part in parts if part.strip(" \t")]
        for parts in split_samples
    ]
    assert evaluate_expression(spark, text.sentences, samples) == expected


def test_normalization_preserves_unicode_spaces(spark):
    samples = generate_random_texts("aÉ \t\n\v\f\r\xa0\u2003", 500, 8)
    expected = [
        b" ".join(sample.lower().encode().split()).decode() for sample in samples
    ]
    assert evaluate_expression(spark, text.normalized, samples) == expected


def test_tokens_and_bigrams(spark):
    assert evaluate_expression(
        spark, text.tokens_and_bigrams, ["Coût_IA ½ ٣", "x", "", None]
    ) == [
        ["coût", "ia", "٣", "coût ia", "ia ٣"],
        ["x"],
        [],
        None,
    ]


@pytest.mark.parametrize("size, overlap", [(100, 20), (3, 0), (3, 2)])
def test_word_chunks_reconstruct_original_words(spark, size, overlap):
    word_lists = [
        [f"w\xa0{i}" for i in range(n)]
        for n in (1, 2, 3, 4, 20, 21, 100, 101, 180, 181)
    ]
    samples = [" \n" + "\t\v".join(words) for words in word_lists]
    results = evaluate_expression(
        spark, lambda col: text.chunk_by_words(col, size, overlap), samples
    )
    for words, chunks in zip(word_lists, results):
        parts = [chunk["chunk_text"].split(" ") for chunk in chunks]
        assert (
            parts[0] + [word for part in parts[1:] for word in part[overlap:]] == words
        )
        assert [chunk["n_words"] for chunk in chunks] == list(map(len, parts))
        assert all(len(part) == size and words[-1] not in part for part in parts[:-1])


def test_texts_without_words_have_no_chunks(spark):
    assert (
        evaluate_expression(
            spark, lambda col: text.chunk_by_words(col, 5, 1), [None, "", " \n"]
        )
        == [None] * 3
    )
    with pytest.raises(ValueError):
        text.chunk_by_words(F.lit("a"), 5, 5)


def test_char_chunks_are_lossless_and_within_size_limit(spark):
    samples = generate_random_texts(["word", " ", ". ", "\n", "😀"], 300, 30)
    for sample, chunks in zip(
        samples,
        evaluate_expression(spark, lambda col: text.chunk_by_chars(col, 9), samples),
    ):
        assert "".join(chunks) == sample
        assert all(0 < len(chunk) <= 9 for chunk in chunks)


def test_parse_date_accepts_only_valid_dates_in_given_formats(spark):
    valid = ["2024-02-29", "02/29/2024", "February 29, 2024"]
    invalid = [
        "2025-02-29",
        "2/29/2024",
        " 2024-02-29",
        "2024-02-29\n",
        "february 29, 2024",
        "",
        None,
    ]
    invalid += [
        "0000-01-01",
        "13/01/2024",
        "May 0, 2024",
        "٢٠٢٤-02-29",
        "29 February 2024",
    ]
    date_formats = (dates.ISO, dates.US_NUMERIC, dates.MONTH_FIRST)
    parsed = evaluate_expression(
        spark, lambda col: dates.parse_date(col, *date_formats), valid + invalid
    )
    assert parsed == [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)


def test_years_are_exactly_four_digits(spark):
    labels = ["2025", "0042", "2025\n", " 2025", "FY2025", "25", "", None]
    assert (
        evaluate_expression(spark, dates.year_number, labels) == [2025, 42] + [None] * 6
    )


def test_utc_buckets_before_the_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    assert evaluate_expression(spark, dates.utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31)
    ]
    assert evaluate_expression(spark, dates.utc_hour, timestamps, "timestamp") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]


def test_extracts_file_name_and_page_type_from_url(spark):
    samples = [
        "https://h/a/x y.pdf?p=1#t",
        "https://h/A/",
        "https://h?x=/a/b",
        "https://h/a?b",
        "plain",
    ]
    assert evaluate_expression(spark, urls.file_name, samples) == [
        "x y.pdf?p=1#t",
        "",
        "b",
        "a?b",
        "plain",
    ]
    assert evaluate_expression(spark, urls.page_type, samples) == [
        "a",
        "A",
        None,
        "a",
        None,
    ]


def test_detects_file_format_from_content(spark):
    cases = {
        b"%PDF-1.4": "pdf",
        b"%PDF": "text",
        b"": "text",
        formats.PNG_SIGNATURE: "png",
        b"caf\xe9": "other",
        b"\xed\xa0\x80": "other",
        b"\xc0\x80": "other",
        b"\xf4\x90\x80\x80": "other",
        b"\xe2\x82": "other",
        None: None,
    }
    assert evaluate_expression(spark, formats.file_format, cases, "binary") == list(
        cases.values()
    )
