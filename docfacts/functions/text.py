"""Split text into words, tokens, sentences, pages and chunks.

Whitespace means ASCII whitespace: U+0009 to U+000D and the space character.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfacts.functions.binding import let

_SENTENCE = r"(?=[^ \t\r\n])(?:[^.!?\r\n]+|[.!?](?![ \t]))*+[.!?]?"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def words(text: Column) -> Column:
    """Split the text on whitespace without normalizing the words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def normalize_whitespace(text: Column, extra_whitespace: str = "") -> Column:
    """Collapse consecutive whitespace into single spaces and trim both ends.

    Characters in ``extra_whitespace`` are also treated as whitespace.
    """
    whitespace_chars = "\t\n\v\f\r" + extra_whitespace

    def collapse_whitespace(value: Column) -> Column:
        # Most texts need no change, and substring checks are much cheaper than the regex.
        needs_cleanup = reduce(
            operator.or_, (value.contains(sep) for sep in ["  ", *whitespace_chars])
        )
        return F.when(
            needs_cleanup, F.regexp_replace(value, f"[ {whitespace_chars}]+", " ")
        ).otherwise(value)

    return F.trim(let(text, collapse_whitespace))


def tokens(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def tokens_and_bigrams(text: Column) -> Column:
    """Return the text's tokens followed by its bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        n_bigrams = F.greatest(F.size(unigrams) - 1, F.lit(0))
        left = F.slice(unigrams, 1, n_bigrams)
        right = F.slice(unigrams, 2, n_bigrams)
        return F.concat(
            unigrams, F.zip_with(left, right, lambda a, b: F.concat_ws(" ", a, b))
        )

    return let(tokens(text), append_bigrams)


def normalized(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim both ends."""
    return normalize_whitespace(F.lower(text))


def sentences(text: Column) -> Column:
    """Split the text into trimmed sentences at line breaks and at ``.!?`` followed by a space or tab."""
    matches = F.regexp_extract_all(text, F.lit(_SENTENCE), 0)
    return F.transform(matches, lambda sentence: F.rtrim(sentence, F.lit(" \t")))


def split_on_form_feed(text: Column) -> Column:
    """Split the text into pages on form feeds, replacing blank pages with null."""
    pages = F.split(text, "\f")
    return F.transform(pages, lambda page: F.when(page.rlike(r"[^ \t\r\n]"), page))


def chunk_by_words(text: Column, size: int, overlap: int) -> Column:
    """Return overlapping ``(chunk_text, n_words)`` chunks of up to ``size`` words, or null if there are no words."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and less than size")

    def build_chunks(all_words: Column) -> Column:
        n_words = F.size(all_words)
        starts = F.sequence(
            F.lit(1), F.greatest(n_words - overlap, F.lit(1)), F.lit(size - overlap)
        )
        chunks = F.transform(
            starts,
            lambda start: F.struct(
                F.array_join(F.slice(all_words, start, size), " ").alias("chunk_text"),
                F.least(n_words - start + 1, F.lit(size)).alias("n_words"),
            ),
        )
        return F.when(n_words > 0, chunks)

    return let(words(text), build_chunks)


def chunk_by_chars(text: Column, max_chars: int) -> Column:
    """Split the text losslessly into consecutive chunks of at most ``max_chars`` characters.

    Prefer line or sentence boundaries, then word boundaries, and fall back to a hard split.
    """
    if max_chars < 2:
        raise ValueError("max_chars must be at least 2")
    up_to_limit = f".{{1,{max_chars}}}"
    before_delimiter = f".{{0,{max_chars - 1}}}"
    pattern = rf"(?s){up_to_limit}+\z|{before_delimiter}(?:\n|(?<=[.!?]) )|{before_delimiter}\s|{up_to_limit}"
    return F.regexp_extract_all(text, F.lit(pattern), 0)
