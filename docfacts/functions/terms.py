"""Match any number of literal terms in a single pass over the text.

Matching ignores ASCII case and requires word boundaries, meaning no ASCII letter or digit
directly before or after the term: "ai" matches in "AI-based" but not in "said".
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _lowercase_terms(terms: Iterable[str]) -> set[str]:
    return {term.translate(_TO_LOWER) for term in terms if term}


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a trie regex from sorted terms that matches common prefixes once and prefers the longest term."""
    prefix = commonprefix(terms)
    suffixes = [term[len(prefix) :] for term in terms]
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(filter(None, suffixes), lambda s: s[0])
    ]
    alternation = (
        f"(?:{'|'.join(branches)}{'|' if '' in suffixes else ''})" if branches else ""
    )
    return re.escape(prefix) + alternation


def find_terms(text: Column, terms: Iterable[str]) -> Column:
    """Return the longest matching term at each start position, ASCII-lowercased."""
    trie_pattern = _build_trie_pattern(sorted(_lowercase_terms(terms))) or "(?!)"
    # Only the character before a term is consumed, so matches may overlap.
    pattern = rf"\P{{Alnum}}(?=((?i:{trie_pattern}))(?!\p{{Alnum}}))"
    matches = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), 1)
    return F.transform(
        matches, lambda term: F.translate(term, ascii_uppercase, ascii_lowercase)
    )


def build_prefix_value_map(
    term_values: Iterable[tuple[str, int]], terms: Iterable[str]
) -> dict[str, list[int]]:
    """Map each ``find_terms`` match to the sorted values of the ``(term, value)`` pairs it implies.

    A match implies the term itself and any prefix that ends at a word boundary: a match for
    "market share" is also a match for "market".
    """
    values_by_term = defaultdict(set)
    for term, value in term_values:
        if term:
            values_by_term[term.translate(_TO_LOWER)].add(value)

    def get_prefix_values(term: str) -> list[int]:
        prefixes = (
            term[: boundary.start()] for boundary in re.finditer(r"[^a-z0-9]|\Z", term)
        )
        return sorted(
            {value for prefix in prefixes for value in values_by_term.get(prefix, ())}
        )

    return {
        term: values
        for term in sorted(_lowercase_terms(terms))
        if (values := get_prefix_values(term))
    }
