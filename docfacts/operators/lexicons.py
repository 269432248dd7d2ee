"""User-defined page classes and lexicons, inlined as literals in a few Spark expressions.

Expression tree size and the cost per matched term are independent of the number of classes and lexicons.
Lexicons too large to inline are joined from their table instead, with the same results.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.binding import hashed_lookup, let, large_literal
from docfacts.functions.terms import find_terms, build_prefix_value_map
from docfacts.operators.pages import select_pages
from docfacts.operators.term_index import TermIndex, contained_terms

# Maximum number of terms to collect from a table and inline in the query plan.
MAX_INLINE_TERMS = 50_000


@dataclass(frozen=True)
class PageClass:
    """A page category. Rule-based classification uses ``lexicons``; language models use ``description``."""

    name: str
    description: str
    lexicons: tuple[str | None, ...] = ()


@dataclass(frozen=True)
class Term:
    """A lexicon entry with an optional label."""

    lexicon: str
    text: str
    label: str | None = None


@dataclass(frozen=True)
class Rules:
    """Page classes and lexicon terms, with the terms ordered by precedence."""

    classes: tuple[PageClass, ...]
    terms: tuple[Term, ...]

    @staticmethod
    def from_tables(class_specs: DataFrame, terms: DataFrame) -> "Rules":
        """Load page classes and ``(term_id, lexicon, term, label)`` terms. Lower IDs take precedence."""
        classes = read_page_classes(class_specs)
        rows = terms.take(MAX_INLINE_TERMS + 1)
        if len(rows) > MAX_INLINE_TERMS:
            return JoinedRules(classes, (), TermIndex(terms))
        rows.sort(key=lambda row: row.term_id)
        return Rules(
            classes, tuple(Term(row.lexicon, row.term, row.label) for row in rows)
        )

    def prepare(self, df: DataFrame, texts: Column) -> DataFrame:
        """Prepare ``df`` for term matching on the strings in the ``texts`` array, or on their sentences."""
        return df

    def scan(self, text: Column, lexicons: Collection[str | None]) -> Column:
        """Find terms from ``lexicons`` in ``text``. Pass the result to ``has_term`` or ``label``."""
        return find_terms(
            text, (term.text for term in self.terms if term.lexicon in lexicons)
        )

    def has_term(self, matches: Column, lexicon: str | None) -> Column:
        """Return whether any term from ``lexicon`` matched."""
        return (
            F.size(
                self._values(
                    matches, ((t.text, 0) for t in self.terms if t.lexicon == lexicon)
                )
            )
            > 0
        )

    def label(self, matches: Column, lexicon: str) -> Column:
        """Return the label of the highest-precedence match from ``lexicon``, or null if there is none."""
        terms = [term for term in self.terms if term.lexicon == lexicon]
        best_rank = F.array_min(
            self._values(
                matches, ((term.text, rank) for rank, term in enumerate(terms))
            )
        )
        return F.get(
            large_literal([term.label for term in terms], "array<string>"), best_rank
        )

    def memberships(self, text: Column, names: Collection[str] | None = None) -> Column:
        """Return one boolean per class: whether ``text`` contains a term from each of its lexicons.

        If ``names`` is given, only those classes are checked. A class with no lexicons never matches.
        The text is scanned once for all classes.
        """
        classes = [
            page_class
            for page_class in self.classes
            if names is None or page_class.name in names
        ]
        used_lexicons = dict.fromkeys(
            lexicon for page_class in classes for lexicon in page_class.lexicons
        )
        numbers = {lexicon: number for number, lexicon in enumerate(used_lexicons)}
        required_ids = large_literal(
            [[numbers[name] for name in c.lexicons] for c in classes],
            "array<array<int>>",
        )

        def match_classes(matched_ids: Column) -> Column:
            return F.transform(
                required_ids,
                lambda ids: (F.size(ids) > 0)
                & F.forall(ids, lambda n: F.array_contains(matched_ids, n)),
            )

        return let(self._lexicons_in(text, numbers), match_classes)

    def in_classes(self, text: Column, *names: str) -> Column:
        """Return whether ``text`` matches any of the named classes."""
        return F.array_contains(self.memberships(text, names), True)

    def _lexicons_in(self, text: Column, numbers: dict[str | None, int]) -> Column:
        """Return the IDs of lexicons with a term in ``text``. ``numbers`` maps lexicon names to IDs."""
        term_lexicon_ids = (
            (term.text, numbers[term.lexicon])
            for term in self.terms
            if term.lexicon in numbers
        )
        return self._values(self.scan(text, numbers), term_lexicon_ids)

    def _values(
        self, matches: Column, term_values: Iterable[tuple[str, int]]
    ) -> Column:
        """Return the values of the ``(term, value)`` pairs whose term matched."""
        prefix_map = build_prefix_value_map(
            term_values, (term.text for term in self.terms)
        )
        values = F.transform(
            matches,
            lambda term: F.coalesce(
                hashed_lookup(prefix_map, term, "array<int>"), F.array()
            ),
        )
        return F.flatten(values)


@dataclass(frozen=True)
class JoinedRules(Rules):
    """Rules backed by a term ``index``. ``prepare`` joins candidate terms onto each row."""

    index: TermIndex

    def prepare(self, df: DataFrame, texts: Column) -> DataFrame:
        return self.index.with_candidates(df, texts)

    def scan(self, text: Column, lexicons: Collection[str | None]) -> Column:
        return F.filter(
            contained_terms(text), lambda term: term["lexicon"].isin(*lexicons)
        )

    def has_term(self, matches: Column, lexicon: str | None) -> Column:
        return F.exists(matches, lambda term: term["lexicon"].eqNullSafe(lexicon))

    def label(self, matches: Column, lexicon: str) -> Column:
        return F.array_min(F.filter(matches, lambda term: term["lexicon"] == lexicon))[
            "label"
        ]

    def _lexicons_in(self, text: Column, numbers: dict[str | None, int]) -> Column:
        ids_by_name = {
            lexicon: number
            for lexicon, number in numbers.items()
            if lexicon is not None
        }
        ids = F.transform(
            contained_terms(text),
            lambda term: hashed_lookup(ids_by_name, term["lexicon"], "int"),
        )
        return F.array_compact(ids)


def read_page_classes(class_specs: DataFrame) -> tuple[PageClass, ...]:
    """Collect ``(page_class, description, lexicons)`` rows as page classes, sorted by name."""
    rows = sorted(class_specs.collect(), key=lambda row: row.page_class)
    return tuple(
        PageClass(row.page_class, row.description, tuple(row.lexicons)) for row in rows
    )


def select_class_pages(documents: DataFrame, rules: Rules, *names: str) -> DataFrame:
    """Keep the pages that match any of the named classes. See ``select_pages``."""
    prepared = rules.prepare(documents, F.col("pages.page_text"))
    return select_pages(prepared, lambda text: rules.in_classes(text, *names)).select(
        *documents.columns
    )


def classify_pages(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``(file_url, page_number, page_class)`` row per page and matching class."""
    names = large_literal(
        [page_class.name for page_class in rules.classes], "array<string>"
    )
    memberships = F.posexplode(rules.memberships(F.col("page_text"))).alias(
        "position", "is_member"
    )
    return (
        rules.prepare(pages, F.array("page_text"))
        .select("file_url", "page_number", memberships)
        .filter("is_member")
        .select(
            "file_url",
            "page_number",
            F.get(names, F.col("position")).alias("page_class"),
        )
    )
