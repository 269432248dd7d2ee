"""Match texts against lexicons of any size by joining them to a table of indexed terms.

Each term is keyed by the hash of its first few tokens. Each text looks up the hashes of its n-grams to
get a small set of candidate terms. A size-capped, single-hash Bloom filter drops most of the hashes
before the shuffle.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.binding import let, large_literal
from docfacts.operators.joins import broadcast_lookup_join, lookup_join
from docfacts.sources.scratch import materialize

_KEY_TOKENS = 3

# The Bloom filter uses one 64-bit word per term, up to 1 MiB. More terms only raise the false positive rate.
_MAX_FILTER_WORDS = 2**17


class TermIndex:
    """An index of ``(term_id, lexicon, term, label)`` rows by hash key, materialized in the shared folder."""

    def __init__(self, terms: DataFrame):
        text = _ascii_lower(F.col("term"))
        escaped_text = F.regexp_replace(text, r"\p{Punct}", r"\\$0")
        pattern = F.format_string("(?<![a-z0-9])%s(?![a-z0-9])", escaped_text)
        entry = F.struct(
            "term_id", "lexicon", "label", text.alias("text"), pattern.alias("pattern")
        )
        key = F.xxhash64(F.slice(_tokenize(text), 1, _KEY_TOKENS))
        self._entries = materialize(
            terms.filter(text != "").select(key.alias("key"), entry.alias("entry")),
            "terms",
        )

        self._n_words = min(self._entries.count() + 1, _MAX_FILTER_WORDS)
        word_index, bit_mask = self._place(F.col("key"))
        filter_words = dict(
            self._entries.groupBy(word_index).agg(F.bit_or(bit_mask)).collect()
        )
        self._filter = large_literal(
            [filter_words.get(i, 0) for i in range(self._n_words)], "array<long>"
        )

    def with_candidates(self, df: DataFrame, texts: Column) -> DataFrame:
        """Add a column of candidate terms for the ``texts`` array, for use by ``contained_terms``.

        The input is materialized first because it is read twice and may come from model calls.
        """
        df = materialize(df.withColumn("_content", F.xxhash64(texts)), "texts")
        keys = F.array_distinct(
            F.flatten(F.transform(texts, lambda text: self._keys(text)))
        )
        hits = lookup_join(
            df.select("_content", F.explode(keys).alias("key")),
            self._entries,
            ["key"],
            "inner",
        )
        candidates = hits.groupBy("_content").agg(
            F.collect_set("entry").alias("_candidates")
        )
        return broadcast_lookup_join(
            df, materialize(candidates, "candidates"), ["_content"]
        ).drop("_content")

    def _keys(self, text: Column) -> Column:
        """Return the n-gram hashes that pass the Bloom filter. Whitespace-only terms are keyed by the empty n-gram."""

        def might_contain(key: Column) -> Column:
            word_index, bit_mask = self._place(key)
            return self._filter[word_index].bitwiseAND(bit_mask) != 0

        def get_keys_at(tokens: Column, start: Column) -> Column:
            ngrams = (
                F.slice(tokens, start, length) for length in range(1, _KEY_TOKENS + 1)
            )
            return F.filter(F.array(*map(F.xxhash64, ngrams)), might_contain)

        def get_all_keys(tokens: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(tokens) + 1)
            return F.flatten(
                F.transform(starts, lambda start: get_keys_at(tokens, start))
            )

        return let(_tokenize(_ascii_lower(text)), get_all_keys)

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the key's word index and bit mask in the Bloom filter."""
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key, 6), self._n_words).cast("int"), bit_mask


def contained_terms(text: Column) -> Column:
    """Return the row's candidate terms found in ``text``, as structs starting with ``(term_id, lexicon, label)``."""

    def filter_candidates(lowercase_text: Column) -> Column:
        return F.filter(
            F.coalesce("_candidates", F.array()),
            lambda term: lowercase_text.contains(term["text"])
            & F.regexp_like(lowercase_text, term["pattern"]),
        )

    return let(_ascii_lower(text), filter_candidates)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _tokenize(lowercase_text: Column) -> Column:
    """Split text into ASCII alphanumeric tokens. Any other non-whitespace character is its own token."""
    return F.regexp_extract_all(lowercase_text, F.lit(r"[a-z0-9]+|\S"), 0)
