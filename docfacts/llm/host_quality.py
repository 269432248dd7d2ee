"""Judge documents by simple rules, and by how often their host breaks them. Built-in functions only.

A host's failure rate is shrunk towards that of the typical host, with a beta prior that is fitted to
all hosts. So two bad pages do not condemn a small site, while a thousand condemn a large one.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.binding import let
from docfacts.llm.corpus import WORD, text_or_empty, exclude_documents
from docfacts.operators.joins import lookup_join
from docfacts.sources.scratch import materialize

# The prior weighs at least and at most as much as this many documents of a host.
_PRIOR_STRENGTH = 10.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """The two base rules reject a document anywhere, the other two only on a suspect host.

    A host is suspect or blocked if its shrunk rate of documents that break no rule is below the
    given share of the typical host's.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    suspect_below: float = 0.8
    blocked_below: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Whether a row of ``text_statistics`` breaks each rule."""
        n_words = F.col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbolic": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "echoing": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
        }


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """For every row: ``doc_id``, its statistics, ``base_failed``, ``kept`` and its host's rate and verdict.

    ``origin`` names a column of URLs or host names. A null text has no words and is too short. A row
    without a host has no host verdict and faces the base rules alone. Repeated rows each count and
    are each returned. Other columns are ignored. Texts are read once, whole, and never shuffled.
    """
    statistics = F.inline(F.array(text_statistics(text_or_empty())))
    measured = materialize(
        docs.select("doc_id", domain(F.col(origin)).alias("host"), statistics),
        "statistics",
    )
    hosts = materialize(
        evaluate_host_quality(measured, rules).select(
            "host", "host_failure_rate", "host_verdict"
        ),
        "hosts",
    )

    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    verdict = F.col("host_verdict")
    rejected = F.when(verdict == "blocked", True).when(
        verdict == "suspect", reduce(or_, failures.values())
    )
    return lookup_join(measured, hosts, ["host"]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~rejected.otherwise(base_failed)).alias("kept"),
        *("host", "host_failure_rate", "host_verdict"),
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """The rows, with all their columns, that ``judge_documents`` keeps.

    Each row follows its own verdict, even if it has no id or shares one with a rejected row.
    """
    identity = F.struct("doc_id", F.xxhash64(text_or_empty(), origin).alias("content"))
    identified = docs.select(identity, "text", origin).toDF("doc_id", "text", "source")
    return exclude_documents(
        docs,
        evaluate_document_quality(identified, rules).filter(~F.col("kept")),
        identity,
    )


def evaluate_host_quality(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """From rows of ``host`` and ``text_statistics`` to each host's failures, shrunk rate and verdict."""
    failures = rules.failures()
    failures["failed"] = reduce(or_, failures.values())
    counts = [
        F.count_if(failed).alias(f"n_{rule}") for rule, failed in failures.items()
    ]
    hosts = (
        measured.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), *counts)
    )

    mean, strength = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    verdict = (
        F.when(1 - rate < rules.blocked_below * (1 - mean), "blocked")
        .when(1 - rate < rules.suspect_below * (1 - mean), "suspect")
        .otherwise("trusted")
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the strength (alpha + beta) of the hosts' true failure rates, by the method of moments.

    The spread that sampling alone would cause is taken off that of the observed rates.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    weakest, strongest = _PRIOR_STRENGTH
    if not variance or noise == 1:
        return mean or 0.0, strongest
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, (
        min(max(1 / correlation - 1, weakest), strongest)
        if correlation > 0
        else strongest
    )


def domain(origin: Column) -> Column:
    """The host of a URL, or the value itself, in lower case and without ``www.``; null if blank."""
    host = r"^\s*(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.trim(F.regexp_extract(F.lower(origin.cast("string")), host, 1)), F.lit("")
    )


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules need.

    ``word_chars`` are the code points in words. Only lines with a word count; ``n_dup_lines`` of them
    equal an earlier one. ``n_repeat_words`` lie in a window of three words that occurs more than once.
    """

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeat_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_repeat_words(words: Column) -> Column:
    """Windows are first sorted as numbers, a hash above a position; only equal hashes are spelled out."""

    def window(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts, lambda at: F.shiftleft(F.xxhash64(*window(at)), 32) + at
    )
    alike = _entries_with_duplicate_key(hashed, lambda entry: F.shiftright(entry, 32))
    places = F.transform(alike, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"))
    spelled = F.transform(
        places,
        lambda at: F.struct(F.concat_ws(" ", *window(at)).alias("key"), at.alias("at")),
    )
    repeated = _entries_with_duplicate_key(spelled, lambda entry: entry["key"])
    covered = F.transform(
        repeated, lambda entry: F.array(entry["at"], entry["at"] + 1, entry["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _entries_with_duplicate_key(entries: Column, key) -> Column:
    """The entries whose key, by which they must sort, is also that of another."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                [key(F.get(ordered, i + d)) for d in (-1, 1)]
            ),
        )

    return let(F.sort_array(entries), beside_an_equal)
