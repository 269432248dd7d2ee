"""Match risk descriptions to their earlier wording without an all-pairs comparison per company.

This is a set-similarity join using the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). Under a global token ordering, two similar
texts must share a prefix token, so there are no false negatives. Ordering the rarest tokens first
keeps the number of candidate pairs low. Candidates are then verified on their full token sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import tokens
from docfacts.operators.joins import broadcast_lookup_join, lookup_join
from docfacts.sources.scratch import checkpoint, staged, materialize

# Skewed buckets are split into blocks of about this many texts per side. Each block pair is a join key.
BLOCK_SIZE = 2_000

# Texts with more distinct tokens than this omit them from their bucket entries and have them looked up
# per candidate pair instead. Copying them into every bucket would be quadratic in the token count.
MAX_CARRIED_TOKENS = 512

# Bucket key: groups a company's texts that share a prefix token.
_BUCKET = ["company_name", "token"]

# The 64-bit words of a text's fingerprint. The Hamming distance between fingerprints is a lower bound on
# the number of differing tokens, which prunes most pairs in a bucket far more cheaply than comparing them.
_FINGERPRINT = ["low_bits", "high_bits"]

# Tolerance for floating-point error in bounds that should be exact integers.
_SLACK = 1e-9


def match_rewordings(
    mentions: DataFrame,
    year: str = "2025",
    earlier_year: str = "2024",
    threshold: float = 0.7,
) -> DataFrame:
    """Match each description that is new for its company in ``year`` to a similar earlier one.

    ``similarity`` is the Jaccard similarity of the two token sets. Every new description with a
    match at or above ``threshold`` gets exactly one row, though not necessarily its best match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = checkpoint(
        _tokenize_texts(_distinct_descriptions(mentions, year, earlier_year))
    )
    n_entries, max_tokens = (
        texts.agg(F.sum(_prefix_length(threshold)), F.max("size")).fillna(0).first()
    )
    new_entries = _entries(texts.filter("NOT is_earlier"), "new", threshold)
    old_entries = _entries(texts.filter("is_earlier"), "old", threshold)

    def find_matches(pairs: DataFrame) -> DataFrame:
        best_matches = _score_pairs(pairs, threshold)
        if max_tokens > MAX_CARRIED_TOKENS:
            best_matches = _score_long_text_pairs(checkpoint(best_matches), texts)
        return checkpoint(best_matches.filter(F.col("similarity") >= threshold))

    # Try one representative per bucket first. This matches most texts, and large near-duplicate groups in linear time.
    representatives = old_entries.groupBy(*_BUCKET).agg(F.min("old").alias("old"))
    first_pass_matches = find_matches(
        lookup_join(new_entries, representatives, _BUCKET, "inner", n_rows=n_entries)
    )
    # Compare the unmatched texts with every earlier text in their buckets.
    unmatched_entries = new_entries.join(
        first_pass_matches, F.col("new.text_id") == F.col("new_id"), "left_anti"
    )
    with staged(_build_skew_grids(unmatched_entries, old_entries)) as skew_grids:
        second_pass_matches = find_matches(
            _join_buckets(unmatched_entries, old_entries, skew_grids)
        )

    new_texts = texts.select(
        F.col("text_id").alias("new_id"), "company_name", "risk_description"
    )
    old_texts = texts.select("text_id", "risk_description").toDF(
        "old_id", "earlier_description"
    )
    matches = first_pass_matches.unionByName(second_pass_matches)
    return (
        lookup_join(matches, old_texts, ["old_id"], "inner", n_rows=n_entries)
        .join(new_texts, "new_id")
        .select("company_name", "risk_description", "earlier_description", "similarity")
    )


def _distinct_descriptions(
    mentions: DataFrame, year: str, earlier_year: str
) -> DataFrame:
    """Deduplicate each company's descriptions across the two years. Those in both years count as earlier."""
    return (
        mentions.filter(F.col("fiscal_year").isin(year, earlier_year))
        .filter(
            F.col("company_name").isNotNull() & F.col("risk_description").isNotNull()
        )
        .groupBy("company_name", "risk_description")
        .agg(F.bool_or(F.col("fiscal_year") == earlier_year).alias("is_earlier"))
    )


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    """Add a ``text_id``, the distinct hashed ``tokens`` (rarest first), their ``size`` and a fingerprint."""
    distinct_tokens = F.array_distinct(tokens(F.col("risk_description")))
    token_hashes = F.transform(distinct_tokens, lambda token: F.xxhash64(token))
    texts = checkpoint(
        texts.withColumns(
            {"text_id": F.monotonically_increasing_id(), "tokens": token_hashes}
        )
    )
    text_tokens = texts.select("text_id", F.explode("tokens").alias("token"))
    frequencies = materialize(text_tokens.groupBy("token").count(), "frequencies")
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    token_sets = (
        broadcast_lookup_join(text_tokens, frequencies, ["token"])
        .groupBy("text_id")
        .agg(
            tokens_by_frequency.alias("tokens"),
            F.count("*").cast("int").alias("size"),
            *_fingerprint_aggregates(),
        )
    )
    return texts.drop("tokens").join(token_sets, "text_id")


def _fingerprint_aggregates() -> list[Column]:
    """Return aggregate expressions that set one fingerprint bit for each ``token`` of a text."""
    bit_index = F.pmod("token", F.lit(64 * len(_FINGERPRINT))).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return [
        F.bit_or(
            F.when(F.floor(bit_index / 64) == word_index, bit_mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_FINGERPRINT)
    ]


def _prefix_length(threshold: float) -> Column:
    """Return the prefix length that guarantees a shared token with every text meeting ``threshold``."""
    size = F.col("size")
    return (size - F.ceil(size * threshold - _SLACK) + 1).cast("int")


def _entries(texts: DataFrame, side: str, threshold: float) -> DataFrame:
    """Explode texts into one row per text and bucket, with the text's fields in a struct named ``side``."""
    prefix_tokens = F.posexplode(F.slice("tokens", 1, _prefix_length(threshold))).alias(
        "position", "token"
    )
    inline_tokens = F.when(F.col("size") <= MAX_CARRIED_TOKENS, F.col("tokens"))
    return (
        texts.withColumn("carried", inline_tokens)
        .select(
            "company_name", "text_id", "size", "carried", *_FINGERPRINT, prefix_tokens
        )
        .select(
            *_BUCKET,
            F.struct("position", "text_id", "size", "carried", *_FINGERPRINT).alias(
                side
            ),
        )
    )


def _build_skew_grids(new_entries: DataFrame, old_entries: DataFrame) -> DataFrame:
    """Return the skewed buckets with the number of blocks needed on each side."""

    def count_blocks(side: str) -> Column:
        n_texts = F.count(f"{side}.text_id")
        return F.greatest(F.ceil(n_texts / BLOCK_SIZE), F.lit(1)).alias(
            f"{side}_blocks"
        )

    return (
        new_entries.unionByName(old_entries, allowMissingColumns=True)
        .groupBy(*_BUCKET)
        .agg(count_blocks("new"), count_blocks("old"))
        .filter(F.col("new_blocks") * F.col("old_blocks") > 1)
    )


def _join_buckets(
    new_entries: DataFrame, old_entries: DataFrame, skew_grids: DataFrame
) -> DataFrame:
    """Join both sides on the bucket key, salting skewed buckets across a grid of blocks."""

    def get_block_count(side: str) -> Column:
        return F.coalesce(f"{side}_blocks", F.lit(1))

    def add_salt(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.hash(f"{side}.text_id"), get_block_count(side))
        other_block_ids = F.explode(
            F.sequence(F.lit(0), get_block_count(other_side) - 1)
        )
        return lookup_join(entries, skew_grids, _BUCKET).select(
            *_BUCKET,
            side,
            block_id.alias(f"{side}_block"),
            other_block_ids.alias(f"{other_side}_block"),
        )

    join_keys = [*_BUCKET, "new_block", "old_block"]
    return add_salt(new_entries, "new", "old").join(
        add_salt(old_entries, "old", "new"), join_keys
    )


def _jaccard(left: str, right: str) -> Column:
    intersection_size = F.array_size(F.array_intersect(left, right))
    return intersection_size / (
        F.array_size(left) + F.array_size(right) - intersection_size
    )


def _select_best_matches(scored_pairs: DataFrame, *extra_keys: Column) -> DataFrame:
    best_matches = scored_pairs.groupBy("new_id", *extra_keys).agg(
        F.max_by("old_id", F.coalesce("similarity", F.lit(0.0))).alias("old_id"),
        F.max("similarity").alias("similarity"),
    )
    return best_matches.select("new_id", "old_id", "similarity")


def _score_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Score candidate pairs in one pass, keeping the best ``(new_id, old_id, similarity)`` per new text.

    Pairs involving a long text cannot be scored yet. They are deduplicated and kept with a null similarity.
    """

    def count_remaining_tokens(side: str) -> Column:
        return F.col(f"{side}.size") - F.col(f"{side}.position")

    total_size = F.col("new.size") + F.col("old.size")
    hamming_dist = sum(
        F.bit_count(F.col(f"new.{w}").bitwiseXOR(F.col(f"old.{w}")))
        for w in _FINGERPRINT
    )
    # Positional filter: if this is the first shared token, the overlap cannot exceed either text's remaining tokens.
    max_overlap = F.least(
        count_remaining_tokens("new"),
        count_remaining_tokens("old"),
        (total_size - hamming_dist) / 2,
    )
    scored_pairs = pairs.filter(
        max_overlap >= total_size * (threshold / (1 + threshold)) - _SLACK
    ).select(
        F.col("new.text_id").alias("new_id"),
        F.col("old.text_id").alias("old_id"),
        _jaccard("new.carried", "old.carried").alias("similarity"),
    )
    return _select_best_matches(
        scored_pairs, F.when(F.col("similarity").isNull(), F.col("old_id"))
    )


def _score_long_text_pairs(scored_pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up tokens for pairs with a null similarity, score them and reselect the best matches."""
    unscored_pairs = scored_pairs.filter(F.col("similarity").isNull())
    for side in ("new", "old"):
        token_lookup = texts.select("text_id", "tokens").toDF(f"{side}_id", side)
        unscored_pairs = lookup_join(
            unscored_pairs, token_lookup, [f"{side}_id"], "inner"
        )
    long_text_scores = unscored_pairs.select(
        "new_id", "old_id", _jaccard("new", "old").alias("similarity")
    )
    return _select_best_matches(scored_pairs.unionByName(long_text_scores))
