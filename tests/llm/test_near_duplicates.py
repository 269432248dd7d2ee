import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from docfacts.llm import near_duplicates, queries
from docfacts.llm.minhash import MinHash, Outline, parity_bitmap
from docfacts.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df, tuples


def brute_force_clusters(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y)) and b not in clusters[a]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [10, 100, 2000])
def test_signature_match_rate_estimates_jaccard_similarity(n_words):
    minhash, matches = MinHash(shingle_words=1), []
    for seed in range(60):
        words = random_text(seed, n_words).encode().split()
        a, b = (
            minhash.shingles(b" ".join(part))
            for part in (words[: -n_words // 10], words[n_words // 10 :])
        )
        matches.append(
            minhash.signature(a, minhash.probe_orders())
            == minhash.signature(b, minhash.probe_orders())
        )
    assert np.mean(matches) == pytest.approx(0.8, abs=0.02)


def test_bitmap_filter_prunes_only_pairs_below_threshold():
    hashes = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)

    def is_candidate_pair(a, b):
        return Outline(len(a), parity_bitmap(a)).may_be_like(
            Outline(len(b), parity_bitmap(b)), 80
        )

    assert all(
        is_candidate_pair(hashes[: 4 * n], hashes[: 5 * n]) for n in range(1, 400)
    )
    assert not is_candidate_pair(hashes[:1000], hashes[150:1150])


@pytest.mark.parametrize(("width", "block_docs"), [(2, 1024), (2, 8), (5, 8)])
def test_clusters_near_threshold_match_brute_force(spark, at_scale, width, block_docs):
    edit_chain = [random_text(1, 40 * width)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    sparse_cluster = [
        apply_random_edits(random_text(2, 50 * width), seed, 1 + seed % 7)
        for seed in range(120)
    ]
    dense_cluster = [
        apply_random_edits(random_text(3, 100 * width), seed, 1 if seed > 4 else 11)
        for seed in range(60)
    ]
    shared_prefix_texts = [
        f"{random_text(4, 60)} {random_text(seed, 12)}" for seed in range(100, 150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *sparse_cluster,
        *dense_cluster,
        *shared_prefix_texts,
        *[random_text(5)] * 100,
        random_text(5).upper(),
        "ONE",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    clusters_df = group_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=width), block_docs
    )
    assert bag(clusters_df) == bag(brute_force_clusters(enumerate(texts), width))


def test_skips_comparisons_within_large_component(spark):
    bucket_rows = [
        (7, doc_id, 100, 0 if doc_id > 2 else doc_id + 1) for doc_id in range(3000)
    ]
    schema = "bucket long, doc_id long, n_shingles long, component long"
    tile_sizes_df = (
        near_duplicates._build_remaining_tiles(make_df(spark, schema, bucket_rows), 100)
        .groupBy("tile")
        .count()
    )
    counts = [n for (n,) in tuples(tile_sizes_df, "count")]
    assert max(counts) < 150 and sum(counts) < 3200


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (5, long_text),
        (-3, apply_random_edits(long_text, 0, 50)),
        (4, long_text[:1000]),
        (7, None),
        (8, None),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (9, "twice"), (9, "twice"), (10, "Twice")])
    )
    expected_components = [
        (5, -3),
        (-3, -3),
        (4, 4),
        (7, 7),
        (8, 8),
        (None, None),
        (9, 9),
        (9, 9),
        (10, 9),
    ]
    assert bag(group_near_duplicates(docs_df), "doc_id", "component_id") == bag(
        expected_components
    )
    assert bag(drop_near_duplicates(docs_df)) == bag(
        [row for row in set(tuples(docs_df)) if row[0] not in (5, 10)]
    )
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplicates_identical_rows(spark):
    distinct_rows = [
        (1, random_text(1)),
        (1, random_text(2)),
        (None, random_text(3)),
        (None, random_text(4)),
        (3, None),
    ]
    docs_df = documents(
        spark, [*distinct_rows * 3, (2, random_text(1)), (4, random_text(5))]
    )
    assert bag(drop_near_duplicates(docs_df)) == bag(
        [*distinct_rows, (4, random_text(5))]
    )


def test_job_matches_brute_force(spark, data_root):
    rows = tuples(
        pq.read_table(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert bag(queries.near_duplicates(spark, f"{data_root}/sf0.01")) == bag(
        brute_force_clusters(rows, 2)
    )
