"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Sketch each text without a shuffle. Among texts with identical shingle sets, bucket only the lowest id.
2. Pair each bucket member with the bucket's hub (its lowest id), giving ``m - 1`` edges instead of all
   pairs. Compute connected components from the verified edges.
3. Two members can match each other without matching the hub, so in buckets that still span several
   components, also compare members of different components. These comparisons run in bounded tiles
   that emit only spanning edges. A large component is not compared with itself.

Candidates pass through size and bitmap filters first, so only texts that very likely have a match are
shuffled. Candidate counts are not capped: a match is missed only if its texts share no bucket.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.llm.batches import map_rows
from docfacts.llm.corpus import keep_documents, text_or_empty, exclude_documents
from docfacts.llm.minhash import MinHash, Outline, parity_bitmap
from docfacts.operators.graph import connected_components
from docfacts.operators.joins import semi_join_keys, lookup_join
from docfacts.sources.scratch import materialize

# A task buffers one block of about this many documents; a long document counts as several.
BLOCK_DOCS = 1024
_SHINGLES_PER_DOC = 4096

# Within a tile, ``held`` members sort first and are buffered. Each ``compared`` member is checked
# against the members buffered before it.
_TILE_MEMBER_COLUMNS = ("tile", "held", "compared", "doc_id", "component")
_TILE_MEMBER_SCHEMA = (
    "tile long, held boolean, compared boolean, doc_id long, component long"
)


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row, labelling components by their lowest id.

    Texts are compared in full. Null text and text with no words match nothing. Rows that share an id
    are all returned and treated as one document that can match through any of its texts. Rows with a
    null id are kept and have no component. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            _filter_candidates(tiles, valid_sketches, minhash), "suspects"
        )
        return _verify_candidates(candidates, texts, minhash)

    members = materialize(_non_hub_bucket_members(valid_sketches), "spokes")
    star_edges = _exact_duplicate_edges(valid_sketches).union(
        find_edges(_build_star_tiles(members, minhash, block_size))
    )
    components = materialize(
        connected_components(star_edges).toDF("doc_id", "component"), "components"
    )

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(components, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )

    remaining_edges = find_edges(
        _build_remaining_tiles(
            materialize(with_component(members), "spokes"), block_size
        )
    )
    roots = materialize(
        connected_components(remaining_edges).toDF("component", "root"), "components"
    )
    component_id = F.coalesce("root", "component")
    return lookup_join(
        with_component(sketches.select("doc_id", "n_shingles")), roots, ["component"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows of the lowest-id document in each near-duplicate group, preserving all columns.

    Rows with the same text and id (including a null id) are deduplicated to one arbitrary row.
    """
    is_kept = F.col("kept")
    row_counts = group_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    duplicates = materialize(
        row_counts.filter(~is_kept | (F.col("count") > 1)), "copies"
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter(is_kept)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_documents(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        probe_orders = minhash.probe_orders()
        for doc_id, text in rows:
            shingles = minhash.shingles(text)
            buckets = (
                minhash.buckets(minhash.signature(shingles, probe_orders))
                if len(shingles)
                else None
            )
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), buckets, parity_bitmap(shingles)

    return map_rows(
        texts,
        sketch_rows,
        "doc_id long, n_shingles long, digest binary, buckets array<long>, bitmap binary",
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from each duplicate document to the lowest id with an identical shingle set."""
    distinct_sets = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("n")
    )
    members = sketches.select("digest", F.col("doc_id").alias("a"))
    return lookup_join(
        members, distinct_sets.filter(F.col("n") > 1), ["digest"], "inner"
    ).select("a", "b")


def _non_hub_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per bucket and distinct shingle set, excluding the bucket's hub."""
    distinct_sets = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = distinct_sets.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    hubs = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"),
        F.min_by("n_shingles", "doc_id").alias("hub_shingles"),
        F.count("*").alias("n_members"),
    )
    shared_buckets = materialize(hubs.filter(F.col("n_members") > 1), "hubs")
    return lookup_join(members, shared_buckets, ["bucket"], "inner").filter(
        F.col("doc_id") != F.col("hub")
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _build_star_tiles(
    members: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Build tiles pairing a hub with a block of documents that share a bucket with it, deduplicating edges."""
    size_cols = "n_shingles", "hub_shingles"
    edges = (
        members.filter(
            100 * F.least(*size_cols) >= minhash.percent * F.greatest(*size_cols)
        )
        .groupBy("hub", "doc_id")
        .agg(F.ceil(F.max("n_members") / block_size).alias("n_blocks"))
    )
    tile = F.xxhash64("hub", _hash_block_id(F.col("n_blocks"))).alias("tile")
    endpoints = edges.select(
        tile, F.posexplode(F.array("hub", "doc_id")).alias("end", "member")
    ).distinct()
    return endpoints.select(
        "tile", F.col("end") == 0, F.col("end") == 1, "member", "member"
    ).toDF(*_TILE_MEMBER_COLUMNS)


def _build_remaining_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair of non-hub bucket members not already known to be connected.

    Members are hash-partitioned into *open* blocks, which are paired with every block in the bucket.
    If the largest component fills a block, it goes into *closed* blocks, paired only with open ones.
    """
    doc_weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOC)
    components = members.groupBy("bucket", "component").agg(
        F.sum(doc_weight).alias("load")
    )
    closed_load = F.when(F.max("load") >= block_size, F.max("load")).otherwise(0)
    buckets = components.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil((F.sum("load") - closed_load) / block_size).alias("n_open"),
        F.ceil(closed_load / block_size).alias("n_closed"),
    )
    mixed_buckets = materialize(buckets.filter(F.col("n_components") > 1), "buckets")

    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    is_closed = (n_closed > 0) & (F.col("component") == F.col("largest"))
    block = F.when(is_closed, n_open + _hash_block_id(n_closed)).otherwise(
        _hash_block_id(n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_closed, n_open).otherwise(n_open + n_closed) - 1
    )
    replicated = lookup_join(members, mixed_buckets, ["bucket"], "inner").withColumn(
        "other", F.explode(paired_blocks)
    )
    other = F.col("other")
    tile = F.xxhash64("bucket", F.least(block, other), F.greatest(block, other))
    return replicated.select(
        tile, block <= other, block >= other, "doc_id", "component"
    ).toDF(*_TILE_MEMBER_COLUMNS)


def _partition_by_tile(members: DataFrame, *payload_cols: str) -> DataFrame:
    ordered = members.repartition("tile").sortWithinPartitions(
        "tile", F.desc("held"), "doc_id"
    )
    return ordered.select(*_TILE_MEMBER_COLUMNS, *payload_cols)


def _filter_candidates(
    tiles: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that pass the size and bitmap filters against a member of another component in their tile."""

    def filter_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            buffer, candidates = [], set()
            for row in tile_rows:
                _, should_buffer, should_compare, _, component = member = row[
                    : len(_TILE_MEMBER_COLUMNS)
                ]
                outline = Outline(*row[len(_TILE_MEMBER_COLUMNS) :])
                for other_member, other_component, other_outline in (
                    buffer if should_compare else ()
                ):
                    if component != other_component and outline.may_be_like(
                        other_outline, minhash.percent
                    ):
                        candidates.update((member, other_member))
                if should_buffer:
                    buffer.append((member, component, outline))
            yield from candidates

    with_bitmaps = tiles.join(
        sketches.select("doc_id", "n_shingles", "bitmap").distinct(), "doc_id"
    )
    return map_rows(
        _partition_by_tile(with_bitmaps, "n_shingles", "bitmap"),
        filter_rows,
        _TILE_MEMBER_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each tile's spanning edges ``(a, b)`` between components, verified by exact Jaccard similarity."""

    def verify_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            buffer, parents = [], {}
            for _, should_buffer, should_compare, _, component, text in tile_rows:
                shingles = minhash.shingles(text)
                outline = Outline(len(shingles), parity_bitmap(shingles))
                for other_component, other_outline, other_shingles in (
                    buffer if should_compare else ()
                ):
                    root = _find_root(parents, component)
                    other_root = _find_root(parents, other_component)
                    is_candidate = root != other_root and outline.may_be_like(
                        other_outline, minhash.percent
                    )
                    if is_candidate and minhash.are_alike(other_shingles, shingles):
                        parents[root] = other_root
                        yield component, other_component
                if should_buffer and len(shingles):
                    buffer.append((component, outline, shingles))

    candidate_texts = semi_join_keys(texts, candidates.select("doc_id").distinct())
    return map_rows(
        _partition_by_tile(candidates.join(candidate_texts, "doc_id"), "text"),
        verify_rows,
        "a long, b long",
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node)) is not None:
        parents[node] = node = parents.get(parent, parent)
    return node
