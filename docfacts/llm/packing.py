"""Pack tokenized documents into training sequences by hierarchical best-fit, avoiding unnecessary splits.

Pieces are hash-partitioned into groups, and each group is packed by best-fit decreasing (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Bins that reach the fill threshold are final. The
rest become the items of the next level, where several groups are merged, until the root of the tree is
reached. Packing uses only the lengths, and a task keeps one group of them in memory at a time.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.llm.batches import ID_TYPE, SLICE_BYTES, limit_arrow_batch_bytes
from docfacts.llm.corpus import byte_chunks
from docfacts.llm.encoding import with_token_ids
from docfacts.sources.scratch import materialize

GROUP_ITEMS = 20_000
FAN_IN = 16
FILL_THRESHOLD = 0.98


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. Null or empty text produces one piece containing
    only ``end_id``. Duplicate rows and rows with a null id each produce their own pieces. Other columns
    are ignored.
    """
    encoded = with_token_ids(docs.select("doc_id", "text"), tokenizer_path, end_id)
    chunks = F.posexplode(byte_chunks(F.col("ids"), capacity * ID_TYPE.itemsize)).alias(
        "piece", "ids"
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return encoded.select("doc_id", chunks).select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    group_items: int = GROUP_ITEMS,
    fan_in: int = FAN_IN,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Pack rows contiguously into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Every row is assigned once, including duplicates; rows of equal length are packed in read order.
    A null length counts as zero, and a length above ``capacity`` fails the job. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
    )
    # The pieces are evaluated lazily, so materializing them here triggers tokenization.
    with limit_arrow_batch_bytes(pieces.sparkSession, 2 * SLICE_BYTES):
        indexed = materialize(indexed, "pieces")
    n_groups = tree_width = max(1, math.ceil(indexed.count() / group_items))
    items = indexed.select(
        F.xxhash64("item"), "item", F.coalesce("row.length", F.lit(0))
    )

    levels = []
    while True:
        grouped = items.toDF("group", "item", "length").withColumn(
            "group", F.pmod("group", F.lit(n_groups))
        )
        levels.append(materialize(_pack_groups(grouped, capacity, len(levels)), "bins"))
        if tree_width == 1:
            break
        items = (
            levels[-1]
            .where(F.col("fill") < fill_threshold * capacity)
            .select("group", "bin", "fill")
        )
        tree_width = math.ceil(tree_width / fan_in)
        # If most bins are underfilled, use more groups than the tree width to keep group sizes bounded.
        n_groups = max(tree_width, math.ceil(items.count() / group_items))

    assignments = levels.pop().select("item", "bin", "offset")
    for lower_level in reversed(levels):
        assignments = lower_level.join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "item")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)``, with offsets for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item to the fullest bin it fits in; return item bins, item offsets and bin fill levels."""
    bins, offsets, fills = [], [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity}"
            )
        if (idx := bisect_left(free_sizes, length)) == len(free_sizes):
            bin_idx = len(fills)
            fills.append(0)
        else:
            bin_idx = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del free_sizes[idx]
        bins.append(bin_idx)
        offsets.append(fills[bin_idx])
        fills[bin_idx] += length
        if not bins_by_free_size[free_size := capacity - fills[bin_idx]]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_idx)
    return bins, offsets, fills


def _pack_groups(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Pack each group and return every item's bin and offset. Only the first item in a bin has ``fill`` set."""

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(
            ["length", "item"], ascending=[False, True], ignore_index=True
        )
        bins, offsets, fills = map(
            np.array, best_fit(group["length"].tolist(), capacity)
        )
        fill = pd.Series(fills[bins], dtype="Int64").mask(pd.Series(bins).duplicated())
        global_bin_ids = level << 56 | group["group"].to_numpy() << 24 | bins
        return group[["group", "item"]].assign(
            bin=global_bin_ids, offset=offsets, fill=fill
        )

    return items.groupBy("group").applyInPandas(
        pack_group, "group long, item long, bin long, offset long, fill long"
    )
