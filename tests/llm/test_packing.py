import math
import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from docfacts.llm import queries
from docfacts.llm.encoding import tokenizer_file
from docfacts.llm.packing import assemble_sequences, best_fit, tokenize_and_split, pack
from docfacts.llm.queries import WORD_TOKENIZER
from docfacts.session import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    pack_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df, tuples


def checked_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        tuples(packed_df.fillna(0), "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return list(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), pack_token_ids(piece_tokens)


def make_lengths_df(spark, lengths):
    return make_df(spark, "length long", [(length,) for length in lengths])


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    assert best_fit([6, 7, 3, 4, 10, 0], 10) == (
        [0, 1, 1, 0, 2, 2],
        [0, 0, 7, 6, 0, 10],
        [10, 10, 10],
    )


def test_underfilled_bins_are_merged_hierarchically(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 20) for _ in range(600)]
    sequence_lengths = checked_sequence_lengths(
        pack(make_lengths_df(spark, lengths), 1000, group_items=10, fan_in=3), 1000
    )
    assert sum(sequence_lengths) == sum(lengths)
    # Without merging, each of the 60 groups would produce its own bin.
    assert len(sequence_lengths) <= 2 * math.ceil(sum(lengths) / 1000) - 1


def test_packing_across_many_groups_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(512, 1 + int(rng.expovariate(1 / 120))) for _ in range(8000)]
    assert (
        len(
            checked_sequence_lengths(
                pack(make_lengths_df(spark, lengths), 512, group_items=500, fan_in=4),
                512,
            )
        )
        < 1.01 * sum(lengths) / 512
    )


def test_items_over_half_capacity_each_get_a_sequence(spark):
    assert (
        checked_sequence_lengths(
            pack(make_lengths_df(spark, [6] * 200), 10, group_items=20, fan_in=4), 10
        )
        == [6] * 200
    )


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    packed_df = pack(
        with_conflicting_columns(make_lengths_df(spark, [None, 0, 10, 5, 5])), 10
    )
    assert checked_sequence_lengths(packed_df, 10) == [10, 10]
    assert tuples(packed_df, "row", "item") == [("clash", "clash")] * 5
    assert pack(make_lengths_df(spark, []), 10).isEmpty()
    with pytest.raises(PythonException, match="fits no sequence"):
        pack(make_lengths_df(spark, [11]), 10)


def test_pack_limits_arrow_batch_size_for_long_texts(spark):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def get_max_batch_bytes():
        sizes = tuples(pack(pieces_df, 10), "batch_bytes")
        assert len(sizes) == 300
        return max(sizes)[0]

    text = F.rpad(F.col("id").cast("string"), 100_000, "a")
    pieces_df = spark.range(300, numPartitions=1).select(
        F.lit(1), F.arrow_udf(batch_bytes, "long")(text)
    )
    pieces_df, config_key = (
        pieces_df.toDF("length", "batch_bytes"),
        "spark.sql.execution.arrow.maxBytesPerBatch",
    )
    assert get_max_batch_bytes() < 9 * 2**20
    assert spark.conf.get(config_key, None) is None
    with configured(spark, {config_key: "1m"}):
        assert get_max_batch_bytes() < 2 * 2**20


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "a " * 63)] * 2,
        (51, "a " * 64),
        (52, random_text(0, 20_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack(
        tokenize_and_split(docs_df, tokenizer_file(WORD_TOKENIZER), 1, 64),
        64,
        group_items=300,
    )
    assert bag(packed_df, "doc_id", "piece", "start", "length", "ids") == bag(
        list(expected_pieces(rows, 64))
    )

    sequences = dict(tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        checked_sequence_lengths(packed_df, 64)
    )
    for sequence_id, offset, ids in tuples(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_job_matches_reference_tokenizer_and_packs_efficiently(spark, data_root):
    rows = tuples(
        pq.read_table(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    packed_df = queries.packed_sequences(spark, f"{data_root}/sf0.01")
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 4096)
    ]
    assert bag(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == bag(
        expected
    )
    sequence_lengths = checked_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
