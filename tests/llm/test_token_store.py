import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docfacts.llm import queries
from docfacts.llm.elias_fano import EliasFano
from docfacts.llm.encoding import tokenizer_file
from docfacts.llm.queries import BYTE_TOKENIZER
from docfacts.llm.task_files import new_file
from docfacts.llm.token_store import TokenShard, read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    pack_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import bag, configured, tuples


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(0, 30),
    st.integers(0, 30),
)
def test_select_returns_any_range(values, start, end):
    values.sort()
    encoded = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert encoded.select(0, len(encoded)).tolist() == values
    assert encoded.select(start, end).tolist() == values[start:end]


def test_encoded_size_is_near_optimal_and_select_crosses_sample_boundaries():
    values = np.random.default_rng(0).integers(2000, size=10_000).cumsum()
    encoded = EliasFano(EliasFano.encode(values))
    assert 8 * encoded.n_bytes / len(values) < 2.25 + math.log2(
        values[-1] / len(values)
    )
    for start in (0, 255, 256, 257, 5000, 9999):
        for end in (start + 1, start + 256, start + 600):
            assert encoded.select(start, end).tolist() == values[start:end].tolist()
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize(("end_id", "width"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, end_id, width
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), "least"),
        (2**63 - 1, random_text(0, 30_000)),
        (None, "no id"),
    ]
    rows += [(50, "repeated")] * 3 + [
        (1000 - 7 * n, random_text(n, 5)) for n in range(100)
    ]
    store_dir = str(tmp_path / "a store")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = with_conflicting_columns(documents(spark, rows))
        write_token_store(docs_df, store_dir, tokenizer_file(BYTE_TOKENIZER), end_id)

    expected, all_ids = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), end_id]
        expected.append((doc_id, len(all_ids), len(ids), pack_token_ids(ids)))
        all_ids += ids
    assert (
        tuples(read_token_store(spark, store_dir, run_docs=4).orderBy("start"))
        == expected
    )

    shards = sorted((tmp_path / "a store").glob("*.ids"))
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, width) for shard in shards]).tolist()
        == all_ids
    )
    [(doc_id, start, ids)] = TokenShard(f"file:{shards[0].with_suffix('')}").documents(
        5, 6
    )
    assert (doc_id, start, len(ids), pack_token_ids(ids)) == expected[5]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        tokenizer_file(BYTE_TOKENIZER),
        2,
    )
    write_token_store(*args)
    assert read_token_store(spark, args[1]).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost"), new_file(
        f"file:{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with new_file(f"file:{tmp_path}/shard") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_job_matches_reference_tokenizer(spark, data_root):
    expected, start = [], 0
    for doc_id, text in sorted(
        tuples(pq.read_table(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text")
    ):
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert sorted(tuples(queries.token_store(spark, f"{data_root}/sf0.01"))) == expected
