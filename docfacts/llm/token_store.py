"""Store a tokenized corpus as flat token id arrays with Elias-Fano encoded document boundaries.

A store is a folder of shards sorted by ascending ``doc_id``. Each shard is written by one task:

- ``NAME.ids`` contains the concatenated token ids as little-endian integers: 16-bit if every id in the
  vocabulary fits, otherwise 32-bit. Training jobs can memory-map it directly.
- ``NAME.idx`` contains a header, the encoded document offsets (each start plus the final end), and the
  encoded doc ids, relative to the shard's minimum doc id.

The ``manifest`` Parquet table has one row per shard. It is written last and commits the store.
"""

import struct
from collections.abc import Iterator
from itertools import chain, groupby, pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docfacts.llm.batches import (
    ID_TYPE,
    SLICE_BYTES,
    to_flat_buffer,
    map_rows,
    sizes_to_offsets,
    iter_slices,
)
from docfacts.llm.corpus import text_or_empty
from docfacts.llm.elias_fano import EliasFano
from docfacts.llm.encoding import shared_encoder
from docfacts.llm.task_files import create_new_folder, new_file, open_file
from docfacts.operators.partitions import shuffle_partitions
from docfacts.operators.ranking import sort_with_skew
from docfacts.sources import files

# Header fields: magic number, bytes per token id, minimum doc id.
_HEADER = "<4sIq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"EFT1"

# Shards are read in splits of this many documents, which are distributed across tasks.
DOCS_PER_READ = 4096


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the store to a new folder.

    Null text is treated as empty. Every row is stored: duplicate doc ids are ordered deterministically
    and null doc ids sort last. Other columns are ignored. Empty input produces a store with no shards.
    Sorting happens before tokenization because the text is smaller than its token ids, which are then
    streamed to the file.
    """
    spark = docs.sparkSession
    store_path = create_new_folder(spark, folder)
    get_encoder = shared_encoder(spark, tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 2**16
        else 4
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_name = f"shard-{TaskContext.get().partitionId():08d}"
        doc_ids, lengths = [], []
        with new_file(f"{store_path}/{shard_name}.ids") as stream:
            for batch in chain([first_batch], batches):
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                for texts in iter_slices([batch["text"]], 2 * SLICE_BYTES):
                    data, byte_offsets = to_flat_buffer(get_encoder().encode(texts))
                    offsets = byte_offsets // ID_TYPE.itemsize
                    stream.write(
                        np.insert(
                            data.view(ID_TYPE).astype(f"<u{id_bytes}"),
                            offsets[1:],
                            end_id,
                        )
                    )
                    lengths.append(np.diff(offsets) + 1)
        doc_ids = np.concatenate(doc_ids)
        offsets = sizes_to_offsets(np.concatenate(lengths))
        min_doc_id = doc_ids[0] if len(doc_ids) else 0
        with new_file(f"{store_path}/{shard_name}.idx") as stream:
            stream.write(struct.pack(_HEADER, _MAGIC, id_bytes, min_doc_id))
            stream.write(
                EliasFano.encode(offsets)
                + EliasFano.encode((doc_ids - min_doc_id).view(np.uint64))
            )
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "n_docs": [len(offsets) - 1],
                "n_tokens": offsets[-1:],
            }
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = sort_with_skew(
        texts, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    )
    shards = sorted_texts.mapInArrow(
        write_shard, "shard string, n_docs long, n_tokens long"
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", shard_start).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, run_docs: int = DOCS_PER_READ
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document; ``start`` is its global token offset."""
    store_path = files.qualify_path(spark, folder)

    def read_splits(splits: Iterator[tuple]) -> Iterator[tuple]:
        for shard_name, shard_splits in groupby(splits, itemgetter(0)):
            shard = TokenShard(f"{store_path}/{shard_name}")
            for _, shard_start, split_start in shard_splits:
                for doc_id, start, ids in shard.documents(
                    split_start, split_start + run_docs
                ):
                    yield doc_id, shard_start + start, len(ids), ids.astype(
                        ID_TYPE
                    ).tobytes()

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(run_docs))
    ).alias("first")
    df = spark.read.parquet(f"{folder}/manifest").select("shard", "start", split_starts)
    splits = df.repartitionByRange(
        shuffle_partitions(df), "shard", "first"
    ).sortWithinPartitions("shard", "first")
    return map_rows(
        splits, read_splits, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, given its path without the file extension."""

    def __init__(self, path_prefix: str):
        with open_file(f"{path_prefix}.idx") as stream:
            index = memoryview(stream.read())
        magic, self._id_bytes, self._least_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{path_prefix}.idx is not the index of a token shard")
        self._address = path_prefix
        self._bounds = EliasFano(index[_HEADER_BYTES:])
        self._doc_ids = EliasFano(index[_HEADER_BYTES + self._bounds.n_bytes :])

    def documents(
        self, start_index: int, end_index: int
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield the doc id, token offset and token ids of the shard's documents in ``[start_index, end_index)``."""
        doc_ids = (
            self._doc_ids.select(start_index, end_index).view(np.int64) + self._least_id
        )
        offsets = self._bounds.select(start_index, end_index + 1)
        width = self._id_bytes
        with open_file(f"{self._address}.ids") as stream:
            stream.seek(int(offsets[:1].sum()) * width)
            buffered = pa.BufferedInputStream(stream, 2**20)
            for doc_id, (start, stop) in zip_longest(
                doc_ids.tolist(), pairwise(offsets.tolist())
            ):
                yield doc_id, start, np.frombuffer(
                    buffered.read((stop - start) * width), f"<u{width}", stop - start
                )
