"""BPE encoding backed by a lexicon of frequent corpus words, and the matching decoder.

Spark counts every word in the corpus. The most frequent words and their token ids are compiled into a
minimal acyclic finite-state transducer (FST; Mihov and Maurel, 2001) that shares common prefixes and
suffixes. Executors memory-map the FST file, so all workers on a machine share one copy. Words missing
from the lexicon fall back to exact BPE merging, so the lexicon affects speed but never the result.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.batches import (
    ID_TYPE,
    from_flat_buffer,
    to_flat_buffer,
    concat_by_bounds,
    map_slices,
    sizes_to_offsets,
    cache_per_worker,
    iter_slices,
)
from docfacts.llm.byte_bpe import SHORT_WORD_BYTES, ByteBpe
from docfacts.llm.corpus import text_or_empty
from docfacts.sources import files
from docfacts.sources.scratch import new_folder, staged

LEXICON_WORDS = 131_072

# Arc labels are the 256 byte values plus an end-of-word marker.
_END, _N_LABELS = 256, 257

# A task flushes its partial word counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1_000_000


def count_words(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``(word, n)`` counts across all texts, using the tokenizer's word splitting."""

    def sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table(
            {"word": totals["values"].cast(pa.binary()), "n": totals["counts_sum"]}
        ).to_batches()

    def count_partition(batches):
        buffer = []
        for texts in iter_slices(batch[0] for batch in batches):
            buffer.append(
                pa.Table.from_struct_array(tokenizer.words(texts)[0].value_counts())
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from sum_counts(buffer)
                buffer = []
        yield from sum_counts(buffer) if buffer else []

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(
    docs: DataFrame,
    tokenizer: ByteBpe,
    max_words: int = LEXICON_WORDS,
    path: str | None = None,
) -> str:
    """Compile up to ``max_words`` of the most frequent words into a new FST file and return its path.

    Words with the same frequency are either all included or all excluded. Only the selected words and
    the frequency histogram are collected to the driver. An empty corpus produces an empty lexicon.
    """
    spark = docs.sparkSession
    is_eligible = (F.col("n") > 1) & (F.length("word") <= SHORT_WORD_BYTES)
    with staged(count_words(docs, tokenizer).filter(is_eligible)) as counts:
        remaining, frequency_cutoff = max_words, 0
        for frequency, n_words in (
            counts.groupBy("n").count().orderBy(F.desc("n")).take(max_words + 1)
        ):
            if (remaining := remaining - n_words) < 0:
                frequency_cutoff = frequency
                break
        top_words = counts.filter(F.col("n") > frequency_cutoff)
        entries = top_words.select(
            "word", map_slices(F.col("word"), tokenizer.merge, "binary")
        ).collect()
    path = path or f"{new_folder(spark, 'lexicon')}.fst"
    files.write_bytes(spark, path, Transducer.compile(entries))
    return path


def encode(docs: DataFrame, tokenizer: ByteBpe, lexicon_path: str) -> DataFrame:
    """Add or replace ``ids`` with the packed token ids of the full ``text``, without a shuffle.

    The lexicon must be built from the same vocabulary, and lexicons used in one session need distinct
    file names. Null text is treated as empty and produces no ids. Special tokens in the text map to
    their ids. Each row is encoded independently, including duplicates. Other columns are unchanged.
    """
    encode_batch = _build_encoder(docs.sparkSession, tokenizer, lexicon_path)
    return docs.withColumn("ids", map_slices(text_or_empty(), encode_batch, "binary"))


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace ``decoded`` with the text of the packed ``ids``, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return encoded.withColumn(
        "decoded",
        map_slices(F.coalesce("ids", F.lit(b"")), _build_decoder(tokenizer), "string"),
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe, lexicon_path: str) -> DataFrame:
    """Return the result of ``encode`` then ``decode``, using one Python worker per task instead of two."""
    encode_batch = _build_encoder(docs.sparkSession, tokenizer, lexicon_path)
    decode_batch = _build_decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts)
        return pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "decoded"])

    result = docs.withColumn(
        "ids",
        map_slices(text_or_empty(), encode_and_decode, "ids binary, decoded string"),
    )
    return result.withColumns(
        {name: result["ids"][name] for name in ("ids", "decoded")}
    )


def _build_encoder(
    spark: SparkSession, tokenizer: ByteBpe, lexicon_path: str
) -> Callable[[pa.Array], pa.Array]:
    spark.sparkContext.addFile(lexicon_path)
    file_name = os.path.basename(lexicon_path)
    get_resources = cache_per_worker(
        spark, lambda: (tokenizer, Transducer.open(SparkFiles.get(file_name)))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        bpe, lexicon = get_resources()
        words, bounds = bpe.words(texts)
        dict_encoded = words.dictionary_encode()
        accepted, lexicon_ids = lexicon.translate(dict_encoded.dictionary)
        ids = pa.concat_arrays(
            [lexicon_ids, bpe.merge(dict_encoded.dictionary.filter(~accepted))]
        )
        positions = (
            np.where(
                accepted, accepted.cumsum(), len(lexicon_ids) + (~accepted).cumsum()
            )
            - 1
        )
        return concat_by_bounds(
            ids.take(positions[dict_encoded.indices.to_numpy()]), bounds
        )

    return encode_batch


def _build_decoder(tokenizer: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*tokenizer.tokens, b""], pa.large_binary())

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_flat_buffer(packed_ids)
        ids = np.minimum(data.view(ID_TYPE), len(token_bytes) - 1)
        texts = concat_by_bounds(
            token_bytes.take(ids), offsets // ID_TYPE.itemsize
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_batch


@dataclass(frozen=True)
class Transducer:
    """An FST with arcs sorted by ``state * 257 + label``, each with a target and an index into ``sequences``.

    The file contains unsigned 32-bit integers in this order: the start state, the arc and sequence
    counts, the arc keys, targets and outputs, the sequence offsets, and the token ids.
    """

    start: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    sequences: pa.Array

    @staticmethod
    def compile(entries: list[tuple[bytes, bytes]]) -> bytes:
        """Build and serialize an FST from distinct ``(word, packed ids)`` entries.

        Each id is emitted on the earliest arc where all words with that prefix share it. States with
        identical arcs are then equivalent and are deduplicated, which makes the transducer minimal.
        """
        states, sequences = {(): 0}, {(): 0}

        def build_state(words: list[tuple], depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(
                words, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                common_prefix = (
                    os.path.commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = (
                    build_state(group, depth + 1, len(common_prefix)) if label else 0
                )
                output = sequences.setdefault(common_prefix[n_emitted:], len(sequences))
                arcs.append((label[0] if label else _END, target, output))
            return states.setdefault(tuple(sorted(arcs)), len(states))

        unpacked = (
            (bytes(word), tuple(np.frombuffer(ids, ID_TYPE).tolist()))
            for word, ids in entries
        )
        start = build_state(sorted(unpacked), 0, 0)
        arcs = [
            (state * _N_LABELS + label, *rest)
            for out_arcs, state in states.items()
            for label, *rest in out_arcs
        ]
        sections = (
            [start, len(arcs), len(sequences)],
            np.array(arcs, ID_TYPE).T,
            sizes_to_offsets(list(map(len, sequences))),
            [id_ for sequence in sequences for id_ in sequence],
        )
        return b"".join(np.asarray(section, ID_TYPE).tobytes() for section in sections)

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a local FST file."""
        mapped = np.asarray(np.memmap(path, ID_TYPE, "r"))
        start, n_arcs, n_sequences = mapped[:3].tolist()
        keys, targets, outputs, bounds, ids = np.split(
            mapped[3:], np.cumsum([n_arcs] * 3 + [n_sequences + 1])
        )
        return cls(start, keys, targets, outputs, from_flat_buffer(ids, bounds))

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Run a vectorized lookup and return a mask of the accepted words and their packed ids."""
        data, offsets = to_flat_buffer(words)
        accepted = np.zeros(len(words), bool)
        if not len(words) or not len(self.keys):
            return accepted, self.sequences[:0]
        active = np.arange(len(words))
        state = np.full(len(words), self.start, ID_TYPE)
        steps = []
        while len(active):
            positions = offsets[active] + len(steps)
            at_end = positions == offsets[active + 1]
            key = state * _N_LABELS + np.where(
                at_end, _END, data.take(positions, mode="clip").astype(ID_TYPE)
            )
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            has_output = found & (self.outputs[arc] > 0)
            steps.append((active[has_output], self.outputs[arc[has_output]]))
            accepted[active[found & at_end]] = True
            active = active[found & ~at_end]
            state = self.targets[arc[found & ~at_end]]

        word_idx, output = map(np.concatenate, zip(*steps))
        word_idx, output = word_idx[accepted[word_idx]], output[accepted[word_idx]]
        emitted = self.sequences.take(output[np.argsort(word_idx, kind="stable")])
        return accepted, concat_by_bounds(
            emitted,
            sizes_to_offsets(np.bincount(word_idx, minlength=len(words))[accepted]),
        )
