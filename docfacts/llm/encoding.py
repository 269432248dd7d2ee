"""Encode texts with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docfacts.llm.batches import (
    ID_TYPE,
    SLICE_BYTES,
    from_flat_buffer,
    to_flat_buffer,
    concat_by_bounds,
    map_slices,
    sizes_to_offsets,
    cache_per_worker,
    release_freed_memory,
)
from docfacts.llm.corpus import text_or_empty

CACHE_BYTES = 48 * 2**20

_OFFSET_BYTES = 16
_WORDS_PER_CALL = 512
_CACHE_CHUNKS = 64

# Tokenizer steps for which it is safe to split a text between a word and the following separator.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LOCAL_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, eos_id: int | None = None
) -> DataFrame:
    """Add or replace ``ids``: the packed token ids of the full ``text``, followed by ``eos_id`` if given.

    No other special tokens, truncation or padding are applied. Null text is treated as empty. Does not shuffle.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    ids = map_slices(
        text_or_empty(),
        lambda texts: get_encoder().encode(texts),
        "binary",
        2 * SLICE_BYTES,
    )
    if eos_id is not None:
        ids = F.concat(ids, F.lit(np.array([eos_id], ID_TYPE).tobytes()))
    return docs.withColumn("ids", ids)


def shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "WordEncoder"]:
    """Return a getter for the per-worker encoder. Executors do not need access to the tokenizer file."""
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: WordEncoder(config_json))


class WordEncoder:
    """Encoder that caches the token ids of the most frequent words and calls the tokenizer on cache misses.

    Falls back to encoding whole texts if the tokenizer is not known to encode words independently.
    """

    def __init__(self, config_json: str, capacity: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separators, self._divider = {}, None
        if _encodes_words_independently(config := json.loads(config_json)):
            self._separators = _separators()
            self._divider = next(
                (token for token in config["added_tokens"] if not token["normalized"]),
                None,
            )
        self._capacity = capacity
        self._words = self._ids = pa.chunked_array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, releasing working memory between steps."""
        words, word_indices, text_bounds = self._split(texts)
        release_freed_memory()
        ids = self._look_up(words, np.bincount(word_indices, minlength=len(words)))
        ids = concat_by_bounds(ids.take(word_indices), text_bounds)
        release_freed_memory()
        self._trim_cache()
        release_freed_memory()
        return ids

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, each occurrence's dictionary index, and the text bounds within those indices."""
        data, offsets = to_flat_buffer(texts)
        bounds = self._word_bounds(data, offsets)
        dict_encoded = from_flat_buffer(data, bounds).dictionary_encode()
        return (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def _look_up(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return the token ids of distinct words. Misses are appended as a new chunk to avoid copying the cache."""
        # Build the hash table on the batch and probe it with the cache, since the batch is much smaller.
        matches = pc.index_in(self._words, words).combine_chunks()
        is_hit = matches.is_valid()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        id_chunks = self._ids.filter(is_hit).chunks
        self._uses[np.flatnonzero(is_hit)] += counts[hit_indices]

        if len(new_words := words.take(miss_indices)):
            batches = (
                new_words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            id_chunks.append(pa.concat_arrays(map(self._ask_library, batches)))
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, id_chunks[-1]])
            self._uses = np.concatenate([self._uses, counts[miss_indices]])
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return (
            pa.chunked_array(id_chunks, pa.large_binary())
            .combine_chunks()
            .take(input_order)
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of text boundaries and of separators that cannot merge with the preceding character."""
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator, can_split_after in self._separators.items():
            context_starts = np.flatnonzero(data[2:] == ord(separator))
            is_boundary[context_starts + 2] = can_split_after[
                data[context_starts], data[context_starts + 1]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Tokenize words. The tokenizer splits on special tokens first, so one delimited text can hold many words."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        if self._divider:
            [joined_ids] = self._encode([self._divider["content"].join(texts)])
            ids = np.array(joined_ids, ID_TYPE)
            is_word = ids != self._divider["id"]
            # A word containing the delimiter breaks the count; fall back to encoding words separately.
            if len(splits := np.flatnonzero(~is_word)) == len(texts) - 1:
                return from_flat_buffer(
                    ids[is_word],
                    np.concatenate(
                        [[0], splits - np.arange(len(splits)), [is_word.sum()]]
                    ),
                )
        encoded = self._encode(texts)
        return from_flat_buffer(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            sizes_to_offsets(list(map(len, encoded))),
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _trim_cache(self) -> None:
        """If the cache exceeds its capacity, evict the least frequently used words until it is at most 75% full."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            keep_mask = self._most_used(0.75 * self._capacity)
            # Filter one column at a time to avoid holding two full copies of the cache.
            self._uses = self._uses[keep_mask]
            self._words = self._words.filter(keep_mask)
            self._ids = self._ids.filter(keep_mask)
        if self._words.num_chunks > _CACHE_CHUNKS:
            self._words = pa.chunked_array([self._words.combine_chunks()])
            self._ids = pa.chunked_array([self._ids.combine_chunks()])

    def _most_used(self, max_bytes: float) -> np.ndarray:
        """Return a boolean mask of the most frequently used cached words that fit in ``max_bytes``."""
        order = np.argsort(-self._uses, kind="stable")
        sizes = np.full(len(order), _OFFSET_BYTES)
        for column in (self._words, self._ids):
            sizes += np.concatenate(
                [np.diff(to_flat_buffer(chunk)[1]) for chunk in column.chunks]
            )
        keep_mask = np.zeros(len(order), bool)
        keep_mask[order] = sizes[order].cumsum() <= max_bytes
        return keep_mask


def _separators() -> dict[str, np.ndarray]:
    """Map each separator to a word boundary lookup table indexed by the two preceding bytes.

    A space or newline ends a word after any non-whitespace character; a period or comma, after a lowercase letter.
    """

    def build_suffix_table(characters: Iterable[str]) -> np.ndarray:
        table = np.zeros((256, 256), bool)
        for *leading_bytes, last_byte in map(str.encode, characters):
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
        return table

    spaces = build_suffix_table(filter(str.isspace, map(chr, range(0x3001))))
    letters = build_suffix_table(
        char for char in map(chr, range(0x500)) if unicodedata.category(char) == "Ll"
    )
    return {" ": ~spaces, "\n": ~spaces, ".": letters, ",": letters}


def _encodes_words_independently(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_context_sensitive(token: dict) -> bool:
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or bool(re.search(r"[\s.,]", token["content"]))
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(first_step, _LOCAL_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(map(is_context_sensitive, config["added_tokens"]))
    )
