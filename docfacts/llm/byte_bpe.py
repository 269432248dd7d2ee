"""Byte-level BPE tokenizer: vocabulary, pre-tokenization and merge rules."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from docfacts.llm.batches import (
    ID_TYPE,
    from_flat_buffer,
    to_flat_buffer,
    sizes_to_offsets,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes after an apostrophe that the byte-level pre-tokenizer splits off as separate words.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Words up to this length use vectorized merging (one merge per word per pass); longer words each use a heap.
SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class ByteBpe:
    """BPE model with ``tokens`` by id and (left, right, merged) ``merges`` by rank, looked up via ``pairs``."""

    tokens: list[bytes]
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    merges: np.ndarray
    pairs: pd.Index
    classes: np.ndarray

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return a word-start mask (one entry per byte, plus the end position) and the special token spans.

        A word is a special token, a contraction, a run of letters, numbers or other symbols with an
        optional leading space, or the whitespace between these.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        special_spans = self._find_specials(data, offsets)
        is_boundary[np.array(special_spans, np.int64).ravel()] = True

        char_classes = self._classes_of(data)
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return is_word_start, special_spans

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning a flat array of words and each text's offsets into it."""
        data, offsets = to_flat_buffer(texts)
        word_offsets = np.flatnonzero(self.split(data, offsets)[0])
        return from_flat_buffer(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed ids by merging the leftmost lowest-rank pair until no merge applies."""
        data, offsets = to_flat_buffer(words)
        sizes = np.diff(offsets)
        # Each token id is stored at the position of its first byte; its remaining positions hold -1.
        ids = self.byte_ids[data]
        is_short = sizes <= SHORT_WORD_BYTES
        self._merge_together(
            ids, np.flatnonzero(np.repeat(is_short, sizes)), sizes[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            ids[start:end] = self._merge_alone(ids[start:end].tolist())
        for text, special_id in self.specials.items():
            for start in offsets[:-1][np.flatnonzero(pc.equal(words, text))]:
                ids[start : start + len(text)] = [special_id] + [-1] * (len(text) - 1)
        return from_flat_buffer(
            ids[ids >= 0].astype(ID_TYPE), sizes_to_offsets(ids >= 0)[offsets]
        )

    def _merge_together(
        self, ids: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        no_merge_rank = len(self.merges)
        while len(positions):
            symbols = ids[positions]
            offsets = sizes_to_offsets(sizes)
            ranks = self.pairs.get_indexer(
                symbols * len(self.tokens) + np.roll(symbols, -1)
            )
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            best_rank_and_idx = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_rank_and_idx >> 32 < no_merge_rank
            merge_idx = best_rank_and_idx[can_merge] & 0xFFFFFFFF
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self.merges[ranks[merge_idx], 2],
                -1,
            )
            is_active = np.repeat(can_merge, sizes)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            sizes = sizes[can_merge] - 1

    def _merge_alone(self, ids: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == len(ids):
                return None
            pair_key = ids[pos] * len(self.tokens) + ids[next_pos[pos]]
            return self.pairs.get_loc(pair_key) if pair_key in self.pairs else None

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merges[rank, 2]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return ids

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
        char_classes = self.classes[:256][data]
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            positions = lead_positions[widths == width]
            code_points = data[positions].astype(np.int32) & (0x7F >> width)
            for step in range(1, width):
                code_points = code_points << 6 | data[positions + step] & 0x3F
            char_classes[positions[:, None] + np.arange(width)] = self.classes[
                code_points
            ][:, None]
        return char_classes

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )
        if not self.specials or not pattern.search(data.data):
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(data.data, start, end)
        ]


def load_byte_bpe(path: str) -> ByteBpe:
    """Read a ``tokenizers`` JSON file. Any kind of tokenizer but plain byte-level BPE is refused."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file maps printable bytes to themselves and the rest, in order, to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    vocab = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    by_id = {id_: text for text, id_ in specials.items()}
    by_id |= {
        id_: text.translate(byte_decoder).encode("latin-1")
        for text, id_ in vocab.items()
        if id_ not in by_id
    }
    tokens = [by_id.get(id_, b"") for id_ in range(max(by_id) + 1)]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)
    byte_ids = np.array(
        [
            vocab[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ],
        np.int64,
    )
    pair_index = pd.Index(merges[:, 0] * len(tokens) + merges[:, 1])
    return ByteBpe(tokens, specials, byte_ids, merges, pair_index, _character_classes())


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the ``tokenizers`` library, so that the Unicode versions match."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    patterns = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
    matchers = {
        class_id: Split(Regex(pattern), "removed", invert=True)
        for class_id, pattern in patterns.items()
    }
    runs = Split(
        Regex("|".join(patterns.values())), "removed", invert=True
    ).pre_tokenize_str(all_chars)
    for run, (start, end) in runs:
        classes[start:end] = next(
            class_id
            for class_id, match in matchers.items()
            if match.pre_tokenize_str(run[0])
        )
    return classes
