"""Compute exact token counts without materializing the tokens.

Texts are split into fixed-size chunks, which a counting transducer processes in parallel. Each chunk
produces a map from its possible entry states to an exit state and a token count. A parallel prefix
scan composes the maps (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014), so chunks do
not have to be processed sequentially, even within a very long word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.llm.batches import (
    to_flat_buffer,
    map_slices,
    sizes_to_offsets,
    cache_per_worker,
)
from docfacts.llm.byte_bpe import ByteBpe
from docfacts.llm.corpus import text_or_empty
from docfacts.llm.counting_transducer import START, CountingTransducer

CHUNK_BYTES = 128
SECTION_CHARS = 2**20

_SLICE_BYTES = 2 * 2**20


def count_tokens(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_bytes: int = CHUNK_BYTES,
    section_chars: int = SECTION_CHARS,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including duplicates and rows with a null id.

    Null text is treated as empty. Special tokens in the text count as one token each; none are added.
    Texts of up to ``section_chars`` bytes are counted without a shuffle. Longer texts are split into
    sections and repartitioned across tasks. Sections end at word boundaries, where every state map is
    constant, so their counts can be summed.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession, lambda: (vocabulary, CountingTransducer(vocabulary))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(count_texts(texts, *get_tokenizer(), chunk_bytes))

    n_tokens = map_slices(F.col("text"), count_batch, "long", _SLICE_BYTES).alias(
        "n_tokens"
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > section_chars
    short, long = (
        docs.filter(cond).select("doc_id", text_or_empty().alias("text"))
        for cond in (~is_long, is_long)
    )

    section_regex = (
        rf"(?s).{{1,{section_chars}}}+.*?(?:(?<=\P{{IsWhite_Space}})(?=[ \n])|\z)"
    )
    # Duplicate rows aggregate into one group; counting its first sections recovers the number of copies.
    sections = long.select(
        "doc_id", n_bytes, F.sha2("text", 256).alias("digest"), "text"
    ).select(
        "doc_id",
        "n_bytes",
        "digest",
        F.posexplode(F.regexp_extract_all("text", F.lit(section_regex), 0)).alias(
            "section", "text"
        ),
    )
    totals = (
        sections.repartition("doc_id", "digest", "section")
        .withColumn("n_tokens", n_tokens)
        .groupBy("doc_id", "n_bytes", "digest")
        .agg(
            F.sum("n_tokens").alias("total"),
            F.count_if(F.col("section") == 0).cast("int").alias("copies"),
        )
    )
    tokens_per_copy = F.explode(
        F.array_repeat(F.expr("total div copies"), F.col("copies"))
    )
    return short.select("doc_id", n_bytes, n_tokens).union(
        totals.select("doc_id", "n_bytes", tokens_per_copy)
    )


def count_texts(
    texts: pa.Array,
    vocabulary: ByteBpe,
    transducer: CountingTransducer,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Return the token count of each text in a batch."""
    data, offsets = to_flat_buffer(texts)
    is_word_start, special_spans = vocabulary.split(data, offsets)
    sizes = np.diff(offsets)
    # Padding and special-token bytes are counted as one-byte words. The overcount (all padding, and all
    # but one byte of each special token) is subtracted at the end.
    padding = -sizes % chunk_bytes
    overcount = padding.copy()
    for start, end in special_spans:
        is_word_start[start:end] = True
        overcount[np.searchsorted(offsets, start, "right") - 1] += end - start - 1
    is_text = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, padding]).ravel()
    )

    def to_chunk_matrix(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(len(is_text), values.dtype)
        padded[is_text] = values
        return np.ascontiguousarray(padded.reshape(-1, chunk_bytes).T)

    transducer.trim()
    state_maps = _state_maps(
        transducer, to_chunk_matrix(data), to_chunk_matrix(~is_word_start[:-1])
    )
    cumulative_counts = np.concatenate([[0], prefix_scan(*state_maps)[:, 0]])
    return (
        np.diff(cumulative_counts[sizes_to_offsets(sizes + padding) // chunk_bytes])
        - overcount
    )


def _state_maps(
    transducer: CountingTransducer, data: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build transition and token count tables, indexed by chunk (a column of ``data``) and entry state.

    A transition is an index into the next chunk's entry states, where index 0 is the start state. Each
    exit state of a chunk is added as an entry state of the next, until a fixed point is reached. A run
    from an added state is only simulated until it converges with the base run from the start state.
    """
    n_chunks = data.shape[1]
    state, count = np.full(n_chunks, START), np.zeros(n_chunks, np.int64)
    state_history = np.empty(data.shape, np.int32)
    count_history = np.empty(data.shape, np.int32)
    for pos in range(len(data)):
        state, emitted = transducer.step(state * in_word[pos], data[pos])
        count += emitted
        state_history[pos], count_history[pos] = state, count

    def run_from(entry_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.flatnonzero(entry_state != START)
        exit_state, n_tokens = state.copy(), count.copy()
        exit_state[active], n_tokens[active] = entry_state[active], 0
        for pos in range(len(data)):
            exit_state[active], emitted = transducer.step(
                exit_state[active] * in_word[pos, active], data[pos, active]
            )
            n_tokens[active] += emitted
            has_converged = exit_state[active] == state_history[pos, active]
            done = active[has_converged]
            active = active[~has_converged]
            exit_state[done], n_tokens[done] = (
                state[done],
                n_tokens[done] + count[done] - count_history[pos, done],
            )
            if not len(active):
                break
        return exit_state, n_tokens

    entry_states = [np.full(n_chunks, START)]
    runs = [(state, count)]
    transitions = []
    while len(transitions) < len(runs):
        exit_state = runs[len(transitions)][0]
        # Runs that converged with the base run reuse its transitions.
        next_indices = (
            transitions[0].copy() if transitions else np.zeros(n_chunks, np.int64)
        )
        active = np.flatnonzero(
            (exit_state != (state if transitions else START))[:-1] & in_word[0, 1:]
        )
        is_known = (
            np.array([entry_state[active + 1] for entry_state in entry_states])
            == exit_state[active]
        )
        next_indices[active] = is_known.argmax(axis=0)
        if len(unmatched := active[~is_known.any(axis=0)]):
            next_indices[unmatched] = len(entry_states)
            entry_states.append(np.full(n_chunks, START))
            entry_states[-1][unmatched + 1] = exit_state[unmatched]
            runs.append(run_from(entry_states[-1]))
        transitions.append(next_indices)
    return np.column_stack(transitions), np.column_stack(
        [n_tokens for _, n_tokens in runs]
    )


def prefix_scan(transitions: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Compose each chunk's state map with all preceding maps in O(log n) passes (Hillis-Steele scan).

    Element ``[c, s]`` of the result is the token count of chunks 0 to ``c``, given entry state index ``s``.
    """
    transitions = transitions.copy()
    n_tokens = n_tokens.copy()
    stride = 1
    while stride < len(transitions):
        entry_indices = transitions[:-stride]
        n_tokens[stride:] = n_tokens[:-stride] + np.take_along_axis(
            n_tokens[stride:], entry_indices, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_indices, axis=1
        )
        stride *= 2
    return n_tokens
