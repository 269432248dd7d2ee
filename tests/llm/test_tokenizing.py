import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from docfacts.llm import counting_transducer, lexicon, queries
from docfacts.llm.byte_bpe import load_byte_bpe
from docfacts.llm.counting_transducer import CountingTransducer
from docfacts.llm.encoding import WordEncoder, tokenizer_file
from docfacts.llm.lexicon import Transducer
from docfacts.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from docfacts.llm.token_counts import count_texts, count_tokens, prefix_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fuzzed_texts,
    reference_token_ids,
    pack_token_ids,
    random_text,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import bag, make_df, physical_plan, tuples

TEXTS = [*EDGE_CASE_TEXTS[1:], *fuzzed_texts(3000)]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    *[(99, random_text(1, 30_000))] * 2,
    (99, "same id"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_bpe(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def hard_texts(vocabulary):
    """Return ``TEXTS`` plus random token concatenations and a broad sample of Unicode characters."""
    rng = random.Random(0)
    concatenated = [
        b"".join(map(bytes.strip, rng.choices(vocabulary.tokens, k=6)))
        for _ in range(2000)
    ]
    chars = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        *TEXTS,
        *(text.decode(errors="ignore") for text in concatenated),
        "".join(f"a{char}'s" for char in chars),
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_encoding_matches_full_text_encoding_under_cache_eviction(name):
    encoder = WordEncoder(Path(tokenizer_file(name)).read_text(), capacity=5000)
    for texts in (
        TEXTS[:1500],
        [""],
        TEXTS[1000:],
        [text for text in TEXTS if "<|" not in text],
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            pack_token_ids(reference_token_ids(name, t)) for t in texts
        ]


def test_caching_new_word_does_not_copy_cache():
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(5000)]
    encoder = WordEncoder(Path(tokenizer_file(WORD_TOKENIZER)).read_text())
    encoder.encode(pa.array(words))
    pool = pa.default_memory_pool()
    text = f"{words[7]} unheard"
    allocated_before = pool.total_bytes_allocated()
    assert encoder.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(reference_token_ids(WORD_TOKENIZER, text))
    ]
    assert pool.total_bytes_allocated() - allocated_before < sum(map(len, words)) / 2


@pytest.mark.parametrize("capacity", [0, 3000, 10**6])
def test_encoding_matches_reference_across_many_small_batches(capacity):
    encoder = WordEncoder(Path(tokenizer_file(WORD_TOKENIZER)).read_text(), capacity)
    for text in TEXTS[:200] * 2:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(reference_token_ids(WORD_TOKENIZER, text))
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    expected = [
        pack_token_ids(e.ids)
        for e in Tokenizer.from_file(str(path)).encode_batch(TEXTS[:200])
    ]
    assert (
        WordEncoder(path.read_text()).encode(pa.array(TEXTS[:200])).to_pylist()
        == expected
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        load_byte_bpe(str(path))


def test_pretokenization_and_merges_match_reference_tokenizer(vocabulary, hard_texts):
    words, offsets = vocabulary.words(pa.array(hard_texts))
    ids = vocabulary.merge(words).to_pylist()
    for text, start, end in zip(hard_texts, offsets, offsets[1:]):
        assert b"".join(ids[start:end]) == pack_token_ids(
            reference_token_ids(BYTE_TOKENIZER, text)
        ), text[:80]


def test_transducer_accepts_only_known_words_and_shares_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: pack_token_ids([stem_id, *suffix_ids])
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "verbs").write_bytes(Transducer.compile(list(entries.items())))
    transducer = Transducer.open(str(tmp_path / "verbs"))

    query_words = [b"wal", *entries, b"walks", b"walkinged", b"\xff"]
    accepted, ids = transducer.translate(pa.array(query_words))
    assert accepted.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == list(entries.values())
    # Expected transitions: three initial letters, the shared "alk", "ump", "ed", "ing", and two end-of-word markers.
    assert len(transducer.keys) == 3 + 3 + 3 + 2 + 3 + 2


def test_lexicon_contains_most_frequent_words(spark, vocabulary, tmp_path):
    docs_df = documents(
        spark,
        [" often" * 5 + " sometimes" * 3, " rarely" * 2 + " seldom" * 2 + " often"],
    )
    path = lexicon.compile_lexicon(
        docs_df, vocabulary, max_words=3, path=str(tmp_path / "words.fst")
    )
    accepted, _ = Transducer.open(path).translate(
        pa.array([" often", " sometimes", " rarely", " seldom"])
    )
    assert accepted.tolist() == [True, True, False, False]


@pytest.mark.parametrize("max_words", [0, 100_000])
def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, max_words):
    rows = [*EDGE_CASE_ROWS, *enumerate(fuzzed_texts(300), 100)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    path = lexicon.compile_lexicon(docs_df, vocabulary, max_words)
    encoded_df = lexicon.encode(docs_df, vocabulary, path)
    expected = [
        (
            doc_id,
            pack_token_ids(reference_token_ids(BYTE_TOKENIZER, text)),
            text or "",
            "clash",
        )
        for doc_id, text in rows
    ]
    for decoded_df in (
        lexicon.decode(encoded_df, vocabulary),
        lexicon.round_trip(docs_df, vocabulary, path),
    ):
        assert bag(decoded_df, "doc_id", "ids", "decoded", "row") == bag(expected)
    assert "Exchange" not in physical_plan(encoded_df)


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary):
    truncated_ids = reference_token_ids(BYTE_TOKENIZER, "日本🙂")[:-1]
    id_lists = [truncated_ids, truncated_ids[1:], [50256, 9_999_999, 13]]
    encoded_df = make_df(
        spark, "ids binary", [*((pack_token_ids(ids),) for ids in id_lists), (None,)]
    )
    expected = [
        tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [
        text for (text,) in tuples(lexicon.decode(encoded_df, vocabulary), "decoded")
    ] == [*expected, ""]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 128])
def test_token_counts_are_independent_of_chunk_boundaries(
    vocabulary, hard_texts, chunk_bytes, monkeypatch
):
    monkeypatch.setattr(counting_transducer, "MAX_COMPILED", 100)
    transducer = CountingTransducer(vocabulary)
    for texts in (hard_texts, [""], TEXTS[:20]):
        counts = count_texts(pa.array(texts), vocabulary, transducer, chunk_bytes)
        assert counts.tolist() == [
            len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts
        ]


def test_prefix_scan_matches_sequential_transitions():
    transitions, token_counts = np.random.default_rng(0).integers(5, size=(2, 37, 5))
    states, totals = np.arange(5), np.zeros(5, int)
    for chunk, prefix_totals in enumerate(prefix_scan(transitions, token_counts)):
        states, totals = (
            transitions[chunk, states],
            totals + token_counts[chunk, states],
        )
        assert prefix_totals.tolist() == totals.tolist()


@pytest.mark.parametrize("section_chars", [7, 2**20])
def test_counts_tokens_in_edge_case_rows(spark, vocabulary, section_chars):
    rows = [*EDGE_CASE_ROWS, *enumerate(fuzzed_texts(300), 100)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        section_chars=section_chars,
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    assert bag(counts_df) == bag(expected)


def test_handles_empty_corpus(spark, vocabulary):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df, vocabulary).isEmpty()
    assert lexicon.encode(
        docs_df, vocabulary, lexicon.compile_lexicon(docs_df, vocabulary)
    ).isEmpty()


def test_jobs_match_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = tuples(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    encoded = [
        (doc_id, text.encode(), reference_token_ids(BYTE_TOKENIZER, text))
        for doc_id, text in rows
    ]
    expected_counts = [
        (doc_id, len(text_bytes), len(ids), len(ids) > 512)
        for doc_id, text_bytes, ids in encoded
    ]
    assert bag(queries.token_counts(spark, data_dir)) == bag(expected_counts)
    expected_digests = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )
        for doc_id, text_bytes, ids in encoded
    ]
    assert bag(queries.bpe_round_trip(spark, data_dir)) == bag(expected_digests)
