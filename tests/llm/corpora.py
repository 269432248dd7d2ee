"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docfacts.llm.encoding import tokenizer_file
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one",
    "It's we've THEY'RE  don't ''s 'll\t'd '",
    "a  b   c\n\n\nd \n e\r\n\x0b\x0c f \u00a0 g\u3000 h\x1c i\x85 ",
    "<|endoftext|>",
    "x\n\n<|endoftext|>'s <|endoftext|><|endoftext|> <|startoftext|> <|endoftext",
    "Ünïcödé ΟΔΟΣ İstanbul e\u0301 \u0301 日本語のテキスト 🙂👩‍👩‍👧 ٣٤ ½ \x00\ufffd",
    "12345 6.78 $90% #1",
    "a" * 1001,
    "ab" * 700 + " " * 300 + "=" * 513,
]

_FRAGMENTS = [
    *"ab st'.,İ1 \n\té日🙂\u00a0",
    "  ",
    "'re",
    "'ll",
    "the",
    "ing",
    " the",
    "<|endoftext|>",
    "aaa",
    "--",
]


def fuzzed_texts(n):
    """Generate ``n`` short random texts from fragments that exercise tokenizer edge cases."""
    rng = random.Random(n)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(n)]


def random_text(seed, n_words=120):
    """Generate a text of random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a DataFrame of texts, with IDs starting at 0 unless given as ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    column_names = (
        "row key item ids host kept n_words n_tokens n_bytes component_id n_shingles bucket tile digest piece"
        " start length offset sequence_id vector score rank query_id cell segment turns payload header count"
    )
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in column_names.split()
            if name not in df.columns
        }
    )


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()
