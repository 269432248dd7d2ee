"""Split texts into overlapping chunks and embed them."""

import hashlib
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import chunk_by_words
from docfacts.functions.vectors import DIMENSIONS
from docfacts.operators.plugins import Model, Predictor, apply_model

CHUNK_WORDS = 100
OVERLAP_WORDS = 20


def chunk_texts(
    df: DataFrame,
    key_col: str,
    text_col: str,
    chunk_size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Return one ``(key_col, chunk_index, chunk_text, n_words)`` row per chunk, skipping texts with no words."""
    chunks = F.posexplode(chunk_by_words(F.col(text_col), chunk_size, overlap)).alias(
        "chunk_index", "chunk"
    )
    return df.select(key_col, chunks).select(key_col, "chunk_index", "chunk.*")


def embed_chunks(chunks: DataFrame, embedder: Model | None = None) -> DataFrame:
    """Add the ``embedding`` of each ``chunk_text``.

    A chunk that the model cannot embed fails the job, since searches would silently miss it.
    """
    embedded = apply_model(
        chunks, F.col("chunk_text"), embedder or hashing_embedder(), "array<float>"
    )
    error_expr = F.raise_error(
        F.concat(F.lit("cannot embed a chunk: "), F.col("error"))
    )
    embedding = F.when(F.col("error").isNull(), F.col("output")).otherwise(error_expr)
    return embedded.select(*chunks.columns, embedding.alias("embedding"))


def hashing_embedder(dimensions: int = DIMENSIONS) -> Model:
    """Build a model that embeds texts as unit vectors by signed feature hashing (Weinberger et al., 2009).

    No trained weights are needed. Each word is hashed to two buckets, so the words of a short text
    are unlikely to cancel out.
    """

    def load(device: str) -> Predictor:
        @lru_cache(maxsize=2**18)
        def hash_word(word: str) -> bytes:
            normalized = word.lower().strip(string.punctuation) or word
            return hashlib.blake2b(normalized.encode(), digest_size=8).digest()

        def embed(texts: list[str]) -> np.ndarray:
            words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
            encoded_words = words.flatten().dictionary_encode()
            digests = b"".join(map(hash_word, encoded_words.dictionary.to_pylist()))
            hashes = np.frombuffer(digests, "<i4").reshape(-1, 2)[
                encoded_words.indices.to_numpy()
            ]
            text_indices = pc.list_parent_indices(words).to_numpy()
            flat_indices = text_indices[:, None] * dimensions + hashes % dimensions
            signs = np.where(hashes < 0, -1.0, 1.0)
            sums = np.bincount(
                flat_indices.ravel(), signs.ravel(), len(texts) * dimensions
            )
            vectors = sums.reshape(len(texts), dimensions)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            return (vectors / np.maximum(norms, 1.0)).astype(np.float32)

        return embed

    return Model(load, batch_size=4096)
