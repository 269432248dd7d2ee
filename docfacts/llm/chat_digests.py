"""Parse formatted conversations and hash their contents to audit an export against its source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.llm.batches import map_rows
from docfacts.llm.chat import parse_instructions, unescape

_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, rewrites_history boolean"
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Return one digest row per conversation rendered by ``format_conversations`` with the instruction template.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Hashing is
    sequential, so the segments of a split conversation are streamed in order through a single task.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = n_rewritten = 0
            for _, _, text, mask, rewritten_at in segments:
                for role, content in parse_instructions(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(unescape(text[start:end]) for start, end in mask)
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                n_chars += len(text)
                n_rewritten += rewritten_at is not None
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars, n_rewritten > 0

    loss_turns = F.filter("turns", lambda turn: turn["in_loss"])
    mask = F.transform(
        loss_turns, lambda turn: F.array(turn["text_start"], turn["text_end"])
    ).alias("mask")
    unsplit, split = (
        formatted.filter(F.col("is_split") == is_split).select(
            "conv_id", "segment", "formatted", mask, "rewritten_at"
        )
        for is_split in (False, True)
    )
    sorted_segments = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(unsplit.union(sorted_segments), compute_digests, _SCHEMA)
