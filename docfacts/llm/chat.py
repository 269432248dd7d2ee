"""Format conversations with any chat template and compute the turn spans and loss mask.

The template is treated as a black box. It is applied to each prefix of a conversation, and the suffix
appended to the previous output is the span of the new turn. Rendering the turn with two placeholder texts
locates its text within that span. If an output does not start with the previous one, the template
rewrites history; this is reported, and the texts are located in the final output instead.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from docfacts.operators.joins import lookup_join
from docfacts.operators.ranking import sort_with_skew, with_row_numbers
from docfacts.sources.scratch import materialize

# Rendering all prefixes is quadratic in the number of turns, so longer conversations are split into segments.
SEGMENT_TURNS = 128

Turn = tuple[str, str]

_RENDERED_SCHEMA = (
    "formatted string, rewritten_at int, turns array<struct<"
    "role: string, start: int, end: int, text_start: int, text_end: int, in_loss: boolean>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """``render`` formats ``(role, text)`` pairs as a string; ``escape`` is first applied to each role and text."""

    render: Callable[[list[Turn]], str]
    escape: Callable[[str], str] = str


# Instruction template: user and assistant have dedicated delimiters; all other roles use generic ones.
_ROLE_DELIMITERS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
_CONTROL = re.compile(r"\\|<(?=/?s>)|\[(?=(?:/?INST|/?ROLE|TEXT)\])")
_TURN_PATTERN = re.compile(
    r"\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[TEXT\](.*?)\[/ROLE\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Double every backslash and insert one after the first character of each control sequence."""
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def render_instructions(turns: list[Turn]) -> str:
    """Render turns as ``[INST] question [/INST]<s>answer</s>``, or ``[ROLE]role[TEXT]text[/ROLE]`` for other roles."""
    return "".join(
        text.join(_ROLE_DELIMITERS.get(role) or (f"[ROLE]{role}[TEXT]", "[/ROLE]"))
        for role, text in turns
    )


def parse_instructions(formatted: str) -> Iterator[Turn]:
    """Parse a string rendered with the instruction template back into its original turns."""
    pos = 0
    while pos < len(formatted):
        if not (match := _TURN_PATTERN.match(formatted, pos)):
            raise ValueError(f"no turn starts at character {pos}")
        role = {1: "user", 2: "assistant"}.get(match.lastindex, match[3])
        yield unescape(role), unescape(match[match.lastindex])
        pos = match.end()


INSTRUCTIONS = ChatTemplate(render_instructions, escape)


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = INSTRUCTIONS,
    loss_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, is_split, formatted, rewritten_at, turns)``.

    ``turns`` holds the span of each turn and of its text, in code points; the text spans flagged
    ``in_loss`` form the loss mask. ``rewritten_at`` is the zero-based index of the first turn that changed
    earlier output, or null. When it is set, turn spans are null, as is the span of any omitted text.

    Conversations longer than ``segment_turns`` are flagged ``is_split`` and divided into segments that are
    rendered independently across tasks. Null roles and texts are treated as empty. Null turn numbers sort
    last, with ties broken by role, then text. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_RENDERED_SCHEMA))

    def render_segment(segment: list[dict]) -> tuple:
        turns = [
            (template.escape(turn["role"]), template.escape(turn["text"]))
            for turn in segment
        ]
        formatted, rewritten_at, spans = locate_turns(template.render, turns)
        roles = (turn["role"] for turn in segment)
        return (
            formatted,
            rewritten_at,
            [(role, *span, role in loss_roles) for role, span in zip(roles, spans)],
        )

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                yield pa.array(
                    [
                        render_segment(segment)
                        for segment in batch[i : i + 256].to_pylist()
                    ],
                    arrow_type,
                )

    rendered = F.arrow_udf(render_batches, _RENDERED_SCHEMA)("turns").alias("rendered")
    key_cols = "conv_id", "segment", "is_split"
    return (
        _segment_conversations(df, segment_turns)
        .select(*key_cols, rendered)
        .select(*key_cols, "rendered.*")
    )


def locate_turns(
    render: Callable[[list[Turn]], str], turns: list[Turn]
) -> tuple[str, int | None, list[tuple]]:
    """Return the output, the first turn that rewrote history, and each ``(start, end, text_start, text_end)``."""
    previous, spans = "", []
    for index in range(len(turns)):
        current = render(turns[: index + 1])
        if not current.startswith(previous):
            final = render(turns)
            return (
                final,
                index,
                [
                    (None, None, *_text_span(render, turns, i, final, 0))
                    for i in range(len(turns))
                ],
            )
        spans.append(
            (
                len(previous),
                len(current),
                *_text_span(render, turns[: index + 1], index, current, len(previous)),
            )
        )
        previous = current
    return previous, None, spans


def _text_span(
    render: Callable, turns: list[Turn], index: int, output: str, offset: int
) -> tuple:
    """Return the span of ``output``, at or after ``offset``, that depends on the text of turn ``index``."""
    a, b = (
        render([*turns[:index], (turns[index][0], text), *turns[index + 1 :]])[offset:]
        for text in "ab"
    )
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[::-1], b[::-1])
    start = offset + prefix_len
    end = len(output) - suffix_len
    is_valid_span = (
        a != b
        and start <= end
        and output[offset:start] == a[:prefix_len]
        and a.endswith(output[end:])
    )
    return (start, end) if is_valid_span else (None, None)


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda n: a[: n + 1] != b[: n + 1]
    )


def _segment_conversations(df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's turns in order. Long conversations are numbered by a range sort to avoid task skew."""
    text_cols = [
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    entry = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"), "turn", *text_cols
    ).alias("entry")
    # Wrap the id in a struct to make the join key null-safe.
    turns = df.select(F.struct("conv_id").alias("key"), entry)
    long_ids = materialize(
        turns.groupBy("key")
        .count()
        .where(F.col("count") > segment_turns)
        .select("key"),
        "long",
    )

    def collect_segments(segmented: DataFrame, is_split: bool) -> DataFrame:
        segments = segmented.groupBy("key", "segment").agg(
            F.sort_array(F.collect_list("entry")).alias("turns")
        )
        return segments.select(
            "key.conv_id", "segment", F.lit(is_split).alias("is_split"), "turns"
        )

    unsplit = lookup_join(turns, long_ids, ["key"], "left_anti").withColumn(
        "segment", F.lit(0).cast("long")
    )
    ranked = with_row_numbers(
        sort_with_skew(
            lookup_join(turns, long_ids, ["key"], "left_semi"), ["key", "entry"]
        ),
        "place",
    )
    offsets = materialize(
        ranked.groupBy("key").agg(F.min("place").alias("first")), "firsts"
    )
    split = lookup_join(ranked, offsets, ["key"]).withColumn(
        "segment", F.expr(f"(place - first) div {segment_turns}")
    )
    return collect_segments(unsplit, False).union(collect_segments(split, True))
