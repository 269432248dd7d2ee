import hashlib

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from docfacts.llm.chat import (
    ChatTemplate,
    escape,
    format_conversations,
    locate_turns,
    parse_instructions,
    render_instructions,
)
from docfacts.llm.chat_digests import digest_conversations
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import bag, make_df, tuples

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[TEXT]"]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<[/ \nab🙂", "s>", "INST]"])
).map("".join)


def expected_digests(rows):
    """Compute ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256)`` directly from the input rows."""
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return bag(digests)


def collect_digests(formatted_df):
    return bag(
        digest_conversations(formatted_df).drop("formatted_chars", "rewrites_history")
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_template_round_trips_any_text_with_correct_spans(turns):
    escaped = [(escape(role), escape(text)) for role, text in turns]
    formatted, rewritten_at, spans = locate_turns(render_instructions, escaped)
    assert not any(token in text for token in CONTROL_TOKENS for _, text in escaped)
    assert list(parse_instructions(formatted)) == turns and rewritten_at is None
    assert [formatted[start:end] for _, _, start, end in spans] == [
        text for _, text in escaped
    ]
    assert "".join(formatted[start:end] for start, end, _, _ in spans) == formatted


def test_locates_turns_when_text_resembles_custom_template_markers():
    def render(turns):
        return "BEGIN\n" + "".join(
            f"{n}. {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns)
        )

    formatted, _, spans = locate_turns(
        render, [("user", " user "), ("assistant", "assistant: a")]
    )
    assert formatted == "BEGIN\n0. user: user\n1. assistant: assistant: a\n"
    assert spans == [(0, 20, 15, 19), (20, 47, 34, 46)]


def test_history_rewrite_is_reported_and_loss_mask_uses_final_output(spark):
    def render(turns):
        history = [(role, text.split("</think>")[-1]) for role, text in turns[:-1]]
        return "".join(
            f"<{role}>{text}\n"
            for role, text in [*history, turns[-1]]
            if role != "system"
        )

    messages = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", "hm</think>yes"),
        ("user", "?"),
        ("assistant", "so</think>no"),
    ]
    turns_df = make_df(
        spark, SCHEMA, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    [row] = format_conversations(turns_df, ChatTemplate(render)).collect()
    assert row.rewritten_at == 3 and row.turns[0].text_start is None
    assert [
        row.formatted[t.text_start : t.text_end] for t in row.turns if t.in_loss
    ] == ["yes", "so</think>no"]


def test_formats_edge_case_rows_and_segments_long_conversations(spark, at_scale):
    rows = [
        *[
            (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
            (1, 0, "user", None),
            (1, None, None, "last"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 0, "assistant", ""),
        ],
        (3, -5, "assistant", random_text(0, 100_000)),
        *[
            (4, 1000 - 3 * n, ["user", "assistant"][n % 2], f"turn {n}")
            for n in range(95)
        ],
        *[(None, 0, "assistant", "again")] * 25,
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, SCHEMA, rows)), segment_turns=10
    )
    assert collect_digests(formatted_df) == expected_digests(rows)
    segment_sizes_df = formatted_df.filter("conv_id = 4").selectExpr(
        "segment", "size(turns) AS n"
    )
    assert sorted(tuples(segment_sizes_df)) == list(enumerate([10] * 9 + [5]))
    assert collect_digests(format_conversations(make_df(spark, SCHEMA, []))) == []


def test_sample_conversations_round_trip(spark, data_root):
    path = f"{data_root}/sf0.01/conversations.parquet"
    assert collect_digests(
        format_conversations(spark.read.parquet(path))
    ) == expected_digests(tuples(pq.read_table(path)))
