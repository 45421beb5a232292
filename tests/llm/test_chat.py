"""Tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import index_by_key, table, values
from tradecredit.llm.chat import MarkedTemplate, Turn, format_conversations
from tradecredit.llm.chat_audit import audit_conversations
from tradecredit.llm.queries import read_table
from tradecredit.operators.skew import MAX_ROWS_PER_KEY_CONF

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = MarkedTemplate()
MARKER_FRAGMENT_LISTS = st.lists(
    st.sampled_from(["\\", "0", "<turn>", "</turn>", "<says>", "</", "turn>", "\n"])
)


def get_loss_texts(part) -> list[str]:
    return [
        part.text[span.text_start : span.text_end] for span in part.spans if span.loss
    ]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(turns):
    return "".join(f"[{n}] {role}: {text}\n" for n, (role, text) in enumerate(turns))


def reminding(turns):
    replies = (f"{role}, on {turns[0].text}: {text}\n" for role, text in turns[1:])
    return f"{turns[0].text}\n{''.join(replies)}"


def forgetful(turns):
    stripped_turns = [
        turn._replace(text=re.sub("[(].*[)]", "", turn.text)) for turn in turns[:-4]
    ]
    return numbered([*stripped_turns, *turns[-4:]])


def closed(turns):
    return "<s>" + "".join(f"<{role}>{text}<end>\n" for role, text in turns) + "</s>"


def make_conversation(length: int) -> list[Turn]:
    """Build turns with unique texts and a reasoning prefix on turns 21, 61 and 131."""
    texts = (f"{'(hm)' * (n in (21, 61, 131))}t{n}." for n in range(length))
    return [Turn(["user", "assistant"][n % 2], text) for n, text in enumerate(texts)]


def make_conversations_df(spark, *lengths: int):
    rows = [
        (length, n, *turn)
        for length in lengths
        for n, turn in enumerate(make_conversation(length))
    ]
    return table(spark, TURNS_SCHEMA, rows)


def reference_render_parts(template, turns: list[Turn]) -> list[tuple]:
    """Return each part's first turn, rewrite flag, text and spans. The footer is hard-coded."""
    parts, prefix = [], ""
    for n, turn in enumerate(turns):
        text = template(turns[: n + 1])
        text_start = text.rindex(turn.text)
        rewrites_history = not text.startswith(prefix)
        if rewrites_history or not parts:
            parts.append([n, rewrites_history, "", []])
        else:
            parts[-1][3][-1][1] = len(prefix)
        start = text_start if rewrites_history else len(prefix)
        parts[-1][3].append([start, len(text), text_start, text_start + len(turn.text)])
        parts[-1][2], prefix = text, text.removesuffix("</s>")
    return [tuple(part) for part in parts]


@pytest.mark.parametrize("template", [numbered, reminding, forgetful, closed])
def test_templates_receive_full_prefixes_at_any_conversation_length(spark, template):
    offsets_expr = "transform(spans, one -> array(one.start, one.end, one.text_start, one.text_end))"
    parts_df = format_conversations(make_conversations_df(spark, 64, 65, 200), template)
    actual = values(
        parts_df, "conv_id", "first_turn", "rewrites_history", "text", offsets_expr
    )
    assert actual == [
        (length, *part)
        for length in (64, 65, 200)
        for part in reference_render_parts(template, make_conversation(length))
    ]
    rewrite_turns = [
        first
        for length, first, is_rewrite, *_ in actual
        if is_rewrite and length == 200
    ]
    assert rewrite_turns == ([25, 65, 135] if template is forgetful else [])


def test_declaring_context_turns_preserves_text_and_spans(spark):
    def windowed_template(turns):
        return closed(turns)

    windowed_template.context_turns = 0
    text, spans = "", []
    for part in (
        format_conversations(make_conversations_df(spark, 200), windowed_template)
        .sort("first_turn")
        .collect()
    ):
        spans += [[len(text) + offset for offset in span[:4]] for span in part.spans]
        text += part.text
    assert part.first_turn == 192
    assert [(0, False, text, spans)] == reference_render_parts(
        closed, make_conversation(200)
    )


def test_raises_if_template_with_context_turns_rewrites_history(spark):
    def rewriting_template(turns):
        return forgetful(turns)

    rewriting_template.context_turns = 4
    with pytest.raises(PythonException, match="cannot declare context_turns"):
        format_conversations(
            make_conversations_df(spark, 30), rewriting_template
        ).collect()


def test_generation_prompt_and_skipped_turn_do_not_rewrite_history(spark):
    def prompt_template(turns):
        rendered = (f"<{role}>{text}\n" for role, text in turns if role != "note")
        return f"{''.join(rendered)}<assistant>"

    conversation = [
        Turn(role, role.upper())
        for role in ("user", "assistant", "note", "user", "assistant")
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    (part,) = format_conversations(turns_df, prompt_template).collect()
    assert (part.text, get_loss_texts(part)) == (
        prompt_template(conversation),
        ["ASSISTANT"] * 2,
    )
    assert "".join(part.text[span.start : span.end] for span in part.spans) == part.text


def test_texts_containing_control_strings_round_trip(spark):
    text = r"\### Assistant: </turn> ok"
    turns_df = table(
        spark, TURNS_SCHEMA, [(-7, 0, "user", text), (-7, 1, "assistant", text)]
    )
    audit_df = audit_conversations(format_conversations(turns_df))
    assert values(audit_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == [
        (2, digest(f"user\n{text}\nassistant\n{text}\n"), len(text), digest(text))
    ]


@given(
    st.lists(
        st.builds(
            Turn, MARKER_FRAGMENT_LISTS.map("".join), MARKER_FRAGMENT_LISTS.map("".join)
        )
    )
)
def test_roles_and_texts_cannot_inject_turn_markers(turns):
    formatted = TEMPLATE(turns)
    assert (
        formatted.count(TEMPLATE.opening)
        == formatted.count(TEMPLATE.closing)
        == len(turns)
    )
    assert TEMPLATE.parse(formatted) == turns


def test_infers_spans_for_plain_function_template(spark):
    def template(turns):
        return "<s>" + "".join(f"[{role}] {text.strip()}a\n" for role, text in turns)

    texts = ["a", "", "  [assistant] 😀 ", "b a\n"]
    rows = [
        (1, 0, "user", "hi"),
        *((1, n, "assistant", t) for n, t in enumerate(texts, 1)),
    ]
    (part,) = format_conversations(table(spark, TURNS_SCHEMA, rows), template).collect()
    assert get_loss_texts(part) == [text.strip() for text in texts]
    assert "".join(part.text[span.start : span.end] for span in part.spans) == part.text
    assert not part.rewrites_history


def test_history_rewrite_starts_new_example(spark):
    def strip_past_reasoning(turns):
        history = (
            f"{role}: {re.sub('[(].*[)]', '', text)}\n" for role, text in turns[:-1]
        )
        return f"{''.join(history)}{turns[-1].role}: {turns[-1].text}\n"

    conversation = [
        ("user", "1+1?"),
        ("assistant", "(easy)2"),
        ("user", "sure?"),
        ("assistant", "(hm)yes"),
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    first, second = (
        format_conversations(turns_df, strip_past_reasoning)
        .sort("first_turn")
        .collect()
    )
    assert (first.rewrites_history, get_loss_texts(first)) == (False, ["(easy)2"])
    assert (second.rewrites_history, second.first_turn, get_loss_texts(second)) == (
        True,
        2,
        ["(hm)yes"],
    )
    assert second.text == "user: 1+1?\nassistant: 2\nuser: sure?\nassistant: (hm)yes\n"


def test_long_conversation_parts_concatenate_to_full_text(spark, configure):
    configure(MAX_ROWS_PER_KEY_CONF, 20)
    conversation = [Turn(["user", "assistant"][n % 2], f"line {n}") for n in range(101)]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    parts_df = format_conversations(turns_df, turns_per_part=10)
    actual = values(parts_df, "first_turn", "continues", "text")
    assert [(first, continues) for first, continues, _ in actual] == [
        (first, first > 0) for first in range(0, 101, 10)
    ]
    assert "".join(text for *_, text in actual) == TEMPLATE(conversation)
    loss_text = "".join(turn.text for turn in conversation[1::2])
    assert values(audit_conversations(parts_df), "n_turns", "loss_sha256") == [
        (101, digest(loss_text))
    ]


def test_digests_are_independent_of_conversation_splitting(spark):
    lengths = {1: 1, 2: 4, 3: 5, None: 9}
    rows = [
        (conv_id, n, "assistant", f"<turn>{n}")
        for conv_id in lengths
        for n in range(lengths[conv_id])
    ]
    parts_df = format_conversations(table(spark, TURNS_SCHEMA, rows), turns_per_part=4)
    audit_df = audit_conversations(
        with_conflicting_columns(parts_df, "waiting", "loss_chars")
    )
    assert values(audit_df, "n_turns", "conv_id", "loss_sha256") == [
        (length, conv_id, digest("".join(f"<turn>{n}" for n in range(length))))
        for conv_id, length in lengths.items()
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "</turn>é" * 200_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 0, None, None), (1, 0, "user", "a"), (None, 0, "assistant", long_text)]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "window", "turns", "n_turns"
    )
    actual = index_by_key(
        audit_conversations(format_conversations(turns_df)), "conv_id", "turns_sha256"
    )
    assert actual == {
        1: digest("\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"),
        None: digest(f"assistant\n{long_text}\n"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, sample):
    transcripts, loss_texts = {}, {}
    for row in sorted(
        read_sample_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        conv_id, is_assistant = row["conv_id"], row["role"] == "assistant"
        transcripts[conv_id] = (
            f"{transcripts.get(conv_id, '')}{row['role']}\n{row['text']}\n"
        )
        loss_texts[conv_id] = loss_texts.get(conv_id, "") + row["text"] * is_assistant
    audit_df = audit_conversations(
        format_conversations(read_table(spark, sample, "conversations"))
    )
    assert index_by_key(
        audit_df, "conv_id", "turns_sha256", "loss_sha256", "loss_chars"
    ) == {
        conv_id: (
            digest(transcripts[conv_id]),
            digest(loss_texts[conv_id]),
            len(loss_texts[conv_id]),
        )
        for conv_id in transcripts
    }
