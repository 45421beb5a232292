"""Format conversations with any chat template and compute loss mask spans for the result.

A template is treated as a black-box function from turns to text. Rendering successive prefixes of a
conversation and diffing consecutive outputs shows which characters each turn added, and whether it
rewrote earlier text, as happens with templates that drop the reasoning of previous answers. Text
that follows the last turn's content and is replaced by the next turn, such as an end token or a
generation prompt, is a footer and does not count as history.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tradecredit.llm.batches import Columns, with_computed_columns
from tradecredit.operators.skew import with_running_totals

_SPAN_FIELDS = "start: long, end: long, text_start: long, text_end: long, role: string, loss: boolean"
_PARTS_SCHEMA = (
    "parts array<struct<first_turn: long, continues: boolean, rewrites_history: boolean, "
    f"text: string, spans: array<struct<{_SPAN_FIELDS}>>>>"
)


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class MarkedTemplate:
    """Chat template that wraps each turn in delimiters and can parse its own output.

    Roles and texts are escaped: backslashes are doubled and each delimiter becomes a backslash
    followed by its index. Escaped content contains no delimiters, so it cannot inject a turn.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    context_turns: ClassVar[int] = 0

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"{self.opening}{self.escape(role)}{self.separator}{self.escape(text)}{self.closing}\n"
            for role, text in turns
        )

    def escape(self, text: str) -> str:
        for raw, escaped in self._escapes.items():
            text = text.replace(raw, escaped)
        return text

    def unescape(self, text: str) -> str:
        raw_by_escape = {escaped: raw for raw, escaped in self._escapes.items()}
        return re.sub(r"\\.", lambda match: raw_by_escape[match[0]], text)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse ``formatted`` back into its turns."""
        bodies = formatted.split(f"{self.closing}\n")[:-1]
        fields = (
            body.removeprefix(self.opening).split(self.separator) for body in bodies
        )
        return [Turn(self.unescape(role), self.unescape(text)) for role, text in fields]

    @cached_property
    def _escapes(self) -> dict[str, str]:
        return {
            "\\": r"\\",
            self.opening: r"\0",
            self.separator: r"\1",
            self.closing: r"\2",
        }


@dataclass
class _RenderedPart:
    first_turn: int
    continues: bool
    rewrites_history: bool
    text: str = ""
    spans: list[tuple] = field(default_factory=list)

    def end_at(self, end: int) -> None:
        """Truncate the text at ``end`` to strip a footer, and clip any spans that overlap it."""
        self.text = self.text[:end]
        for index in reversed(range(len(self.spans))):
            *offsets, role, loss = self.spans[index]
            if max(offsets) <= end:
                break
            self.spans[index] = (*(min(offset, end) for offset in offsets), role, loss)


def format_conversations(
    turns: DataFrame,
    template: Template = MarkedTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation.

    Returns one row per conversation part, with ``conv_id``, the conversation's ``n_turns``, the
    part's ``text``, its zero-based ``first_turn``, and one entry in ``spans`` per turn. A span
    holds the start and end offsets of the turn and of its content, in code points of that text,
    and has ``loss`` set for ``trained_roles``. A footer belongs to the last span. A turn that
    rewrites history starts a new part flagged ``rewrites_history``. That part holds the full new
    rendering, with the earlier turns as context without spans.

    By default the template is called on complete prefixes, up to the whole conversation, which
    must therefore fit in one task. A template can lift this limit with a ``context_turns``
    attribute, declaring that it never rewrites history and looks back at most that many turns.
    Conversations are then distributed across tasks in parts of ``turns_per_part`` turns, each of
    which ``continues`` the text of the previous part. Rewriting history despite declaring
    ``context_turns`` raises an error.
    """
    context_turns = getattr(template, "context_turns", None)
    turns_df = turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    order_by = ["turn IS NULL", "turn", "role", "text"]
    numbered_df = with_running_totals(turns_df, ["conv_id"], order_by, turns="1")
    turn_index = col("running_turns") - 1
    total_turns = col("total_turns")
    window_ids = array(lit(0))
    if context_turns is not None:
        # Overlap by at least one turn on each side, to find where a header ends and a footer starts.
        context_turns = max(context_turns, 1)
        bounds = (
            greatest(turn_index - 1, lit(0)),
            least(turn_index + context_turns, total_turns - 1),
        )
        window_ids = sequence(*(floor(bound / turns_per_part) for bound in bounds))
    windows_df = (
        numbered_df.withColumn("window", explode(window_ids))
        .groupBy("conv_id", total_turns.alias("n_turns"), "window")
        .agg(
            array_sort(collect_list(struct(turn_index, "role", "text"))).alias("turns")
        )
    )

    def render_windows(windows: pa.Array, first_turns: pa.Array) -> Columns:
        parts = []
        for window, first_turn in zip(windows, first_turns.to_pylist()):
            window_turns = [Turn(turn["role"], turn["text"]) for turn in window.as_py()]
            output_range = range(len(window_turns))
            if context_turns is not None:
                output_range = output_range[min(first_turn, context_turns) :][
                    :turns_per_part
                ]
            window_parts = list(
                _render_parts(
                    template, window_turns, output_range, first_turn, trained_roles
                )
            )
            if context_turns is not None and window_parts[-1].rewrites_history:
                raise ValueError(
                    "a template that rewrites history cannot declare context_turns"
                )
            parts.append([vars(part) for part in window_parts])
        return {"parts": parts}

    rendered_df = with_computed_columns(
        windows_df,
        _PARTS_SCHEMA,
        render_windows,
        "turns",
        col("window") * turns_per_part,
    )
    return rendered_df.select("conv_id", "n_turns", inline("parts"))


def _render_parts(
    template: Template,
    turns: list[Turn],
    output_range: range,
    first_turn: int,
    trained_roles: Collection[str],
) -> Iterator[_RenderedPart]:
    """Yield rendered parts for the ``turns`` in ``output_range``, numbered from ``first_turn``."""
    part, part_start, previous, history_end = (
        _RenderedPart(first_turn, first_turn > 0, False),
        0,
        "",
        0,
    )
    for index, turn in enumerate(turns):
        current = template(turns[: index + 1])
        text_span = _find_turn_text_span(template, turns[: index + 1], current)
        start = _find_new_turn_start(previous, history_end, current)
        if start is None:
            yield part
            part, part_start = (
                _RenderedPart(first_turn + index - output_range.start, False, True),
                0,
            )
            start = history_end = text_span[0] if text_span else len(current)
        elif index == output_range.start:
            part_start = start
        elif start < len(previous):
            part.end_at(start - part_start)
        if index in output_range:
            offsets = (
                start,
                len(current),
                *(max(offset, start) for offset in text_span or (0, 0)),
            )
            part.spans.append(
                (
                    *(offset - part_start for offset in offsets),
                    turn.role,
                    turn.role in trained_roles,
                )
            )
            part.text = current[part_start:]
        previous = current
        history_end = text_span[1] if text_span else history_end
    yield part


def _find_new_turn_start(previous: str, history_end: int, current: str) -> int | None:
    """Return the new turn's start offset, or None if it changed text before ``history_end``.

    A footer and the turn that replaces it may share a prefix. In that case the turn starts at the
    beginning of the line where they diverge.
    """
    if current.startswith(previous):
        return len(previous)
    prefix_length = _common_prefix_length(previous, current)
    return (
        None
        if prefix_length < history_end
        else previous.rfind("\n", history_end, prefix_length) + 1 or prefix_length
    )


def _find_turn_text_span(
    template: Template, turns: list[Turn], rendered: str
) -> tuple[int, int] | None:
    """Locate the last turn's text by diffing two probe renderings; None if it is not rendered."""
    probe_a, probe_b = (
        template([*turns[:-1], turns[-1]._replace(text=probe)]) for probe in "ab"
    )
    if probe_a == probe_b:
        return None
    prefix_length = _common_prefix_length(probe_a, probe_b)
    suffix_length = _common_prefix_length(probe_a[::-1], probe_b[::-1])
    start = _common_prefix_length(probe_a[:prefix_length], rendered)
    return start, len(rendered) - _common_prefix_length(
        probe_a[::-1][:suffix_length], rendered[start:][::-1]
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not right.startswith(left[:length])
    )
