"""Render conversations as training text with a loss mask, using a compiled chat template."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.llm.steps import chunked_udf
from tillwatch.llm.template import Template
from tillwatch.operators.slicing import ECHO_COL, sample_slice_boundaries
from tillwatch.operators.timeline import UNBOUNDED_FRAME, Timeline, row_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | urlencode ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""

_CHATML_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


class Escaper:
    """Escapes control strings by inserting a backslash after their first character.

    A control string that already has backslashes in that position gets one more, so escaping is
    fully reversible. All other text is unchanged.
    """

    def __init__(self, control_strings: Sequence[str]):
        reserved = {"\\", *(control[:1] for control in control_strings)}
        if any(
            len(c) < 2 or c[0] == "\\" or reserved & set(c[1:]) for c in control_strings
        ):
            raise ValueError(
                "control strings must not hold a backslash or the start of another"
            )

        def compile_pattern(infix: str) -> re.Pattern:
            alternatives = [
                rf"({re.escape(c[0])}){infix}(?=\\*{re.escape(c[1:])})"
                for c in control_strings
            ]
            return re.compile("|".join(alternatives) or "(?!)")

        self._plain = compile_pattern("")
        self._defused = compile_pattern(r"\\")

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return self._defused.sub(lambda match: match[0][0], text)


CHATML_ESCAPER = Escaper([TURN_START, TURN_END])


def build_chatml_template(add_generation_prompt: bool = False) -> Template:
    """Build a ChatML template whose loss mask covers exactly the assistant's message content."""
    markers = {"turn_start": TURN_START, "turn_end": TURN_END}
    return Template(
        CHATML_TEMPLATE, add_generation_prompt=add_generation_prompt, **markers
    )


def parse_chatml(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a ChatML conversation."""
    for turn in _CHATML_TURN_PATTERN.finditer(text):
        yield CHATML_ESCAPER.unescape(unquote(turn[1])), CHATML_ESCAPER.unescape(
            turn[2]
        )


def format_conversations(
    turns: DataFrame,
    template: Template,
    escaper: Escaper = CHATML_ESCAPER,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations as ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    A conversation of up to ``turns_per_part`` rows produces a single part, numbered 0. A longer one
    is sorted and rendered across several tasks, and its parts concatenate to the full text. Spans
    (``start``, ``end``) are zero-based character offsets within their part, and cover the text that
    the template marks as generated. Roles and texts are escaped first to prevent turn injection.

    Rows are ordered by turn, with nulls last and ties broken by role and then text. Every row is a
    turn, including duplicates. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives an empty
    result.
    """
    role_text, content = (
        make_valid_utf8(coalesce(name, lit(""))) for name in (role, text)
    )
    sort_keys = {
        "unnumbered": isnull(turn),
        "turn": turn,
        "role": role_text,
        "content": content,
    }
    rows = turns.select(alias_columns(conv_id=conv_id, **sort_keys))
    # Slice boundaries are embedded in the query plan, so they exclude the message content.
    # Unlike Timeline.of, this preserves duplicate rows.
    boundaries = sample_slice_boundaries(rows, ["conv_id"], list(sort_keys)[:-1])
    if boundaries is not None:
        rows = boundaries.assign(rows).filter(col(ECHO_COL) == 0)
    timeline = Timeline(rows, ["conv_id"], list(sort_keys), boundaries)
    numbered = timeline.add(position=row_count(), total=row_count(UNBOUNDED_FRAME)).rows

    def render_part(record: dict) -> tuple[str, list[tuple[int, int]]]:
        messages = record["messages"]
        escaped = [
            {key: escaper.escape(row[key]) for key in ("role", "content")}
            for row in messages
        ]
        return template.render(escaped, messages[0]["position"] - 1, record["total"])

    def render_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)}
        )
        return pa.array(map(render_part, batch.to_pylist()), result_type)

    render_udf = chunked_udf(
        render_batch, "text string, loss_spans array<struct<start int, end int>>"
    )
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "role", "content")))
    parts = numbered.groupBy("conv_id", part, "total").agg(
        sorted_messages.alias("messages")
    )
    formatted = parts.withColumn(
        "rendered", render_udf(make_struct(messages="messages", total="total"))
    )
    n_parts = ceil(col("total") / turns_per_part).alias("n_parts")
    return formatted.select("conv_id", "part", n_parts, "rendered.*")
