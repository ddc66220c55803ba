"""Chat template formatting with a loss mask for training. Uses only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    inline,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from offerlake.functions.lists import let
from offerlake.llm.documents import text_or_empty
from offerlake.llm.expressions import prefix_scan, extract_span_texts

# F.aggregate copies the accumulated text at every step, so turns are formatted in chunks.
_TURNS_PER_CHUNK = 32
_ACCUMULATOR_SCHEMA = (
    "struct<role:string,text:string,messages:int,loss:array<struct<start:int,end:int>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as `begin` + role + `body` + text + `end`.

    Consecutive turns with the same role are merged into one message, separated by `joint`. These
    delimiters and the tokenizer's other `reserved` tokens are escaped inside a role or text by
    inserting a backslash after their first character, in addition to any backslashes already there.
    Nothing else is modified, so text cannot inject a control token and turns round-trip exactly.
    """

    begin: str = "<s>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        special_chars = {token[:1] for token in self._controls} | {"\\"}
        for token in self._controls:
            is_prefix = sum(other.startswith(token) for other in self._controls) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or special_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{token!r} cannot be told apart from other control strings"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.joint, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in `text`."""
        return regexp_replace(text, self._inside_control(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, self._inside_control(r"\\"), "")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns (`role`, `text`)."""

        def parse_message(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.begin) + 1))).alias(
                "role"
            )
            texts = split(fields[1], re.escape(self.joint))
            return transform(
                texts, lambda x: struct(role, self.unescape(x).alias("text"))
            )

        messages = array_remove(split(formatted, re.escape(self.end)), "")
        message_fields = transform(
            messages, lambda message: split(message, re.escape(self.body))
        )
        return flatten(transform(message_fields, parse_message))

    def read_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return transform(
            extract_span_texts(formatted, loss_spans), lambda text: self.unescape(text)
        )

    def _inside_control(self, pattern: str) -> str:
        """Build a regex matching `pattern` right after the first character of a control token."""
        return "|".join(
            rf"(?<={re.escape(token[0])}){pattern}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training text per conversation from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, the formatted `text`, `n_messages` and `loss_spans`: the text offsets
    of each turn with a trained role, in code points (zero-based, end exclusive).

    Each conversation is collected into a single value and must fit in one task's memory. Set
    `turns_per_part` to split it by turn number into self-contained parts that are formatted
    independently; otherwise `part` is 0.

    Turns are sorted by turn number (nulls last), role and text. Duplicate rows produce duplicate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation.
    Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.select("conv_id", part.alias("part"), turn.alias("turn"))
    conversations = conversations.groupBy("conv_id", "part").agg(
        collect_list("turn").alias("turns")
    )
    chunks = let(
        sort_array("turns"),
        lambda sorted_turns: _format_turn_chunks(sorted_turns, template),
    )
    chat = let(chunks, lambda bound_chunks: _concat_chunks(bound_chunks, template))
    return conversations.select("conv_id", "part", inline(array(chat)))


def _format_turn_chunks(turns: Column, template: ChatTemplate) -> Column:
    """Format turns in chunks, merging consecutive turns with the same role into one message."""

    def append_turn(acc: Column, turn: Column) -> Column:
        is_same_role = acc["role"].eqNullSafe(turn["role"])
        end_token = when(acc["role"].isNull(), "").otherwise(template.end)
        header = [
            lit(template.begin),
            template.escape(turn["role"]),
            lit(template.body),
        ]
        prefix = when(is_same_role, template.joint).otherwise(
            concat(end_token, *header)
        )

        def append_text(text: Column) -> Column:
            start = F.length(acc["text"]) + F.length(prefix)
            span = struct(start.alias("start"), (start + F.length(text)).alias("end"))
            is_trained = turn["role"].isin(*template.trained_roles)
            return struct(
                turn["role"],
                concat(acc["text"], prefix, text),
                acc["messages"] + (~is_same_role).cast("int"),
                when(is_trained, concat(acc["loss"], array(span))).otherwise(
                    acc["loss"]
                ),
            ).cast(_ACCUMULATOR_SCHEMA)

        return let(template.escape(turn["text"]), append_text)

    def format_chunk(offset: Column) -> Column:
        initial = struct(get(turns, offset - 1)["role"], lit(""), lit(0), array())
        chunk = F.slice(turns, offset + 1, _TURNS_PER_CHUNK)
        return aggregate(chunk, initial.cast(_ACCUMULATOR_SCHEMA), append_turn)

    return transform(
        sequence(lit(0), size(turns) - 1, lit(_TURNS_PER_CHUNK)), format_chunk
    )


def _concat_chunks(chunks: Column, template: ChatTemplate) -> Column:
    def shift_loss_spans(chunk: Column, offset: Column) -> Column:
        return transform(
            chunk["loss"],
            lambda s: struct(*((s[n] + offset).alias(n) for n in ("start", "end"))),
        )

    lengths = transform(chunks, lambda chunk: F.length(chunk["text"]))
    offsets = zip_with(prefix_scan(lengths), lengths, lambda end, length: end - length)
    return struct(
        concat(array_join(chunks["text"], ""), lit(template.end)).alias("text"),
        array_max(prefix_scan(chunks["messages"])).cast("long").alias("n_messages"),
        flatten(zip_with(chunks, offsets, shift_loss_spans)).alias("loss_spans"),
    )
